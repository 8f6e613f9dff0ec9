"""The copy of one file, as a task makes it. Every step can be repeated without harm."""

import hashlib
import random
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import count
from typing import Any

from tableferry.sources.file_store import FileStore, Staging, is_permanent_error

OUTCOME_SCHEMA = (
    "destination_root string, destination string, resumed boolean, tries int, error string, "
    "started_at timestamp_ntz, finished_at timestamp_ntz"
)

_INITIAL_BACKOFF_SECONDS = 0.25


class UnsafeCopyError(OSError):
    """The copy would be unsafe, and trying again in this run would not change that."""


@dataclass(frozen=True)
class CopyTask:
    """A row of a copy plan; see ``CopyPlan``. A ``held_back`` file must not land."""

    destination_root: str
    destination: str
    destination_mtime: datetime | None
    origin: str
    origin_replaced: bool
    length: int
    held_back: bool | None


CopyStep = Callable[[Staging, CopyTask], bool]


def save_origin(staging: Staging, copy: CopyTask) -> bool:
    """Put aside an origin that the run will write over; False if that has been done."""
    saved = _staging_location(
        staging, "origin", copy.destination_root, copy.destination
    )
    if staging.store.stat(saved):
        return False
    blocks = _read_verified_blocks(staging.store, copy.origin, copy.length)
    staging.land(copy.destination_root, saved, blocks)
    return True


def land_copy(staging: Staging, copy: CopyTask) -> bool:
    """Bring the file to its destination; False if an earlier attempt has done so."""
    return _copy_to(copy.destination, staging, copy)


def stage_copy(staging: Staging, copy: CopyTask) -> bool:
    """Bring the file into the staging folder, for a ``LogPublisher``; False if that was done."""
    staged = _staging_location(
        staging, "ready", copy.destination_root, copy.destination
    )
    return not staging.store.stat(staged) and _copy_to(staged, staging, copy)


class LogPublisher:
    """Renames staged files into place, one at a time. A log stops at its first file that failed.

    It takes the outcomes of ``stage_copy``, sorted by ``table`` and within it by their order.
    """

    def __init__(self, staging: Staging, max_tries: int):
        self._staging = staging
        self._max_tries = max_tries
        self._stopped_table: str | None = None

    def __call__(self, table: str, **outcome: Any) -> Iterator[tuple]:
        if table == self._stopped_table:
            outcome["error"] = (
                outcome["error"] or "held back, because an earlier log file failed"
            )
        elif not outcome["error"]:
            publish = partial(
                self._publish, outcome["destination_root"], outcome["destination"]
            )
            _, _, outcome["error"] = with_retries(publish, self._max_tries)
        if outcome["error"]:
            self._stopped_table = table
        yield tuple(outcome.values())

    def _publish(self, root: str, destination: str) -> None:
        store = self._staging.store
        staged = _staging_location(self._staging, "ready", root, destination)
        if store.stat(staged) or not store.stat(destination):
            store.move(staged, destination)


def attempt(
    step: CopyStep, staging: Staging, max_tries: int, **row: object
) -> Iterator[tuple]:
    """Take a step for a plan row and yield its outcome."""
    copy, started_at = CopyTask(**row), _utc_now()
    was_due, tries, error = with_retries(partial(step, staging, copy), max_tries)
    resumed = not (was_due or error)
    yield copy.destination_root, copy.destination, resumed, tries, error, started_at, _utc_now()


def with_retries(
    action: Callable[[], Any], max_tries: int
) -> tuple[Any, int, str | None]:
    """The action's result, the number of tries and the last error; some errors may pass."""
    for tries in count(1):
        try:
            return action(), tries, None
        except OSError as problem:
            if (
                tries == max_tries
                or isinstance(problem, UnsafeCopyError)
                or is_permanent_error(problem)
            ):
                return None, tries, str(problem)
        time.sleep(_INITIAL_BACKOFF_SECONDS * 2 ** (tries - 1) * random.uniform(1, 2))


def _copy_to(target: str, staging: Staging, copy: CopyTask) -> bool:
    """A destination that changed since the listing only counts as done if its bytes are right."""
    store, source = staging.store, copy.origin
    if copy.origin_replaced:
        source = _staging_location(
            staging, "origin", copy.destination_root, copy.destination
        )
    found = store.stat(copy.destination)
    is_new = (
        found and found.length == copy.length and found.mtime != copy.destination_mtime
    )
    if is_new and store.have_same_bytes(source, copy.destination):
        return False
    if copy.held_back:
        raise UnsafeCopyError("held back, because a data file of the pair failed")
    staging.land(
        copy.destination_root, target, _read_verified_blocks(store, source, copy.length)
    )
    return True


def _staging_location(staging: Staging, kind: str, root: str, destination: str) -> str:
    return staging.location(
        root, f"{kind}-{hashlib.sha256(destination.encode()).hexdigest()}"
    )


def _read_verified_blocks(
    store: FileStore, location: str, length: int
) -> Iterator[bytes]:
    """A file's blocks, ending in an error if it changes: a torn copy would pass for a newer one."""
    before = store.stat(location)
    yield from store.blocks(location)
    if before is None or before.length != length or before != store.stat(location):
        raise UnsafeCopyError(f"{location} changed after it was listed")


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
