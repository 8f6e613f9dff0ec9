"""File system access for the Spark tasks that migrate files."""

from __future__ import annotations

import errno
import operator
import os
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from itertools import starmap, zip_longest
from typing import Any

import pyarrow as pa
from pyarrow import fs

from tableferry.sources.file_tasks import map_concurrently

BLOCK_BYTES = 8 << 20
STAGING_PREFIX = "_tableferry_staging_"
STAGING_NAME = f"{STAGING_PREFIX}[0-9a-f]{{16}}"

_EPOCH = datetime(1970, 1, 1)
_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG, errno.EINVAL)
_INVALID_PATH_ERRNOS = (
    errno.EINVAL,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.ENAMETOOLONG,
)
_PERMANENT_ERRNOS = (
    *_INVALID_PATH_ERRNOS,
    errno.ENOENT,
    errno.EACCES,
    errno.EPERM,
    errno.EROFS,
    errno.ENOSPC,
)
_READS_PER_FILE = 4


def is_invalid_path_error(error: OSError) -> bool:
    """Return whether the error means the path is not a valid file location."""
    return error.errno in _INVALID_PATH_ERRNOS


def is_permanent_error(error: OSError) -> bool:
    """Return whether the error needs manual intervention, unlike throttling or a lost connection."""
    return error.errno in _PERMANENT_ERRNOS


@dataclass(frozen=True)
class Entry:
    """File or directory metadata. ``mtime`` is in UTC; directories have no length or mtime."""

    name: str
    is_folder: bool
    length: int | None = None
    mtime: datetime | None = None


class FileStore:
    """File storage addressed by *locations* of the form ``account/container/path``.

    ``address`` is either a directory with one subdirectory per account, such as ``/mnt/lake``, or a
    URI template such as ``abfss://{container}@{account}.dfs.core.windows.net``. Any ``pyarrow.fs``
    scheme is supported. Spark's built-in file sources are unsuitable because they skip names that
    start with an underscore or a dot, which would omit the commit logs.

    ``threads`` is the number of concurrent listings or reads per task. Remote stores default to a
    higher value to hide latency. Copies have their own concurrency setting.
    """

    def __init__(self, address: str, threads: int | None = None):
        self.address = address.rstrip("/")
        self.threads = threads or (1 if _is_local(address) else 16)
        self._connections: dict[str, tuple[fs.FileSystem, str]] = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_connections": {}}

    def uri(self, location: str) -> str:
        """Convert a location to a path that Spark readers accept."""
        return "/".join(self._split(location))

    def entries(self, directory: str) -> Iterable[Entry]:
        """List a directory non-recursively. The result is empty if it does not exist."""
        with _suppress_not_found():
            file_system, path = self._resolve(directory)
            if isinstance(file_system, fs.LocalFileSystem):
                file_infos = (
                    file_system.get_file_info(item.path) for item in os.scandir(path)
                )
            else:
                file_infos = file_system.get_file_info(
                    fs.FileSelector(path, allow_not_found=True)
                )
            return filter(None, map(_to_entry, file_infos))
        return ()

    def stat(self, location: str) -> Entry | None:
        """Return the metadata for a location, or None if it does not exist."""
        with _suppress_not_found():
            file_system, path = self._resolve(location)
            return _to_entry(file_system.get_file_info(path))
        return None

    def open(self, location: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, path = self._resolve(location)
        return file_system.open_input_file(path)

    def blocks(self, location: str) -> Iterator[bytes]:
        """Stream a file in blocks of at most ``BLOCK_BYTES``, with read-ahead for remote files."""
        with self.open(location) as stream:
            size = stream.size()
            offsets = range(0, size, BLOCK_BYTES)
            threads = max(1, min(self.threads, _READS_PER_FILE, len(offsets)))

            def read_block(offset: int) -> bytes:
                return stream.read_at(min(BLOCK_BYTES, size - offset), offset)

            yield from map_concurrently(read_block, offsets, threads)

    def buffer_bytes(self, length: int) -> int:
        """Return the peak memory that ``blocks`` uses for a file of the given length."""
        return min(length, 2 * min(self.threads, _READS_PER_FILE) * BLOCK_BYTES)

    def have_same_bytes(self, one: str, other: str) -> bool:
        """Return whether two files are identical, stopping at the first block that differs."""
        return all(
            starmap(operator.eq, zip_longest(self.blocks(one), self.blocks(other)))
        )

    def write(self, location: str, blocks: Iterable[bytes]) -> None:
        """Write a file, creating parent directories as needed."""
        file_system, path = self._resolve(location)
        open_stream = partial(file_system.open_output_stream, compression=None)
        with _create_with_parents(file_system, open_stream, path) as stream:
            for block in blocks:
                stream.write(block)

    def move(self, location: str, target: str) -> None:
        """Rename a file within its container, overwriting any file at the target."""
        file_system, path = self._resolve(location)
        _, target_path = self._resolve(target)
        _create_with_parents(file_system, partial(file_system.move, path), target_path)

    def remove_staging_folder(self, directory: str) -> None:
        """Delete a ``Staging`` directory if it exists. Raise ``PermissionError`` for any other."""
        if not directory.rpartition("/")[2].startswith(STAGING_PREFIX):
            raise PermissionError(errno.EACCES, "is no staging folder", directory)
        if self.stat(directory):
            file_system, path = self._resolve(directory)
            file_system.delete_dir(path)

    def set_mtime(self, location: str, mtime: datetime) -> None:
        """Set a file's modification time. Only supported on local and mounted file systems."""
        file_system, path = self._resolve(location)
        if not isinstance(file_system, fs.LocalFileSystem):
            raise NotImplementedError(
                f"{self.address} does not let clients set modified times"
            )
        mtime_ns = (mtime - _EPOCH) // timedelta(microseconds=1) * 1000
        os.utime(path, ns=(mtime_ns, mtime_ns))

    def _split(self, location: str) -> tuple[str, str]:
        """Split a location into its file system address and relative path."""
        segments = location.split("/")
        if "\0" in location or any(segment in ("", ".", "..") for segment in segments):
            raise OSError(errno.EINVAL, "not a plain path inside the store", location)
        if "{account}" not in self.address and "{container}" not in self.address:
            return self.address, location
        if len(segments) < 2:
            raise OSError(errno.EINVAL, "names no container", location)
        account, container, *path = segments
        return self.address.format(account=account, container=container), "/".join(path)

    def _resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        address, path = self._split(location)
        if address not in self._connections:
            self._connections[address] = _connect(address)
        file_system, base_path = self._connections[address]
        return file_system, f"{base_path}/{path}".rstrip("/")


@contextmanager
def _suppress_not_found() -> Iterator[None]:
    """Suppress errors indicating that the path does not or cannot exist."""
    try:
        yield
    except OSError as error:
        if error.errno not in _NOT_FOUND_ERRNOS:
            raise


def _create_with_parents(
    file_system: fs.FileSystem, create: Callable[[str], Any], path: str
) -> Any:
    """Call ``create(path)``. Parent directories usually exist, so create them only on failure."""
    with suppress(OSError):
        return create(path)
    file_system.create_dir(path.rpartition("/")[0])
    return create(path)


def _is_local(address: str) -> bool:
    return address.startswith("file:") or "://" not in address


def _connect(address: str) -> tuple[fs.FileSystem, str]:
    if _is_local(address):
        return fs.LocalFileSystem(), os.path.abspath(
            re.sub(r"^file:(//)?", "", address)
        )
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", address))


def _to_entry(info: fs.FileInfo) -> Entry | None:
    if info.type == fs.FileType.Directory:
        return Entry(info.base_name, is_folder=True)
    if info.type != fs.FileType.File:
        return None
    mtime = _EPOCH + timedelta(microseconds=info.mtime_ns // 1000)
    return Entry(info.base_name, is_folder=False, length=info.size, mtime=mtime)


@dataclass(frozen=True)
class Staging:
    """A hidden per-run directory under each destination root for in-progress files.

    Files are written there under a unique name and then renamed into place, so readers never see a
    partial write, even when a task is retried or two attempts run concurrently.
    """

    store: FileStore
    run_id: str

    def location(self, root: str, name: str) -> str:
        """Return the location of ``name`` in the root's staging directory."""
        return f"{self._folder(root)}/{name}"

    def land(self, root: str, location: str, blocks: Iterable[bytes]) -> None:
        """Atomically write the blocks to a location under the root."""
        if not location.startswith(f"{root}/"):
            raise PermissionError(errno.EACCES, f"lies outside {root}", location)
        temp_location = self.location(root, os.urandom(16).hex())
        self.store.write(temp_location, blocks)
        self.store.move(temp_location, location)

    def clear(self, root: str) -> None:
        """Delete this run's staging directory, including files left by interrupted tasks."""
        self.store.remove_staging_folder(self._folder(root))

    def _folder(self, root: str) -> str:
        return f"{root}/{STAGING_PREFIX}{self.run_id}"
