"""Distributed recursive file listing and checksum computation."""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tableferry.functions.paths import relative_to
from tableferry.sources.file_store import STAGING_NAME, FileStore
from tableferry.sources.file_tasks import (
    for_each_row,
    repartition_across_cores,
    compute_task_count,
)
from tableferry.sources.workspace import materialize_and_measure

FOLDERS_PER_WALK = 64

_IN_STAGING = rf"(?:\A|/){STAGING_NAME}/"
_WALK_SCHEMA = "root string, location string, kind string, length bigint, mtime timestamp_ntz, error string"


@dataclass(frozen=True)
class Listing:
    """A snapshot of the files under a set of roots at listing time.

    ``files`` has ``root, location, rel_path, length, mtime``; a file under two roots appears twice.
    ``errors`` has ``root, location, error`` for the folders that could not be listed.
    ``tasks`` is the recommended task count for reading all of the files.
    """

    files: DataFrame
    errors: DataFrame
    n_errors: int
    tasks: int

    def drafts(self) -> DataFrame:
        """Return the files staged under the root by a running or interrupted copy."""
        return self.files.filter(col("rel_path").rlike(_IN_STAGING))

    def finished_files(self) -> DataFrame:
        """Return ``files``, excluding staged files."""
        return self.files.filter(~col("rel_path").rlike(_IN_STAGING))

    def complete(self) -> Listing:
        """Return this listing, or raise ``OSError`` if any folder could not be listed."""
        if self.n_errors:
            example = self.errors.first()
            raise OSError(
                f"{self.n_errors} folders could not be listed, such as: {example.error}"
            )
        return self


def list_files(
    store: FileStore,
    roots: DataFrame,
    *,
    marker: str | None = None,
    folders_per_walk: int = FOLDERS_PER_WALK,
) -> Listing:
    """List all files under each ``root``, including hidden ones. Missing roots count as empty.

    A task walks at most ``folders_per_walk`` folders from each starting point and returns the
    unvisited ones, which the next pass redistributes across the cluster. Small trees finish in one
    pass, while large trees are split across tasks.

    If ``marker`` is set, only roots with a direct child of that name are listed.
    """
    spark = roots.sparkSession
    kind = col("kind")
    walk = partial(_walk, store, folders_per_walk, marker)
    frontier = repartition_across_cores(
        roots.selectExpr("root", "root AS folder"), "folder"
    ).distinct()
    pass_results = []
    n_files = 0
    n_bytes = 0
    n_errors = 0
    while True:
        entries, metrics = materialize_and_measure(
            for_each_row(frontier, walk, _WALK_SCHEMA, store.threads),
            folders=count_if(kind == "folder"),
            files=count("length"),
            bytes=F.sum("length"),
            errors=count("error"),
        )
        pass_results.append(entries)
        n_files += metrics["files"]
        n_bytes += metrics["bytes"] or 0
        n_errors += metrics["errors"]
        if not metrics["folders"]:
            break
        pending_folders = entries.filter(kind == "folder").selectExpr(
            "root", "location AS folder"
        )
        tasks = _walk_task_count(spark, metrics["folders"], folders_per_walk)
        frontier = pending_folders.repartition(tasks, "folder")

    entries = reduce(DataFrame.unionByName, pass_results)
    rel_path = relative_to(col("location"), col("root")).alias("rel_path")
    return Listing(
        files=entries.filter(kind == "file").select(
            "root", "location", rel_path, "length", "mtime"
        ),
        errors=entries.filter(kind == "error").select("root", "location", "error"),
        n_errors=n_errors,
        tasks=compute_task_count(spark, n_files, n_bytes),
    )


def _walk_task_count(spark: SparkSession, n_folders: int, folders_per_walk: int) -> int:
    """Size a pass for worst-case walks up to the core count, and by known folders beyond that.

    Most folders are near the leaves, and listing one is much cheaper than starting a task.
    """
    worst_case_tasks = compute_task_count(spark, n_folders * folders_per_walk)
    cores = spark.sparkContext.defaultParallelism
    return max(min(worst_case_tasks, cores), compute_task_count(spark, n_folders))


def _walk(
    store: FileStore, budget: int, marker: str | None, root: str, folder: str
) -> Iterator[tuple]:
    queue, n_enqueued = deque([folder]), 1
    while queue:
        current = queue.popleft()
        try:
            if marker and current == root and not store.stat(f"{root}/{marker}"):
                return
            for entry in store.entries(current):
                location = f"{current}/{entry.name}"
                if not entry.is_folder:
                    yield root, location, "file", entry.length, entry.mtime, None
                elif n_enqueued < budget:
                    queue.append(location)
                    n_enqueued += 1
                else:
                    yield root, location, "folder", None, None, None
        except OSError as error:
            yield root, current, "error", None, None, str(error)


def digest_files(store: FileStore, listing: Listing) -> DataFrame:
    """Read and checksum every listed file, returning ``location, mtime, length, content_md5``."""

    def compute_checksum(location: str, mtime: object) -> Iterator[tuple]:
        md5 = hashlib.md5(usedforsecurity=False)
        length = 0
        for block in store.blocks(location):
            md5.update(block)
            length += len(block)
        yield location, mtime, length, md5.hexdigest()

    files = listing.complete().files.select("location", "mtime")
    return for_each_row(
        files.repartition(listing.tasks, "location").dropDuplicates(["location"]),
        compute_checksum,
        "location string, mtime timestamp_ntz, length bigint, content_md5 string",
        store.threads,
    )
