"""Continuously copy files as they arrive."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.paths import (
    in_any_log,
    join_path,
    log_sort_key,
    relative_to,
    table_root_from_log_path,
)
from tableferry.operators.lookup import Lookup
from tableferry.operators.sides import union_tables
from tableferry.operators.specs import join_files_to_roots
from tableferry.plans.file_copier import clear_staging
from tableferry.plans.table_edits import replace_rows
from tableferry.sources.file_store import FileStore, Staging, is_invalid_path_error
from tableferry.sources.file_tasks import for_each_row, repartition_across_cores
from tableferry.sources.partitioned_table import PartitionedTable
from tableferry.sources.workspace import materialize
from tableferry.streaming.runner import start

LEDGER_SCHEMA = (
    "location string, source_location string, mtime timestamp_ntz, error string"
)


def sync_files(
    file_stream: DataFrame,
    routes: DataFrame,
    store: FileStore,
    ledger: PartitionedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write each incoming file (``location, mtime, content``) to its destinations in ``routes``.

    Destination conflicts are resolved by latest ``mtime``, then by lowest source location. The
    ledger records the selected file per location and is updated only after the files are written,
    so an interruption loses no files. Each batch writes data files first, then each table's log
    files in order.
    """
    route_lookup = Lookup(
        routes.select(col("source_root").alias("root"), "destination_root").distinct(),
        "root",
    )
    staging = Staging(store, ledger.folder.identity())
    ledger.prepare(LEDGER_SCHEMA, cluster_by="regexp_replace(location, '/[^/]*$', '')")

    def copy_batch(batch_df: DataFrame, _: int) -> None:
        candidates = _route_arrivals(batch_df, route_lookup)
        ledger_entries = ledger.read(partitions=())
        if not ledger.is_empty():
            destinations = Lookup(candidates.select("location"), "location")
            ledger_entries = destinations.join(
                ledger.read(ledger.partitions_of(destinations.table)), "left_semi"
            )
        latest_files = Lookup(
            _select_latest_candidates(candidates, ledger_entries),
            "source_location",
            "mtime",
        )
        source_files = repartition_across_cores(batch_df, "location").withColumnRenamed(
            "location", "source_location"
        )
        files = latest_files.join(source_files)
        location = col("location")
        is_log = in_any_log(relative_to(location, col("destination_root")))
        data_results = _write_files(staging, files.filter(~is_log), store.threads)
        logs_by_table = repartition_across_cores(
            files.filter(is_log), table_root_from_log_path(location)
        )
        log_results = _write_files(
            staging,
            logs_by_table.sortWithinPartitions(log_sort_key(location)),
            threads=1,
        )
        clear_staging(staging, latest_files.table)
        replace_rows(
            ledger,
            Lookup(latest_files.table.select("location"), "location"),
            data_results.union(log_results),
        )

    return start(
        file_stream.select("location", "mtime", "content"),
        ledger.folder,
        copy_batch,
        trigger_interval,
    )


def _route_arrivals(batch_df: DataFrame, route_lookup: Lookup) -> DataFrame:
    """Return one row per incoming file and destination ``location``, without the file content."""
    return join_files_to_roots(
        batch_df.select("location", "mtime"), route_lookup
    ).select(
        join_path("destination_root", "rel_path").alias("location"),
        col("location").alias("source_location"),
        "mtime",
        "destination_root",
    )


def _select_latest_candidates(
    candidates: DataFrame, ledger_entries: DataFrame
) -> DataFrame:
    """Return the latest candidate per location, provided it supersedes any ledger entry."""
    age = (lit("1970-01-01").cast("timestamp_ntz") - col("mtime")).alias("age")
    # Ledger entries have a null destination root, so they sort first and duplicates are skipped.
    top_ranked = F.min(struct(age, "source_location", "destination_root", "mtime"))
    return (
        union_tables(candidates, ledger_entries)
        .groupBy("location")
        .agg(top_ranked.alias("best"))
        .select(
            "location", "best.source_location", "best.mtime", "best.destination_root"
        )
        .filter(isnotnull("destination_root"))
    )


def _write_files(staging: Staging, files: DataFrame, threads: int) -> DataFrame:
    return materialize(
        for_each_row(files, partial(_write_file, staging), LEDGER_SCHEMA, threads)
    )


def _write_file(
    staging: Staging,
    location: str,
    source_location: str,
    mtime: datetime,
    destination_root: str,
    content: bytes,
) -> Iterator[tuple]:
    """Write a file and yield its ledger entry.

    Invalid path errors are recorded. Any other error fails the batch so it can be retried.
    """
    try:
        staging.land(destination_root, location, [content])
        yield location, source_location, mtime, None
    except OSError as error:
        if not is_invalid_path_error(error):
            raise
        yield location, source_location, mtime, str(error)
