"""Queries that run each streaming job over the full inventory and return its final table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tableferry.operators.specs import accepted_routes
from tableferry.sources.file_store import FileStore
from tableferry.sources.inventory import Inventory
from tableferry.sources.listing import digest_files, list_files
from tableferry.sources.partitioned_table import PartitionedTable
from tableferry.sources.workspace import run_folder
from tableferry.streaming import file_sync, incidents, replica, status


def stream_file_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived files into an empty store, then list and checksum its contents."""
    inventory = Inventory(spark, data_dir)
    routes = accepted_routes(inventory.table("folder_specs"))
    store = FileStore(run_folder(spark, "store").uri())
    ledger = _new_table(spark, "ledger")
    file_sync.sync_files(
        inventory.stream("stored_files"), routes, store, ledger
    ).awaitTermination()
    listing = list_files(store, routes.select(col("destination_root").alias("root")))
    return (
        digest_files(store, listing)
        .join(ledger.read(), "location", "left")
        .select("location", "source_location", "length", "content_md5")
    )


def stream_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of source rows into a replica that keeps the latest row per record."""
    rows = Inventory(spark, data_dir).stream("source_rows")
    table = _new_table(spark, "replica")
    replica.replicate(rows, table).awaitTermination()
    return table.read()


def stream_group_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts incrementally as source and destination rows arrive."""
    read_stream = Inventory(spark, data_dir).stream
    return _run_status_job(
        status.reconcile_groups,
        read_stream("source_rows"),
        read_stream("destination_rows"),
    )


def stream_commit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each commit's match status and replication lag at the destination."""
    read_stream = Inventory(spark, data_dir).stream
    return _run_status_job(
        status.match_commits,
        read_stream("source_history"),
        read_stream("destination_history"),
    )


def stream_sync_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the outcomes and bytes of running copies per pair in five-minute windows."""
    return _run_status_job(
        status.track_progress, Inventory(spark, data_dir).stream("copy_attempts")
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each burst of failed transfers into one incident instead of alerting per file."""
    attempts = Inventory(spark, data_dir).stream("copy_attempts")
    table = _new_table(spark, "incidents")
    incidents.detect_incidents(attempts, table).awaitTermination()
    return table.read()


def _run_status_job(
    job: Callable[..., StreamingQuery], *streams: DataFrame
) -> DataFrame:
    """Run a streaming job to completion against a new status table and return its contents."""
    spark = streams[0].sparkSession
    table = PartitionedTable(spark, run_folder(spark, job.__name__).path)
    job(*streams, table).awaitTermination()
    return table.read()


def _new_table(spark: SparkSession, label: str) -> PartitionedTable:
    return PartitionedTable(spark, run_folder(spark, label).path)
