"""Shared helpers for running this package's streaming queries.

No query uses a watermark, because late records must never be dropped. Every batch handler is
idempotent, so a micro-batch replayed after a restart takes effect only once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableferry.operators.lookup import Lookup
from tableferry.plans.table_edits import replace_rows
from tableferry.session import apply_default_settings
from tableferry.sources.partitioned_table import PartitionedTable
from tableferry.sources.workspace import Folder, temporary_intermediates

# Without a watermark, state is never evicted, so keep it on disk. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``process_batch``.

    The checkpoint is stored in the target table's folder, so restarting on the same table resumes
    the query. ``every`` is a trigger interval such as "1 minute"; without one, the query processes
    all available data and stops. Intermediate tables are deleted after each micro-batch.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_intermediates(folder.spark):
            process_batch(batch_df, batch_id)

    apply_default_settings(folder.spark, STATE_SETTINGS)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", folder.child("_checkpoint").path)
        .trigger(**trigger)
        .foreachBatch(process_batch_with_cleanup)
        .start()
    )


def append_once(table: PartitionedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if ``batch_id`` was already appended."""
    table.append(batch_df, once_as=f"batch-{batch_id}")


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    table: PartitionedTable,
    keys: Sequence[str],
    cluster_by: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate grouped by ``keys`` into a table with one row per key."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        if table.is_empty():
            table.append(batch_df)
            return
        updates = Lookup(batch_df, *keys, match_nulls=True)
        if not updates.is_empty():
            replace_rows(table, updates, updates.table)

    table.prepare(aggregate_df.schema, cluster_by)
    return start(aggregate_df, table.folder, upsert_batch, every)
