"""Streaming replication of a record table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableferry.operators.lookup import Lookup
from tableferry.operators.merges import get_latest_records
from tableferry.operators.records import (
    RECORD_KEY,
    filter_keyed_rows,
    filter_keyless_rows,
)
from tableferry.plans.table_edits import RECORD_CLUSTERS, rewrite_rows
from tableferry.sources.partitioned_table import PartitionedTable
from tableferry.streaming.runner import append_once, start


def replicate(
    stream_df: DataFrame, table: PartitionedTable, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest row for each record key, tolerating late and duplicate rows.

    The target table serves as the state: each micro-batch is merged with only the stored rows that
    share its keys. Rows without a ``record_id`` are appended to the ``keyless_rows`` side table.
    """
    keyless_table = table.side_table("keyless_rows")
    table.prepare(stream_df.schema, RECORD_CLUSTERS)
    keyless_table.prepare(stream_df.schema, RECORD_CLUSTERS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(keyless_table, filter_keyless_rows(batch_df), batch_id)
        if table.is_empty():
            table.append(get_latest_records(batch_df))
            return
        batch_keys = Lookup(
            filter_keyed_rows(batch_df).select(*RECORD_KEY).distinct(), *RECORD_KEY
        )
        rewrite_rows(
            table,
            batch_keys,
            lambda stored_df: get_latest_records(stored_df.unionByName(batch_df)),
        )

    return start(stream_df, table.folder, merge_batch, every)
