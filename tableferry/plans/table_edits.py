"""Row-level table updates that read and rewrite only the affected partitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tableferry.operators.lookup import Lookup
from tableferry.sources.partitioned_table import PartitionedTable

Transform = Callable[[DataFrame], DataFrame]

# Co-locate adjacent record IDs of a pair while spreading large pairs across many partitions.
RECORD_CLUSTERS = "pair_id, shiftright(record_id, 16)"


def rewrite_rows(
    table: PartitionedTable,
    keys: Lookup,
    rewrite: Transform,
    derive_keys: Transform | None = None,
) -> None:
    """Replace the rows matching ``keys`` with ``rewrite(rows)`` in a single commit.

    Affected partitions are computed from the keys without scanning the table. If the table is not
    clustered by those keys, pass ``derive_keys`` to add the key columns to the stored rows; finding
    the partitions then requires a table scan.
    """

    def filter_by_keys(df: DataFrame, how: str) -> DataFrame:
        return keys.join(derive_keys(df) if derive_keys else df, how).select(
            *df.columns
        )

    matches = filter_by_keys(table.read(), "left_semi") if derive_keys else keys.table
    partitions = set() if table.is_empty() else table.partitions_of(matches)
    partition_rows = table.read(partitions)
    rewritten = rewrite(filter_by_keys(partition_rows, "left_semi"))
    table.replace(partitions, filter_by_keys(partition_rows, "left_anti"), rewritten)


def replace_rows(
    table: PartitionedTable,
    keys: Lookup,
    rows: DataFrame,
    derive_keys: Transform | None = None,
) -> None:
    """Delete the rows matching ``keys`` and insert ``rows`` in a single commit."""
    rewrite_rows(table, keys, lambda _: rows, derive_keys)
