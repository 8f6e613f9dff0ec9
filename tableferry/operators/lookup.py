"""Joins of a large, skewed table with a smaller one whose size is not known in advance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tableferry.sources.workspace import checkpoint_and_measure

BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 48
_VARIABLE_WIDTH_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)


class Lookup:
    """A lookup table, checkpointed and sized once, for joins that scan the other side only once.

    Tables up to ``BROADCAST_BYTES`` are broadcast to avoid a shuffle. Larger tables use a
    sort-merge join, where adaptive query execution splits skewed keys across tasks.
    Set ``match_nulls`` to compare the join keys with null-safe equality.
    """

    def __init__(self, table: DataFrame, *keys: str, match_nulls: bool = False):
        self.keys = list(keys)
        self._equals = "<=>" if match_nulls else "="
        self.table, size = checkpoint_and_measure(
            table, rows=count("*"), bytes=_estimate_broadcast_bytes(table)
        )
        self.n_rows: int = size["rows"]
        self.is_broadcast: bool = size["bytes"] <= BROADCAST_BYTES

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self.n_rows

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table, whose non-key columns come last.

        Supports inner, left, left_semi and left_anti joins.
        """
        key_aliases = {key: f"_lookup_{key}" for key in self.keys}
        conditions = [
            f"`{key}` {self._equals} `{alias}`" for key, alias in key_aliases.items()
        ]
        table = self.table.withColumnsRenamed(key_aliases)
        table = table.hint("broadcast" if self.is_broadcast else "merge")
        return rows.join(table, expr(" AND ".join(conditions)), how).drop(
            *key_aliases.values()
        )


def _estimate_broadcast_bytes(table: DataFrame) -> Column:
    """Build an aggregate expression that estimates the table's in-memory broadcast size."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(table.columns))] + [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in table.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")
