"""Union and join helpers for comparing a source with its destination.

A union followed by one groupBy needs a single shuffle, aggregates map-side, and treats null keys
like any other. A join suits tables that already have one row per key, such as manifests.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

SIDES = ("source", "destination")


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_sides(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Union both sides, tagging each row with the boolean ``is_source``."""
    return union_tables(
        source.withColumn("is_source", lit(True)),
        destination.withColumn("is_source", lit(False)),
    )


def split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into source and destination rows by its ``side`` column."""
    source, destination = (
        df.filter(col("side") == side).drop("side") for side in SIDES
    )
    return source, destination


def is_from_side(side: str) -> Column:
    """Return whether a ``union_sides`` row comes from the given side."""
    return col("is_source") if side == "source" else ~col("is_source")


def side_counts() -> list[Column]:
    """Count ``union_sides`` rows as ``source_count`` and ``destination_count`` (0 if none)."""
    return [count_if(is_from_side(side)).alias(f"{side}_count") for side in SIDES]


def side_sums() -> list[Column]:
    """Return aggregates that roll ``side_counts`` up to a coarser grain."""
    return [F.sum(f"{side}_count").alias(f"{side}_count") for side in SIDES]


def counts_differ() -> Column:
    """Return whether ``source_count`` and ``destination_count`` differ."""
    return col("source_count") != col("destination_count")


def count_sides(
    source: DataFrame, destination: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the source and destination rows per key."""
    unioned = union_sides(source.select(*keys), destination.select(*keys))
    return unioned.groupBy(*keys).agg(*side_counts())


def join_sides(
    source: DataFrame, destination: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join on non-null keys, prefixing other columns with ``source_`` or ``destination_``."""

    def add_prefix(df: DataFrame, side: str) -> DataFrame:
        return df.toDF(
            *[name if name in keys else f"{side}_{name}" for name in df.columns]
        )

    return add_prefix(source, "source").join(
        add_prefix(destination, "destination"), list(keys), how
    )
