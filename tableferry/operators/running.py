"""Running aggregates that scale to large or skewed groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tableferry.sources.workspace import checkpoint


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add running sums (0 if no values) and running maxima (null if no values) per group.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned
    evenly by the group and sort keys, aggregated within each partition, then combined with the
    group's aggregates from preceding partitions. ``order_by`` must be unique within a group.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    partitioned = checkpoint(
        rows.withColumns({**sums, **maxima})
        .repartitionByRange(*group_by, *order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn("_group", struct(lit(0).alias("_all"), *group_by))
    )

    prior_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = struct(
        *[fn(name).over(prior_window).alias(name) for name, fn in agg_fns.items()]
    )
    # Only a partition's first group can start in a preceding partition, so this table has at most
    # one row per shuffle partition and is safe to broadcast.
    carryovers = (
        partitioned.groupBy("_group", "_range")
        .agg(*[fn(name).alias(name) for name, fn in agg_fns.items()])
        .select(
            "_group",
            "_range",
            when(count("*").over(prior_window) > 0, prior).alias("_carry"),
        )
        .filter(col("_carry").isNotNull())
    )

    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    carryover = col("_carry")
    return (
        partitioned.withColumns(
            {name: fn(name).over(running_window) for name, fn in agg_fns.items()}
        )
        .join(broadcast(carryovers), ["_group", "_range"], "left")
        .select(
            *rows.columns,
            *[
                (zeroifnull(name) + zeroifnull(carryover[name])).alias(name)
                for name in sums
            ],
            *[greatest(name, carryover[name]).alias(name) for name in maxima],
        )
    )
