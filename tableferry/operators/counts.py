"""Row count checks: in total, per group and per calendar period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    expr,
    inline,
    isnotnull,
    lit,
    nullifzero,
    struct,
    substring_index,
    when,
)

from tableferry.functions.aggregates import max_if, sum_if
from tableferry.functions.text import lower_name
from tableferry.operators.records import RECORD_KEY, filter_keyed_rows
from tableferry.operators.sides import (
    SIDES,
    count_sides,
    counts_differ,
    is_from_side,
    side_counts,
    side_sums,
    union_sides,
)

DEFAULT_GROUP_COLUMN = "date"
GROUP_COLUMNS = ("date", "market", "status", "quantity")


def resolve_group_column(groupings: Sequence[str] | None = GROUP_COLUMNS) -> Column:
    """Return the grouping that matches a spec's ``group_column`` case-insensitively, or null.

    If ``groupings`` is None, the requested column is returned without validation.
    """
    requested = coalesce("group_column", lit(DEFAULT_GROUP_COLUMN))
    if groupings is None:
        return requested
    by_name = {grouping.lower(): grouping for grouping in groupings}
    grouping_map = create_map(
        *[lit(text) for entry in by_name.items() for text in entry]
    )
    return grouping_map[lower_name(requested)]


class PairGrouper:
    """Groups rows by the grouping configured in their pair's spec.

    ``groupings`` are the column names or SQL expressions that specs may choose from. All pairs are
    grouped in a single pass, even if their groupings differ. The group ``key`` has one column per
    grouping, null unless selected, so values keep their data type until formatted for display.
    """

    def __init__(self, specs: DataFrame, groupings: Sequence[str] = GROUP_COLUMNS):
        self._values = {
            f"group_value_{n}": grouping for n, grouping in enumerate(groupings)
        }
        self._choices = specs.select(
            "pair_id", resolve_group_column(groupings).alias("grouping")
        )
        self.key = ["pair_id", *self._values]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``grouping`` and the group value columns, which are null without a valid spec."""
        grouping = col("grouping")
        values = {
            name: when(grouping == sql, expr(sql)) for name, sql in self._values.items()
        }
        return df.join(self._choices, "pair_id", "left").withColumns(values)

    def shown(self) -> Column:
        """Return the group value as a string."""
        return coalesce(*[col(name).cast("string") for name in self._values])

    def count(self, source: DataFrame, destination: DataFrame) -> DataFrame:
        """Count each side's rows per group (0 if absent), with ``grouping`` and ``group_key``."""
        return (
            self.assign(union_sides(source, destination))
            .groupBy("grouping", *self.key)
            .agg(*side_counts())
            .withColumn("group_key", self.shown())
        )


def total_rows(
    specs: DataFrame, source: DataFrame, destination: DataFrame
) -> DataFrame:
    """Return each spec's source and destination row counts, and whether they match."""
    return (
        specs.select("pair_id")
        .join(count_sides(source, destination, ["pair_id"]), "pair_id", "left")
        .fillna(0, ["source_count", "destination_count"])
        .withColumn("is_match", ~counts_differ())
    )


def is_failed_group() -> Column:
    """Check whether a row from ``PairGrouper.count`` has a valid spec and mismatched counts."""
    return isnotnull("grouping") & counts_differ()


def differing_groups(group_counts: DataFrame) -> DataFrame:
    """Return mismatched groups from ``PairGrouper.count``, with a null count for a missing side."""
    counts = [nullifzero(f"{side}_count").alias(f"{side}_count") for side in SIDES]
    return group_counts.filter(is_failed_group()).select(
        "pair_id", "group_key", *counts
    )


def find_unmatched_source_groups(group_counts: DataFrame) -> DataFrame:
    """Return source groups with no matching destination count, using the legacy one-sided rule.

    That rule ignores destination-only groups and never matches null keys.
    """
    matched_count = when(col("group_key").isNotNull(), nullifzero("destination_count"))
    return (
        group_counts.filter(col("grouping").isNotNull() & (col("source_count") > 0))
        .select(
            "pair_id",
            "group_key",
            "source_count",
            matched_count.alias("destination_count"),
        )
        .filter(~col("source_count").eqNullSafe(col("destination_count")))
    )


def group_moves(
    grouper: PairGrouper, source: DataFrame, destination: DataFrame
) -> DataFrame:
    """Count the records for each source-to-destination group change and for its reverse.

    Only records with exactly one row on each side can be tracked.
    """

    def transition(from_column: str, to_column: str, is_forward: bool) -> Column:
        return struct(
            col(from_column).alias("from_key"),
            col(to_column).alias("to_key"),
            lit(is_forward).alias("taken"),
        )

    transitions = array(transition(*SIDES, True), transition(*reversed(SIDES), False))
    return (
        grouper.assign(
            union_sides(filter_keyed_rows(source), filter_keyed_rows(destination))
        )
        .filter("grouping IS NOT NULL")
        .select(*RECORD_KEY, "is_source", grouper.shown().alias("group_key"))
        .groupBy(*RECORD_KEY)
        .agg(
            *side_counts(),
            *[max_if(is_from_side(side), "group_key").alias(side) for side in SIDES],
        )
        .filter(
            "source_count = 1 AND destination_count = 1 AND source IS DISTINCT FROM destination"
        )
        .select("pair_id", inline(transitions))
        .groupBy("pair_id", "from_key", "to_key")
        .agg(
            count_if(col("taken")).alias("n_records"),
            count_if(~col("taken")).alias("n_opposite"),
        )
        .filter(col("n_records") > 0)
    )


def calendar_drilldown(
    source: DataFrame, destination: DataFrame, date_column: str = "date"
) -> DataFrame:
    """Roll up daily count differences to month, year and table level, keeping mismatched periods.

    ``gross_gap`` sums the absolute daily differences, so deficits and surpluses do not cancel out.
    """
    date = col(date_column)

    def build_period(level: str, label: Column) -> Column:
        return struct(lit(level).alias("level"), label.alias("period"))

    date_string = date.cast("string")
    table_period = build_period("table", lit("all"))
    date_periods = array(
        table_period,
        build_period("year", substring_index(date_string, "-", 1)),
        build_period("month", substring_index(date_string, "-", 2)),
        build_period("day", date_string),
    )
    null_date_periods = array(table_period, build_period("day", lit("unknown")))
    abs_diff = F.abs(col("source_count") - col("destination_count"))
    return (
        count_sides(source, destination, ["pair_id", date_column])
        .select(
            "*", inline(when(date.isNull(), null_date_periods).otherwise(date_periods))
        )
        .groupBy("pair_id", "level", "period")
        .agg(
            *side_sums(),
            sum_if(counts_differ(), abs_diff).alias("gross_gap"),
            count_if(counts_differ()).alias("days_differing"),
        )
        .filter(col("days_differing") > 0)
    )


def find_backfill_ranges(
    source: DataFrame, destination: DataFrame, date_column: str = "date"
) -> DataFrame:
    """Return the fewest date ranges that cover all mismatched days and no matching day."""
    daily_counts = count_sides(source, destination, ["pair_id", date_column]).filter(
        col(date_column).isNotNull()
    )
    # Window partitions stay small: after aggregation, even the largest pair has one row per day.
    range_id = count_if(~counts_differ()).over(
        Window.partitionBy("pair_id").orderBy(date_column)
    )
    return (
        daily_counts.withColumn("run", range_id)
        .filter(counts_differ())
        .groupBy("pair_id", "run")
        .agg(
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
            F.count("*").alias("bad_days"),
            F.sum("source_count").alias("rows_to_copy"),
            F.sum("destination_count").alias("rows_to_replace"),
        )
        .drop("run")
    )
