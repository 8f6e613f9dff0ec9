"""Streaming detection of incidents, one per burst of failed transfers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    least,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.aggregates import min_if
from tableferry.functions.times import floor_to_minutes, minutes
from tableferry.operators.lookup import Lookup
from tableferry.operators.sides import union_tables
from tableferry.plans.table_edits import replace_rows
from tableferry.sources.partitioned_table import PartitionedTable
from tableferry.sources.workspace import materialize
from tableferry.streaming.runner import append_once, start

INCIDENT_SCHEMA = (
    "pair_id bigint, first_failure timestamp_ntz, last_failure timestamp_ntz, "
    "n_failures bigint, n_files bigint, main_error_code int"
)


def detect_incidents(
    attempts: DataFrame,
    table: PartitionedTable,
    gap_minutes: int = 10,
    min_failures: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one incident row for each burst of at least ``min_failures`` failures in a pair.

    A late record can merge two earlier bursts, which rules out session windows because a watermark
    finalizes them. Instead, failures are stored in the ``failures`` side table, and each
    micro-batch recomputes the bursts for only the time range it affects in each pair.
    """
    failures = (
        attempts.filter(col("status") == "failed")
        .select("attempt_id", "pair_id", "rel_path", "error_code", "started_at")
        .dropDuplicates(["attempt_id"])
    )
    failure_log = table.side_table("failures")
    failure_log.prepare(failures.schema, "pair_id")
    table.prepare(INCIDENT_SCHEMA, "pair_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_initial_load = failure_log.is_empty()
        append_once(failure_log, batch_df, batch_id)
        if is_initial_load:
            table.append(find_bursts(batch_df, gap_minutes, min_failures))
        else:
            stored_failures = failure_log.read(failure_log.partitions_of(batch_df))
            _update_incidents(
                table, stored_failures, batch_df, gap_minutes, min_failures
            )

    return start(failures, table.folder, process_batch, every)


def _update_incidents(
    table: PartitionedTable,
    failures: DataFrame,
    new_failures: DataFrame,
    gap_minutes: int,
    min_failures: int,
) -> None:
    """Recompute and replace incidents that ``new_failures``, a subset of ``failures``, may affect."""

    def overlaps_new_failures(margin_minutes: int) -> Column:
        return (col("last_failure") >= col("first_new") - minutes(margin_minutes)) & (
            col("first_failure") <= col("last_new") + minutes(margin_minutes)
        )

    new_ranges_df = new_failures.groupBy("pair_id").agg(
        F.min("started_at").alias("first_new"), F.max("started_at").alias("last_new")
    )
    new_ranges = Lookup(new_ranges_df, "pair_id")
    affected_df = new_ranges.join(
        table.read(table.partitions_of(new_ranges.table))
    ).filter(overlaps_new_failures(gap_minutes))
    stale_incidents = Lookup(affected_df, "pair_id", "first_failure")

    # A burst below the incident threshold can extend at most this far from a new failure.
    search_margin = minutes(gap_minutes * (min_failures - 1))
    recompute_ranges = (
        union_tables(new_ranges.table, stale_incidents.table)
        .groupBy("pair_id")
        .agg(
            least(F.min("first_failure"), F.min("first_new") - search_margin).alias(
                "since"
            ),
            greatest(F.max("last_failure"), F.max("last_new") + search_margin).alias(
                "until"
            ),
        )
    )
    failures_in_range = (
        Lookup(recompute_ranges, "pair_id")
        .join(failures)
        .filter("started_at BETWEEN since AND until")
    )
    bursts = find_bursts(materialize(failures_in_range), gap_minutes, min_failures)
    replace_rows(
        table,
        stale_incidents,
        new_ranges.join(bursts)
        .filter(overlaps_new_failures(0))
        .select(*bursts.columns),
    )


def find_bursts(failures: DataFrame, gap_minutes: int, min_failures: int) -> DataFrame:
    """Sessionize each pair's deduplicated failures into bursts with schema ``INCIDENT_SCHEMA``.

    Consecutive failures at most ``gap_minutes`` apart share a burst, so a time bucket of that width
    never spans two bursts. Only the buckets need sorting, and their number per pair is bounded by
    elapsed time regardless of how many files fail.
    """
    bucketed_failures = failures.withColumn(
        "slot", floor_to_minutes(col("started_at"), gap_minutes)
    )
    pair_window = Window.partitionBy("pair_id").orderBy("slot")
    burst_window = Window.partitionBy("pair_id", "burst")
    is_burst_start = col("first") > lag("last").over(pair_window) + minutes(gap_minutes)
    buckets = (
        bucketed_failures.groupBy("pair_id", "slot")
        .agg(
            F.min("started_at").alias("first"),
            F.max("started_at").alias("last"),
            count("*").alias("n"),
        )
        .withColumn("opens_burst", is_burst_start)
        .withColumn("burst", count_if(col("opens_burst")).over(pair_window))
        .select(
            "pair_id",
            "slot",
            F.min("first").over(burst_window).alias("first_failure"),
            F.max("last").over(burst_window).alias("last_failure"),
            F.sum("n").over(burst_window).alias("n_failures"),
        )
        .filter(col("n_failures") >= min_failures)
    )

    burst_columns = ["pair_id", "first_failure", "last_failure", "n_failures"]
    most_frequent_first = struct((-col("n")).alias("rank"), "error_code")
    main_error_code = min_if(isnotnull("error_code"), most_frequent_first)["error_code"]
    detail_columns = ("rel_path", "error_code")
    return (
        Lookup(buckets, "pair_id", "slot")
        .join(bucketed_failures)
        .groupingSets(
            [[*burst_columns, column] for column in detail_columns],
            *burst_columns,
            *detail_columns
        )
        .agg(count("*").alias("n"))
        .groupBy(*burst_columns)
        .agg(
            count("rel_path").alias("n_files"), main_error_code.alias("main_error_code")
        )
    )
