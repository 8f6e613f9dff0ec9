"""Streaming status tables for monitoring a running migration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, to_json, when
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.aggregates import max_if, sum_if
from tableferry.functions.fingerprints import ROW_HASH, row_hash
from tableferry.functions.times import floor_to_minutes, seconds_between
from tableferry.operators.history import COMMIT_KEY, commit_content
from tableferry.operators.merges import UPDATE_TIME_COLUMN
from tableferry.operators.sides import (
    SIDES,
    counts_differ,
    is_from_side,
    side_counts,
    union_sides,
)
from tableferry.sources.partitioned_table import PartitionedTable
from tableferry.streaming.runner import upsert_streaming_aggregate

_OUTCOMES = ("copied", "skipped", "failed")


def reconcile_groups(
    source: DataFrame,
    destination: DataFrame,
    table: PartitionedTable,
    group: str = "date",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain source and destination row counts per pair and group, with one state row each."""
    keys = ("pair_id", group)
    status_df = (
        union_sides(
            source.select(*keys, UPDATE_TIME_COLUMN),
            destination.select(*keys, UPDATE_TIME_COLUMN),
        )
        .groupBy(*keys)
        .agg(*side_counts(), F.max(UPDATE_TIME_COLUMN).alias("newest_update"))
        .select(
            *keys,
            "source_count",
            "destination_count",
            (~counts_differ()).alias("is_match"),
            "newest_update",
        )
    )
    return upsert_streaming_aggregate(status_df, table, keys, f"`{group}`", every)


def match_commits(
    source: DataFrame,
    destination: DataFrame,
    table: PartitionedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Track each commit's replication lag and state: pending, destination_only, matched or different.

    Either side can arrive arbitrarily late, so this uses an aggregation instead of a stream-stream
    join, which would need a time bound. The state store holds only a timestamp and a fingerprint
    per side, not the full commits.
    """
    commits = (
        union_sides(source, destination)
        .withColumn("content", to_json(commit_content(source)))
        .select(*COMMIT_KEY, "commit_time", "is_source", row_hash(["content"]))
    )
    hashes_match = F.min(ROW_HASH) == F.max(ROW_HASH)
    state = (
        when(isnull("destination_time"), "pending")
        .when(isnull("source_time"), "destination_only")
        .when(col("alike"), "matched")
        .otherwise("different")
    )
    commit_times = [
        max_if(is_from_side(side), "commit_time").alias(f"{side}_time")
        for side in SIDES
    ]
    delay = seconds_between(col("source_time"), col("destination_time"))
    status_df = (
        commits.groupBy(*COMMIT_KEY)
        .agg(*commit_times, hashes_match.alias("alike"))
        .select(
            *COMMIT_KEY,
            state.alias("state"),
            "source_time",
            "destination_time",
            delay.alias("delay_seconds"),
        )
    )
    return upsert_streaming_aggregate(
        status_df, table, COMMIT_KEY, "pair_id, shiftright(version, 12)", every
    )


def track_progress(
    attempts: DataFrame,
    table: PartitionedTable,
    window_minutes: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate attempts, then count outcomes and bytes copied per pair and time window."""
    status = col("status")
    window_start = floor_to_minutes(col("started_at"), window_minutes).alias(
        "window_start"
    )
    keys = ("pair_id", "window_start")
    progress_df = (
        attempts.select("attempt_id", "pair_id", window_start, "status", "length")
        .dropDuplicates(["attempt_id"])
        .groupBy(*keys)
        .agg(
            *[
                count_if(status == outcome).alias(f"n_{outcome}")
                for outcome in _OUTCOMES
            ],
            count_if(status.isNull() | ~status.isin(*_OUTCOMES)).alias("n_other"),
            sum_if(status == "copied", "length").alias("bytes_copied"),
        )
    )
    return upsert_streaming_aggregate(
        progress_df, table, keys, "date(window_start), hour(window_start)", every
    )
