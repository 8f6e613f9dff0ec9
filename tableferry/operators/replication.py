"""Replication status checks based on each pair's source and destination commit histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tableferry.functions.aggregates import max_if, min_if
from tableferry.functions.times import seconds_between
from tableferry.operators.history import COMMIT_KEY, join_commits
from tableferry.operators.lookup import Lookup
from tableferry.operators.running import with_running_aggregates
from tableferry.operators.sides import SIDES, count_sides, is_from_side, union_sides

# Operations whose numOutputRows metric counts rows that were added to the table.
_APPENDING_OPERATIONS = ("WRITE", "STREAMING UPDATE", "CREATE TABLE AS SELECT")


def get_latest_versions(history: DataFrame, output_column: str) -> Lookup:
    """Return a lookup of each pair's highest version, aliased as ``output_column``."""
    return Lookup(
        history.groupBy("pair_id").agg(F.max("version").alias(output_column)), "pair_id"
    )


def replication_state(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Classify each pair's replica as not_started, forked, behind, ahead or level."""
    in_source = col("in_source")
    in_destination = col("in_destination")
    destination_version = col("destination_version")
    is_pending = in_source & (
        destination_version.isNull() | (col("version") > destination_version)
    )
    state = (
        when(destination_version.isNull(), "not_started")
        .when(isnotnull("fork_version"), "forked")
        .when(col("commits_behind") > 0, "behind")
        .when(col("source_version") == destination_version, "level")
        .otherwise("ahead")
    )
    metrics = (
        get_latest_versions(destination, "destination_version")
        .join(join_commits(source, destination), "left")
        .groupBy("pair_id")
        .agg(
            max_if(in_source, "version").alias("source_version"),
            F.max(destination_version).alias("destination_version"),
            min_if(in_source & in_destination & ~col("alike"), "version").alias(
                "fork_version"
            ),
            count_if(is_pending).alias("commits_behind"),
            min_if(is_pending, "source_time").alias("behind_since"),
        )
    )
    return metrics.select("pair_id", state.alias("state"), *metrics.columns[1:])


def version_gaps(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Find gaps within each version history and count the missing versions the other side has.

    For each side, the versions of both sides are grouped by that side's nearest preceding version.
    Each group holds the other side's versions within a gap, plus the version that closes the gap.
    """
    version, prev_version, next_version, is_present = map(
        col, ("version", "below", "above", "own")
    )
    has_version = {side: col(f"{side}_count") > 0 for side in SIDES}
    versions = with_running_aggregates(
        count_sides(source, destination, COMMIT_KEY),
        ["pair_id"],
        ["version"],
        maxima={side: when(has_version[side], version) for side in SIDES},
        include_current=False,
    )
    side_structs = [
        struct(
            lit(side).alias("side"),
            col(side).alias("below"),
            has_version[side].alias("own"),
        )
        for side in SIDES
    ]
    return (
        versions.select("pair_id", version, inline(array(*side_structs)))
        .filter(prev_version.isNotNull() & (~is_present | (version - 1 > prev_version)))
        .groupBy("pair_id", "side", prev_version)
        .agg(
            max_if(is_present, version).alias("above"),
            count_if(~is_present).alias("n_on_other_side"),
        )
        .filter(next_version.isNotNull())
        .select(
            "pair_id",
            "side",
            (prev_version + 1).alias("first_version"),
            (next_version - 1).alias("last_version"),
            (next_version - 1 - prev_version).alias("n_missing"),
            "n_on_other_side",
        )
    )


def time_travel_drift(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return the version a time travel query resolves to on each side at each source commit time.

    This is an as-of join, implemented as a running maximum over both sides' commits in time order.
    """
    source, destination = (
        history.select(*COMMIT_KEY, "commit_time") for history in (source, destination)
    )
    # Break timestamp ties so that commits that could raise a row's running maximum sort before it.
    timeline = with_running_aggregates(
        union_sides(source, destination),
        ["pair_id"],
        ["commit_time", "is_source", desc("version")],
        maxima={
            f"{side}_version": when(is_from_side(side), col("version"))
            for side in SIDES
        },
    )
    return (
        timeline.filter("is_source")
        .join(
            destination.withColumnRenamed("commit_time", "copied_at"),
            list(COMMIT_KEY),
            "left",
        )
        .select(
            *COMMIT_KEY,
            col("commit_time").alias("as_of"),
            "source_version",
            "destination_version",
            col("source_version")
            .eqNullSafe(col("destination_version"))
            .alias("same_version"),
            seconds_between(col("commit_time"), col("copied_at")).alias(
                "shift_seconds"
            ),
        )
    )


def explain_count_gaps(
    source_rows: DataFrame,
    destination_rows: DataFrame,
    source_history: DataFrame,
    destination_history: DataFrame,
) -> DataFrame:
    """Split each pair's row count difference into replication lag and an unexplained remainder."""
    count_diffs = count_sides(source_rows, destination_rows, ["pair_id"]).select(
        "pair_id", (col("source_count") - col("destination_count")).alias("row_gap")
    )
    pending_rows = when(isnull("copied"), col("net_rows"))
    lag = (
        source_history.select(*COMMIT_KEY, _net_row_change().alias("net_rows"))
        .join(
            destination_history.select(*COMMIT_KEY, lit(True).alias("copied")),
            list(COMMIT_KEY),
            "full",
        )
        .groupBy("pair_id")
        .agg(
            count(pending_rows).alias("pending_commits"),
            F.sum(pending_rows).alias("pending_rows"),
        )
    )
    verdict = (
        when(col("unexplained_rows") != 0, "unexplained")
        .when(col("pending_commits") > 0, "lag")
        .otherwise("level")
    )
    return (
        count_diffs.join(lag, "pair_id", "full")
        .fillna(0, ["row_gap", "pending_commits", "pending_rows"])
        .withColumn("unexplained_rows", col("row_gap") - col("pending_rows"))
        .withColumn("verdict", verdict)
    )


def _net_row_change() -> Column:
    """Compute a commit's net row change from its metrics; missing or invalid metrics count as 0."""

    def parse_metric(name: str) -> Column:
        raw_value = col("operation_metrics")[name]
        return when(
            raw_value.rlike(r"\A[0-9]{1,12}\z"), raw_value.cast("bigint")
        ).otherwise(0)

    operation = col("operation")
    merge_net_rows = parse_metric("numTargetRowsInserted") - parse_metric(
        "numTargetRowsDeleted"
    )
    return (
        when(operation.isin(*_APPENDING_OPERATIONS), parse_metric("numOutputRows"))
        .when(operation == "MERGE", merge_net_rows)
        .when(operation == "DELETE", -parse_metric("numDeletedRows"))
        .otherwise(0)
    )
