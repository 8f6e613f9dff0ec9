"""Validation results per check, pair and wave, derived from group counts and joined commits.

``group_counts`` is the output of ``counts.PairGroups.count`` and ``commits`` is the output of
``history.join_commits``. Totals are sums of the group counts, so rows are read only once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tableferry.functions.aggregates import max_if, min_if, sum_if
from tableferry.operators.history import is_unmatched
from tableferry.operators.lookup import Lookup
from tableferry.operators.manifests import needs_copy
from tableferry.operators.sides import SIDES, counts_differ, side_sums, union_tables

CHECKS = ("total_rows", "rows_per_group", "history")


def compute_pair_metrics(
    pairs: DataFrame, group_counts: DataFrame, commits: DataFrame
) -> DataFrame:
    """Add the metrics used by the checks to each row of ``pairs``, defaulting to 0."""
    in_source = col("source_count") > 0
    row_metrics = group_counts.groupBy("pair_id").agg(
        *side_sums(),
        *[count_if(col(f"{side}_count") > 0).alias(f"{side}_groups") for side in SIDES],
        count_if(counts_differ()).alias("differing_groups"),
        count_if(in_source & (counts_differ() | isnull("group_key"))).alias(
            "unmatched_groups"
        ),
    )
    commit_metrics = commits.groupBy("pair_id").agg(
        *[count_if(f"in_{side}").alias(f"{side}_commits") for side in SIDES],
        count_if(is_unmatched("source")).alias("unmatched_commits"),
    )
    joined = pairs.join(row_metrics, "pair_id", "left").join(
        commit_metrics, "pair_id", "left"
    )
    return joined.fillna(0, row_metrics.columns[1:] + commit_metrics.columns[1:])


def build_check_report(metrics: DataFrame) -> DataFrame:
    """Return three rows per pair, one for each of ``CHECKS``, evaluated independently.

    ``metrics`` must include ``grouping``. If it is null, the group check fails with null counts.
    """

    def build_check(name: str, metric: str, n_diff: Column, can_run: Column) -> Column:
        counts = {f"n_{side}": col(f"{side}_{metric}") for side in SIDES} | {
            "n_diff": n_diff
        }
        return struct(
            lit(name).alias("check_name"),
            *[when(can_run, count).alias(column) for column, count in counts.items()],
            (can_run & (n_diff == 0)).alias("passed"),
        )

    row_count_diff = F.abs(col("source_count") - col("destination_count"))
    checks = array(
        build_check("total_rows", "count", row_count_diff, lit(True)),
        build_check(
            "rows_per_group", "groups", col("differing_groups"), isnotnull("grouping")
        ),
        build_check("history", "commits", col("unmatched_commits"), lit(True)),
    )
    return metrics.select("pair_id", inline(checks))


def pair_verdicts(report: DataFrame) -> DataFrame:
    """Summarize ``build_check_report`` per pair: each check's difference and the overall result."""
    name = col("check_name")
    passed = col("passed")
    failed_checks = [
        when(bool_or((name == check) & ~passed), check) for check in CHECKS
    ]
    return report.groupBy("pair_id").agg(
        *[max_if(name == check, "n_diff").alias(f"{check}_diff") for check in CHECKS],
        concat_ws(",", *failed_checks).alias("failed_checks"),
        bool_and(passed).alias("passed"),
    )


def folder_verdicts(metrics: DataFrame) -> DataFrame:
    """Return each pair's status: its ``problem`` if set, else whether all three checks passed.

    ``metrics`` must include ``grouping``, ``problem``, the underlying ``error`` and ``warning``.
    """
    groups_match = isnotnull("grouping") & (col("differing_groups") == 0)
    history_match = col("unmatched_commits") == 0
    results = {
        "source_count": col("source_count"),
        "destination_count": col("destination_count"),
        "groups_match": groups_match,
        "history_match": history_match,
    }
    status = when(~counts_differ() & groups_match & history_match, "passed").otherwise(
        "failed"
    )
    return metrics.select(
        "pair_id",
        coalesce("problem", status).alias("status"),
        *[
            when(isnull("problem"), result).alias(name)
            for name, result in results.items()
        ],
        "error",
        "warning",
    )


def legacy_wave_report(metrics: DataFrame) -> DataFrame:
    """Report each wave as if it ran sequentially and stopped at its first failing pair.

    The group check covers source groups only. All pairs are checked at once, and those after the
    first failure are reported as not_run. ``metrics`` must include ``wave_id`` and ``grouping``.
    """
    checks = {
        "total_ok": ~counts_differ(),
        "groups_ok": isnotnull("grouping") & (col("unmatched_groups") == 0),
        "history_ok": col("unmatched_commits") == 0,
    }
    failed = metrics.filter(~reduce(Column.__and__, checks.values()))
    first_failures = Lookup(
        failed.groupBy("wave_id").agg(F.min("pair_id").alias("stop")), "wave_id"
    )
    pair_id, stop_id = col("pair_id"), col("stop")
    status = (
        when(pair_id == stop_id, "failed")
        .when(pair_id > stop_id, "not_run")
        .otherwise("passed")
    )
    return first_failures.join(metrics, "left").select(
        "pair_id",
        "wave_id",
        status.alias("status"),
        *[
            when(status != "not_run", passed).alias(name)
            for name, passed in checks.items()
        ],
    )


def wave_readiness(
    specs: DataFrame, files: DataFrame, row_counts: DataFrame, commits: DataFrame
) -> DataFrame:
    """Report wave readiness. Pending files, row count mismatches or unmatched commits block a wave.

    ``files`` comes from ``manifests.match_source_files``; ``row_counts`` has both counts per pair.
    """
    pending_files = files.filter(needs_copy(compare_lengths=True))
    blockers = [
        pending_files.select("pair_id", col("source_length").alias("due_bytes")),
        row_counts.filter(counts_differ()).select("pair_id", lit(1).alias("row_gap")),
        commits.filter(is_unmatched("source")).select(
            "pair_id", lit(1).alias("history_gap")
        ),
    ]
    blocker_columns = ("due_bytes", "row_gap", "history_gap")
    blockers_per_pair = (
        union_tables(*blockers)
        .groupBy("pair_id")
        .agg(*[F.sum(column).alias(column) for column in blocker_columns])
    )
    is_blocked = coalesce(*blocker_columns).isNotNull()
    return (
        specs.join(blockers_per_pair, "pair_id", "left")
        .groupBy("wave_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count("due_bytes").alias("pairs_with_due_files"),
            sum_if(is_blocked, "due_bytes").alias("due_bytes"),
            F.count("row_gap").alias("pairs_with_row_gap"),
            F.count("history_gap").alias("pairs_with_history_gap"),
            count_if(~is_blocked).alias("ready_pairs"),
            min_if(is_blocked, "pair_id").alias("first_blocker"),
        )
        .withColumn("ready", isnull("first_blocker"))
    )
