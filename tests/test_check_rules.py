"""Tests for the row count, group count and history checks, using hand-computed results."""

import pytest

from tableferry.operators import counts, history
from tableferry.plans.scan_validation import validate_scans
from tableferry.plans.table_copy import compare_groups
from tests.support.tables import to_sorted_tuples

COMMIT_DEFAULTS = {
    "version": "0L",
    "commit_time": "TIMESTAMP_NTZ '2024-01-01'",
    "operation": "'WRITE'",
    "operation_parameters": "map('a', '1', 'b', '2')",
    "operation_metrics": "CAST(NULL AS MAP<STRING, STRING>)",
}


def specs(spark):
    return spark.sql("SELECT 1L pair_id, 'Market' group_column")


def create_markets_df(spark, *markets):
    return spark.createDataFrame(
        [(1, market) for market in markets], "pair_id long, market string"
    )


def commits(spark, *overrides: dict[str, str]):
    projections = (
        ", ".join(f"{sql} {name}" for name, sql in (COMMIT_DEFAULTS | override).items())
        for override in overrides
    )
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT 1L pair_id, {projection}" for projection in projections
        )
    )


def find_group_mismatches(spark, source, destination) -> tuple[list, list]:
    grouper = counts.PairGrouper(specs(spark), ["market"])
    counts_df = grouper.count(
        create_markets_df(spark, *source), create_markets_df(spark, *destination)
    )
    return to_sorted_tuples(counts.differing_groups(counts_df)), to_sorted_tuples(
        counts.find_unmatched_source_groups(counts_df)
    )


def find_unmatched_commits(source_df, destination_df) -> tuple[list, list]:
    strict_df = history.unmatched_commits(
        history.join_commits(source_df, destination_df)
    )
    legacy_df = history.find_unmatched_source_commits(
        history.join_commits(source_df, destination_df, True)
    )
    return to_sorted_tuples(strict_df["side", "version"]), to_sorted_tuples(
        legacy_df.select("version")
    )


def test_only_legacy_rule_ignores_destination_only_group(spark):
    strict, legacy = find_group_mismatches(spark, ["both", "lost"], ["both", "extra"])
    assert strict == [(1, "extra", None, 1), (1, "lost", 1, None)]
    assert legacy == [(1, "lost", 1, None)]


def test_only_legacy_rule_flags_matching_null_group(spark):
    assert find_group_mismatches(spark, [None, None], [None, None]) == (
        [],
        [(1, None, 2, None)],
    )


@pytest.mark.parametrize(
    "group_by", ["count", "n.y", "CAST(count AS STRING)", "count AS other"]
)
def test_compare_groups_accepts_any_grouping_expression(spark, group_by):
    source_df = spark.range(2).selectExpr("id count", "struct(id AS y) n")
    comparison_df = compare_groups(source_df, source_df.filter("count = 0"), group_by)
    assert to_sorted_tuples(comparison_df) == [("0", 1, 1, True), ("1", 1, 0, False)]


def test_extra_destination_commit_is_reported_but_passes_validation(spark):
    histories = commits(spark, {}), commits(spark, {}, {"version": "1L"})
    assert find_unmatched_commits(*histories) == ([("destination_only", 1)], [])
    matching_dfs = create_markets_df(spark, "x"), create_markets_df(spark, "x")
    validate_scans(
        specs(spark), matching_dfs, histories, groupings=["market"], on_failure="raise"
    )


def test_null_fields_match_null_but_not_empty_map(spark):
    source_df = commits(spark, {"operation": "string(NULL)"}, {"version": "1L"})
    empty_metrics = {
        "version": "1L",
        "operation_metrics": "CAST(map() AS MAP<STRING, STRING>)",
    }
    strict, legacy = find_unmatched_commits(
        source_df, commits(spark, {"operation": "string(NULL)"}, empty_metrics)
    )
    assert (strict, legacy) == ([("destination_only", 1), ("source_only", 1)], [(1,)])


def test_only_legacy_rule_is_sensitive_to_map_entry_order(spark):
    reordered_df = commits(spark, {"operation_parameters": "map('b', '2', 'a', '1')"})
    assert find_unmatched_commits(commits(spark, {}), reordered_df) == ([], [(0,)])


def test_commit_timestamps_are_ignored(spark):
    later_commit_df = commits(spark, {"commit_time": "TIMESTAMP_NTZ '2025-06-01'"})
    assert find_unmatched_commits(commits(spark, {}), later_commit_df) == ([], [])


def test_all_checks_run_even_if_first_fails(spark):
    mismatched_dfs = create_markets_df(spark, "x", "x", "y"), create_markets_df(
        spark, "x"
    )
    histories = commits(spark, {}), commits(spark, {"operation": "'MERGE'"})
    report = validate_scans(
        specs(spark), mismatched_dfs, histories, groupings=["market"]
    )
    assert to_sorted_tuples(report.verdicts) == [
        (1, "history", 1, 1, 1, False),
        (1, "rows_per_group", 2, 1, 2, False),
        (1, "total_rows", 3, 1, 2, False),
    ]
