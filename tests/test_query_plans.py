"""Test the physical plan properties that let validation queries scale to large tables."""

import re

import pytest

from tableferry.queries import catalog


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        catalog()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str, table: str) -> list[list[str]]:
    scans = [block for block in plan.split("\n\n") if f"/{table}.parquet" in block]
    return [re.findall(r"(\w+):", scan.partition("ReadSchema:")[2]) for scan in scans]


@pytest.mark.parametrize(
    ("name", "shuffles", "columns"),
    [
        ("total_rows_check", 1, ["pair_id"]),
        ("rows_per_group_diff", 1, ["pair_id", "date", "market", "status", "quantity"]),
        ("approx_distinct_keys", 1, ["pair_id", "record_id"]),
        ("approx_amount_quantiles", 1, ["pair_id", "amount"]),
        ("count_drilldown", 2, ["pair_id", "date"]),
        ("duplicate_entries_audit", 2, ["pair_id", "record_id"]),
    ],
)
def test_tables_are_scanned_once_with_column_pruning(plan_of, name, shuffles, columns):
    plan = plan_of(name)
    assert (
        get_scanned_columns(plan, "source_rows")
        == get_scanned_columns(plan, "destination_rows")
        == [columns]
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["history_scan", "history_canonical", "resolve_spec"])
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "missing_key_ranges",
        "time_travel_drift",
        "copy_peak_concurrency",
        "copy_batches",
    ],
)
def test_order_dependent_queries_do_not_shuffle_a_pair_into_one_partition(
    plan_of, name
):
    assert not re.search(
        r"SinglePartition|hashpartitioning\(pair_id#\w+, \d+\)", plan_of(name)
    )


def test_schemas_are_not_parsed_row_by_row(plan_of):
    assert "EvalPython" not in plan_of("schema_diff")


def test_group_moves_query_scans_source_once(plan_of):
    assert len(get_scanned_columns(plan_of("group_moves"), "source_rows")) == 1


def test_all_columns_are_profiled_in_one_scan(plan_of):
    plan = plan_of("column_profile_diff")
    assert [
        len(get_scanned_columns(plan, f"{side}_rows"))
        for side in ("source", "destination")
    ] == [1, 1]
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
