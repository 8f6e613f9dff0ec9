"""Every query that SQL can state gives the same columns and rows as its statement in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tableferry.operators import graphs, lookup
from tableferry.queries import catalog, duckdb_statement
from tableferry.session import run_concurrently
from tests.support.tables import (
    NO_COALESCING_CONF,
    assert_same_rows,
    run_duckdb,
    settings,
    to_sorted_tuples,
)

QUERIES_WITH_SQL = [name for name in catalog() if duckdb_statement(name)]


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict[str, Future]:
    """The selected queries, run side by side over tables that stay spread over all partitions."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_query_matches_its_statement.__name__
    }

    def run(name: str) -> pa.Table:
        return catalog()[name](spark, data_dir).toArrow()

    with settings(spark, NO_COALESCING_CONF), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run, name) for name in sorted(selected)}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_statement(results, data_dir, name):
    expected = run_duckdb(data_dir, duckdb_statement(name))
    actual = results[name].result()

    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_every_query_gives_the_same_rows_when_nothing_is_small(
    spark, awkward_dir, monkeypatch
):
    """Without broadcasts, and with graphs that no task can finish on its own."""

    def run(name: str) -> pa.Table:
        return catalog()[name](spark, awkward_dir).drop("elapsed_seconds").toArrow()

    unstated = [name for name in catalog() if name not in QUERIES_WITH_SQL]
    expected = dict(zip(unstated, run_concurrently(spark, run, unstated)))
    expected |= {
        name: run_duckdb(awkward_dir, duckdb_statement(name))
        for name in QUERIES_WITH_SQL
    }
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        results = run_concurrently(spark, run, expected)
    for (name, rows), result in zip(expected.items(), results):
        assert_same_rows(
            [(name, *row) for row in to_sorted_tuples(result)],
            [(name, *r) for r in to_sorted_tuples(rows)],
        )
