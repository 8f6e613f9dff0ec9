"""Tests for the general-purpose operators, with inputs spread over many partitions."""

import random
from functools import cache

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

from tableferry.operators import graphs, lookup
from tableferry.operators.running import with_running_aggregates
from tests.support.tables import assert_same_rows, settings, to_sorted_tuples


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record ``materialize_and_measure`` calls to count the iterations of a graph algorithm."""
    original = graphs.materialize_and_measure
    calls = []

    def record_call(df, **metrics):
        calls.append(df)
        return original(df, **metrics)

    monkeypatch.setattr(graphs, "materialize_and_measure", record_call)
    return calls


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("group_by", [[], ["g"]])
def test_running_aggregates_match_window_functions(
    spark, many_partitions, group_by, include_current
):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 11 END g",
        "IF(id % 5 = 0 OR id < 900, NULL, hash(id)) x",
    )
    window = (
        Window.partitionBy(lit(0), *group_by)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    expected = df.select(
        "*", zeroifnull(F.sum("x").over(window)), F.max("x").over(window)
    )
    aggregates = {"sums": {"sum": col("x")}, "maxima": {"max": col("x")}}
    actual = with_running_aggregates(
        df, group_by, ["id"], include_current=include_current, **aggregates
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    df = spark.range(600, numPartitions=6).selectExpr(
        "nullif(greatest(id % 9, 3), 8) key", "id"
    )
    lookup_df = spark.createDataFrame(
        [(3, "a"), (3, "b"), (4, "c"), (None, "d")], "key long, v string"
    )
    assert_same_rows(
        lookup.Lookup(lookup_df, "key").join(df, how), df.join(lookup_df, "key", how)
    )


def test_non_broadcast_lookup_splits_skewed_key(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    df = spark.range(6400, numPartitions=64).selectExpr("id * 0 key")
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup.Lookup(spark.range(3).toDF("key"), "key").join(df)
        partition_sizes = to_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    assert max(size for _, size in partition_sizes) <= 6400 / 4


@pytest.mark.parametrize("limit", [0, lookup.BROADCAST_BYTES])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_evaluates_input_once(spark, monkeypatch, how, limit):
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    df = spark.range(5000).mapInArrow(count_rows, "id long")
    lookup.Lookup(spark.range(0, 5000, 50), "id").join(df, how).collect()
    assert row_count.value == 5000


@pytest.mark.parametrize("limit", [0, lookup.BROADCAST_BYTES])
def test_lookup_supports_null_safe_join(spark, monkeypatch, limit):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    df = spark.createDataFrame(
        [(None, 1), (1, None), (None, None), (1, 1)], "a int, b int"
    )
    null_safe_lookup = lookup.Lookup(df.filter("a IS NULL"), "a", "b", match_nulls=True)
    assert_same_rows(null_safe_lookup.join(df, "left_anti"), [(1, None), (1, 1)])


@pytest.mark.parametrize("per_task", [0, 70, graphs.EDGES_PER_TASK])
def test_longest_paths_in_random_graph_with_cycles(spark, monkeypatch, per_task):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", per_task)
    rng = random.Random(5)
    edges = [
        (n, rng.randrange(max(n - 9, 0), n), rng.randrange(3))
        for n in [*range(1, 60)] * 2
    ]
    edges = [*rng.sample(edges, 75), (45, 55, 1), (55, 45, 0), (70, 70, 1), (71, 70, 1)]

    @cache
    def get_depth(node: int, steps_left: int = 80) -> float:
        if not steps_left:
            return float("inf")
        path_lengths = (
            get_depth(parent, steps_left - 1) + w
            for child, parent, w in edges
            if child == node
        )
        return max(path_lengths, default=0)

    expected = {
        (node, None if get_depth(node) == float("inf") else get_depth(node))
        for node, *_ in edges
    }
    edges_df = spark.createDataFrame(edges, "node int, parent int, weight int")
    assert_same_rows(graphs.longest_paths(edges_df), expected)


def test_longest_paths_converge_quickly_on_long_chain(spark, passes, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 0)
    chain_df = spark.range(1, 1001).selectExpr("id node", "id - 1 parent", "1 weight")
    assert_same_rows(graphs.longest_paths(chain_df), [(n, n) for n in range(1, 1001)])
    materialized_edges, *iterations = passes
    assert len(iterations) <= 11


@pytest.mark.parametrize("per_task", [0, 200, graphs.EDGES_PER_TASK])
def test_connected_components_converge_quickly_on_chains_and_stars(
    spark, passes, monkeypatch, per_task
):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", per_task)
    edges = [(n, n + 1) for n in range(999)] + [(1000, n) for n in range(1001, 1500)]
    edges += [(2000, 2000), (3000, 3001), (3001, 3000)]
    edges_df = spark.createDataFrame(edges, "a int, b int")
    labels = to_sorted_tuples(graphs.connected_components(edges_df))
    assert len(labels) == 1503
    assert all(node // 1000 == component // 1000 for node, component in labels)
    assert len({component for _, component in labels}) == 4
    assert len(passes) <= 25
