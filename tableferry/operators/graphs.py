"""Longest paths and connected components on DataFrames.

Both algorithms contract the graph and materialize the result in each iteration.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from tableferry.operators.lookup import Lookup
from tableferry.sources.workspace import materialize_and_measure

# Weights on a cycle double each iteration. This cap exceeds any real path and prevents overflow.
_MAX_WEIGHT = 1 << 60
EDGES_PER_TASK = 500_000


def longest_paths(edges: DataFrame) -> DataFrame:
    """Compute the maximum total ``weight`` of a path to each ``node`` that has a ``parent``.

    Returns ``node, depth``. The depth is null for nodes on a cycle or downstream of one. Weights
    must be non-negative.

    Each iteration resolves the edges whose parent has no pending dependencies, and bypasses parents
    with exactly one (pointer jumping). A chain of n nodes thus takes about log2(n) iterations, and
    the number of edges never grows. Rows with a null parent hold the depth known so far. Once at
    most ``EDGES_PER_TASK`` rows remain, they are resolved in a single task.
    """
    progress_metrics = {
        "rows": count("*"),
        "settled": count_if("settled"),
        "waiting": count("parent"),
    }
    state = edges.selectExpr(
        "node", "parent", "bigint(weight) AS weight", "true AS settled"
    )
    while True:
        state, counts = materialize_and_measure(state, **progress_metrics)
        if counts["rows"] <= EDGES_PER_TASK:
            schema = state.select("node", "weight").schema
            return (
                state.coalesce(1)
                .mapInArrow(_resolve_depths_locally, schema)
                .toDF("node", "depth")
            )
        if not (counts["settled"] and counts["waiting"]):
            break
        state = _contract_paths(state.drop("settled"))
    return state.groupBy("node").agg(
        expr("IF(count(parent) = 0, max(weight), NULL) AS depth")
    )


def _resolve_depths_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute depths in memory by visiting a bounded number of edges in topological order."""
    depths = {}
    in_degree = Counter()
    children = defaultdict(list)
    node_type = None
    for batch in batches:
        node_type = batch["node"].type
        for node, parent, weight in _iter_tuples(
            batch.select(["node", "parent", "weight"])
        ):
            depths[node] = 0
            in_degree[node] += 1
            children[parent].append((node, weight))
    queue = [parent for parent in children if parent not in depths]
    for parent in queue:
        for node, weight in children.get(parent, ()):
            depths[node] = max(depths[node], depths.get(parent, 0) + weight)
            in_degree[node] -= 1
            if not in_degree[node]:
                queue.append(node)
    if depths:
        resolved_depths = [
            None if in_degree[node] else depth for node, depth in depths.items()
        ]
        yield pa.record_batch(
            {
                "node": pa.array(list(depths), node_type),
                "weight": pa.array(resolved_depths, "int64"),
            }
        )


def _contract_paths(state: DataFrame) -> DataFrame:
    parents = state.groupBy("node").agg(
        expr("count(parent) AS n_grandparents"),
        expr("max(parent) AS grandparent"),
        expr("max(IF(parent IS NULL, NULL, weight)) AS further_weight"),
        expr("max(IF(parent IS NULL, weight, NULL)) AS known_depth"),
    )
    inherited_depth = (
        "struct(NULL AS parent, weight + coalesce(known_depth, 0) AS weight)"
    )
    shortcut_edge = "struct(grandparent AS parent, weight + further_weight AS weight)"
    replacements = f"""
        CASE coalesce(n_grandparents, 0)
            WHEN 0 THEN array({inherited_depth})
            WHEN 1 THEN array({inherited_depth}, {shortcut_edge})
            ELSE array(struct(parent, weight))
        END
    """
    is_resolved = "parent IS NOT NULL AND grandparent IS NULL"
    return (
        Lookup(parents.withColumnRenamed("node", "parent"), "parent")
        .join(state, "left")
        .selectExpr("node", f"inline({replacements})", f"{is_resolved} AS settled")
        .groupBy("node", "parent")
        .agg(
            expr(f"least(max(weight), {_MAX_WEIGHT}) AS weight"),
            expr("bool_or(settled) AS settled"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges ``(a, b)``, returning ``node, component``.

    Each component is labelled with one of its nodes. Every iteration uses a new hash to merge each
    node into its lowest-hash neighbour, which takes O(log n) iterations regardless of the shape of
    the graph (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Once
    at most ``EDGES_PER_TASK`` edges remain, they are merged in a single task.
    """
    merges: list[Lookup] = []
    while True:
        edges, counts = materialize_and_measure(
            edges.select("a", "b"), edges=count("*")
        )
        if counts["edges"] <= EDGES_PER_TASK:
            break
        merge = Lookup(_pick_neighbours(edges, seed=len(merges)), "node")
        merges.append(merge)
        one_end_merged = merge.join(edges.selectExpr("a AS node", "b"))
        edges = (
            merge.join(one_end_merged.selectExpr("component AS a", "b AS node"))
            .filter("a != component")
            .selectExpr("least(a, component) AS a", "greatest(a, component) AS b")
            .distinct()
        )

    labels = (
        edges.coalesce(1)
        .mapInArrow(_union_find, edges.schema)
        .toDF("node", "component")
    )
    for merge in reversed(merges):
        joined = Lookup(labels, "node").join(merge.table.toDF("member", "node"), "left")
        labels = joined.selectExpr(
            "member AS node", "coalesce(component, node) AS component"
        )
    return labels


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a bounded number of edges and yield an edge from each node to its root."""
    parents, schema = {}, None

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        schema = batch.schema
        for a, b in _iter_tuples(batch):
            parents[find_root(a)] = find_root(b)
    if parents:
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [find_root(node) for node in nodes]], schema=schema
        )


def _pick_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (f"struct(xxhash64({seed}, {end}) AS rank, {end} AS node)" for end in "ab")
    return (
        edges.selectExpr(f"least({a}, {b}) AS lesser", "explode(array(a, b)) AS node")
        .groupBy("node")
        .agg(expr("min(lesser).node AS component"))
    )


def _iter_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each row, converting struct values to tuples so that they are hashable."""
    for row in zip(*batch.to_pydict().values()):
        yield tuple(
            tuple(cell.values()) if isinstance(cell, dict) else cell for cell in row
        )
