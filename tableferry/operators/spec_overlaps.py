"""Spec conflicts and dependencies. Two roots overlap if they are equal or one contains the other.

All functions take routes from ``specs.accepted_routes``. They operate on distinct roots where
possible, to avoid a join explosion when many specs share a folder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tableferry.functions.aggregates import max_if
from tableferry.functions.paths import paths_overlap, path_prefixes
from tableferry.operators.graphs import connected_components, longest_paths
from tableferry.operators.lookup import Lookup
from tableferry.operators.sides import SIDES
from tableferry.operators.specs import unpivot_roots
from tableferry.sources.workspace import materialize


def find_conflicting_specs(routes: DataFrame) -> DataFrame:
    """Return one row for every two specs whose destinations overlap, with the conflict type.

    The output is quadratic in the number of specs that share a destination. Specs are repartitioned
    by id before the join to spread the work across all tasks. If thousands of specs may share a
    destination, ``count_conflicts`` reports the same specs without listing every combination.
    """
    outer = routes.select(
        col("destination_root").alias("outer_root"),
        col("pair_id").alias("outer_id"),
        col("source_root").alias("outer_source"),
    )
    n_partitions = routes.sparkSession.sparkContext.defaultParallelism
    inner = routes.repartition(n_partitions, "pair_id").withColumn(
        "outer_root", explode(path_prefixes(col("destination_root")))
    )
    is_nested = col("outer_root") != col("destination_root")
    conflict_type = (
        when(is_nested, "nested")
        .when(col("source_root") == col("outer_source"), "repeated")
        .otherwise("same_destination")
    )
    return (
        Lookup(outer, "outer_root")
        .join(inner)
        .filter(is_nested | (col("pair_id") < col("outer_id")))
        .select(
            least("pair_id", "outer_id").alias("pair_id"),
            greatest("pair_id", "outer_id").alias("other_pair_id"),
            conflict_type.alias("kind"),
            col("destination_root").alias("shared_root"),
        )
    )


def count_conflicts(routes: DataFrame) -> DataFrame:
    """Count conflicts by type for each spec reported by ``find_conflicting_specs``.

    Specs whose destinations are in the same directory tree share an ``outermost_root``.
    """
    route_counts = routes.groupBy("source_root", "destination_root").agg(
        count("*").alias("n_alike")
    )
    dst_counts = route_counts.groupBy("destination_root").agg(
        F.sum("n_alike").alias("n_here")
    )

    def build_root_counts(root: str, other: str) -> Column:
        n_nested = when(col(root) != col(other), col(f"n_{other}")).otherwise(0)
        root_columns = col(root).alias("destination_root"), col(f"n_{root}").alias(
            "n_here"
        )
        return struct(*root_columns, n_nested.alias("n_nested"))

    inner = dst_counts.toDF("inner", "n_inner").withColumn(
        "outer", explode(path_prefixes(col("inner")))
    )
    root_counts = array(
        build_root_counts("inner", "outer"), build_root_counts("outer", "inner")
    )
    conflicting_roots = (
        Lookup(dst_counts.toDF("outer", "n_outer"), "outer")
        .join(inner)
        .select("outer", inline(root_counts))
        .groupBy("destination_root", "n_here")
        .agg(
            F.min("outer").alias("outermost_root"), F.sum("n_nested").alias("n_nested")
        )
        .filter("n_here > 1 OR n_nested > 0")
    )
    conflict_counts = Lookup(conflicting_roots, "destination_root").join(route_counts)
    return (
        Lookup(conflict_counts, "source_root", "destination_root")
        .join(routes)
        .selectExpr(
            "pair_id",
            "outermost_root",
            "n_alike - 1 AS n_repeated",
            "n_here - n_alike AS n_same_destination",
            "n_nested",
        )
    )


def mark_overlaps(routes: DataFrame) -> DataFrame:
    """Add an ``overlaps`` flag. If false, no other copy affects the route's folders.

    It is true if either of the route's roots is at or below a conflicting root: one that equals
    or contains other roots, where at least one of the roots involved is a destination.
    """
    roots = unpivot_roots(
        routes, *[name for name in routes.columns if name != "pair_id"]
    )
    roots = roots.withColumn("folder", explode(path_prefixes(col("root"))))
    has_conflict = (
        "count(*) > 1 AND bool_or(folder = root) AND bool_or(side = 'destination')"
    )
    folders = roots.groupBy("folder").agg(expr(has_conflict).alias("contested"))
    return (
        roots.join(folders.filter("contested"), "folder", "left")
        .groupBy(*routes.columns)
        .agg((count("contested") > 0).alias("overlaps"))
    )


def _with_zones(routes: DataFrame) -> DataFrame:
    """Add ``destination_zone`` and ``source_zone`` to the routes.

    A zone is an outermost root among the destinations and the roots that overlap them, so no file
    belongs to two zones. ``source_zone`` is null for a source that nothing writes to.
    """
    zones = (
        _nested_roots(routes)
        .withColumn("root", explode(array("inner", "outer")))
        .groupBy("root")
        .agg(
            F.min("outer").alias("zone"),
            bool_or(col("inner_written") | col("outer_written")).alias("touched"),
        )
        .filter("touched")
    )
    roots = unpivot_roots(
        routes, *[name for name in routes.columns if name != "pair_id"]
    )
    return (
        Lookup(zones, "root")
        .join(roots)
        .groupBy(*routes.columns)
        .agg(
            *[
                max_if(col("side") == side, "zone").alias(f"{side}_zone")
                for side in SIDES
            ]
        )
    )


def assign_isolation_groups(routes: DataFrame) -> DataFrame:
    """Group the specs so that no group writes where another reads or writes.

    Returns ``pair_id, group_id, group_size, n_waves``; a group's id is its lowest ``pair_id``.
    """
    zoned = materialize(_with_zones(routes))
    edges = zoned.filter(col("source_zone") != col("destination_zone")).select(
        col("source_zone").alias("a"), col("destination_zone").alias("b")
    )
    components = connected_components(edges).toDF("destination_zone", "component")
    members = (
        Lookup(components, "destination_zone")
        .join(zoned, "left")
        .withColumn("component", coalesce("component", "destination_zone"))
    )
    groups = members.groupBy("component").agg(
        F.min("pair_id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct("wave_id").alias("n_waves"),
    )
    return (
        Lookup(groups, "component")
        .join(members)
        .select("pair_id", "group_id", "group_size", "n_waves")
    )


def compute_run_order(routes: DataFrame) -> DataFrame:
    """Schedule each spec one ``stage`` after all other specs that write to its source.

    Returns ``pair_id, n_feeders, stage, blocked``. Specs in or downstream of a dependency cycle
    are blocked and have a null stage.

    The graph has separate read and write nodes for each root. A spec is an edge of weight 0 from
    its read node to its write node; an overlap is an edge of weight 1 in the opposite direction.
    """
    nodes = materialize(_with_graph_nodes(routes))
    writers = nodes.groupBy("destination_root", "writes").agg(
        count("*").alias("n_specs")
    )
    readers = nodes.select("source_root", "reads").distinct()
    is_self_dependency = coalesce(col("writes.owner") == col("reads.owner"), lit(False))
    dependencies = materialize(
        Lookup(readers, "source_root")
        .join(Lookup(writers, "destination_root").join(_find_root_dependencies(nodes)))
        .select("reads", "writes", "n_specs", is_self_dependency.alias("own_output"))
    )

    downstream = Lookup(
        dependencies.groupBy("reads").agg(F.sum("n_specs").alias("n_writers")), "reads"
    )
    upstream = Lookup(dependencies.select("writes").distinct(), "writes")
    intermediate_specs = upstream.join(downstream.join(nodes, "left_semi"), "left_semi")
    edges = (
        dependencies.filter(~col("own_output"))
        .select("reads", "writes", lit(1))
        .union(intermediate_specs.select("writes", "reads", lit(0)).distinct())
        .toDF("node", "parent", "weight")
    )
    depths = longest_paths(materialize(edges)).select(
        col("node").alias("reads"), "depth", isnull("depth").alias("blocked")
    )

    is_blocked = coalesce("blocked", lit(False))
    return (
        Lookup(depths, "reads")
        .join(downstream.join(nodes, "left"), "left")
        .select(
            "pair_id",
            (zeroifnull("n_writers") - _writes_to_own_source().cast("bigint")).alias(
                "n_feeders"
            ),
            when(~is_blocked, zeroifnull("depth").cast("int")).alias("stage"),
            is_blocked.alias("blocked"),
        )
    )


def _writes_to_own_source() -> Column:
    return paths_overlap(col("source_root"), col("destination_root"))


def _with_graph_nodes(routes: DataFrame) -> DataFrame:
    """Add each spec's dependency graph nodes as ``reads`` and ``writes``.

    A spec that writes to its own source does not depend on itself, so it gets dedicated nodes
    whose overlap edge can be omitted. Two such specs that share a root do depend on each other,
    so they keep the shared nodes and form a real cycle.
    """
    owners = (
        unpivot_roots(routes.filter(_writes_to_own_source()))
        .groupBy("side", "root")
        .agg(count("*").alias("n_specs"), F.min("pair_id").alias("pair_id"))
        .filter(col("n_specs") == 1)
        .groupBy("pair_id")
        .agg(when(count("*") == 2, col("pair_id")).alias("owner"))
    )

    def build_node(root: str, is_written: bool) -> Column:
        return struct(
            col(root).alias("root"), lit(is_written).alias("written"), "owner"
        )

    return routes.join(owners, "pair_id", "left").withColumns(
        {
            "reads": build_node("source_root", False),
            "writes": build_node("destination_root", True),
        }
    )


def _nested_roots(routes: DataFrame) -> DataFrame:
    """Pair each root (``inner``) with itself and ancestor roots (``outer``), with usage flags."""
    roots = (
        unpivot_roots(routes)
        .groupBy("root")
        .agg(bool_or(col("side") == "source"), bool_or(col("side") == "destination"))
    )
    outer = Lookup(roots.toDF("outer", "outer_read", "outer_written"), "outer")
    inner = outer.table.toDF("inner", "inner_read", "inner_written")
    return outer.join(inner.withColumn("outer", explode(path_prefixes(col("inner")))))


def _find_root_dependencies(routes: DataFrame) -> DataFrame:
    """Return the distinct ``destination_root, source_root`` combinations that overlap."""

    def build_edge(dst: str, src: str) -> Column:
        roots = struct(
            col(dst).alias("destination_root"), col(src).alias("source_root")
        )
        return when(col(f"{dst}_written") & col(f"{src}_read"), roots)

    edges = array_compact(
        array(build_edge("inner", "outer"), build_edge("outer", "inner"))
    )
    return _nested_roots(routes).select(inline(array_distinct(edges)))
