"""Builds a copy plan from a single file listing, as if the routes ran sequentially.

Most routes share no directories with others, so joining their source and destination listings
determines which files to copy. The few that overlap are resolved by ``relays``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, when, zeroifnull

from tableferry.functions.paths import in_any_log, join_path, relative_to
from tableferry.operators import relays
from tableferry.operators.lookup import Lookup
from tableferry.operators.manifests import FILE_KEY, needs_copy
from tableferry.operators.sides import join_sides, split_sides, union_tables
from tableferry.operators.spec_overlaps import mark_overlaps
from tableferry.operators.specs import join_files_to_roots, unpivot_roots

PLAN_SCHEMA = (
    "pair_id bigint, destination_root string, destination string, origin string, length bigint, "
    "destination_mtime timestamp_ntz, due boolean, written_before boolean, last_writer bigint, "
    "origin_replaced boolean, phase string, stage bigint"
)


@dataclass(frozen=True)
class CopyPlan:
    """The files each route sees and copies when the routes run in order.

    ``files`` has one row per route and source file:

    - ``pair_id``, ``destination_root``, ``destination`` and ``length``;
    - ``origin``: the listed file that holds the content, which an earlier pair may have relayed;
    - ``destination_mtime``: the destination's listed modification time, null if it was absent;
    - ``due``: whether the pair copies the file;
    - ``written_before``: whether an earlier pair writes the destination;
    - ``last_writer``: the last pair that writes the destination; only its copy is executed;
    - ``phase``: "data" or "log" for the copies to execute, otherwise null;
    - ``stage``: lower stages must finish first, so that modification times are ordered correctly;
    - ``origin_replaced``: whether the run also overwrites the origin, which must be saved first.

    ``present`` has ``pair_id, n_present``: the number of files under the pair's destination root.
    """

    files: DataFrame
    present: DataFrame


def plan_copies(
    routes: DataFrame, files: DataFrame, compare_lengths: bool = False
) -> CopyPlan:
    """Plan the copies by applying ``needs_copy`` to ``files``, a listing of all route roots."""
    roots = Lookup(_distinct_roots(mark_overlaps(routes)), "root")
    listing = roots.join(files)
    should_copy = needs_copy(compare_lengths)
    plan = _plan_independent_routes(listing.filter("NOT overlaps"), should_copy)
    file_roots = [files.select("root")]

    overlapping = Lookup(roots.table.filter("overlaps"), "root")
    if not overlapping.is_empty():
        copies = relays.resolve_sequential_copies(
            listing.filter("overlaps"), overlapping, should_copy
        )
        plan = plan.union(
            relays.assign_stages(copies, overlapping).select(*plan.columns)
        )
        file_roots.append(_new_files(copies, overlapping))
    is_log = in_any_log(relative_to(col("destination"), col("destination_root")))
    phase = when(expr("pair_id = last_writer"), when(is_log, "log").otherwise("data"))
    return CopyPlan(
        plan.withColumn("phase", phase),
        _count_present(routes, union_tables(*file_roots)),
    )


def _distinct_roots(routes: DataFrame) -> DataFrame:
    """Apply ``unpivot_roots`` and deduplicate shared destinations, which get a null ``pair_id``."""
    is_shared_destination = col("overlaps") & (col("side") == "destination")
    return (
        unpivot_roots(routes, "destination_root", "overlaps")
        .withColumn("pair_id", when(~is_shared_destination, col("pair_id")))
        .distinct()
    )


def _plan_independent_routes(listing: DataFrame, should_copy: Column) -> DataFrame:
    return join_sides(*split_sides(listing), FILE_KEY, "left").select(
        "pair_id",
        col("source_destination_root").alias("destination_root"),
        join_path("source_destination_root", "rel_path").alias("destination"),
        col("source_location").alias("origin"),
        col("source_length").alias("length"),
        "destination_mtime",
        should_copy.alias("due"),
        lit(False).alias("written_before"),
        when(should_copy, col("pair_id")).alias("last_writer"),
        lit(0).cast("bigint").alias("stage"),
        lit(False).alias("origin_replaced"),
    )


def _new_files(copies: DataFrame, roots: Lookup) -> DataFrame:
    """Return the pair that creates each new file, once per destination ``root`` containing it."""
    created = copies.filter("due AND NOT written_before AND destination_mtime IS NULL")
    joined = join_files_to_roots(
        created.selectExpr("destination AS location", "pair_id AS creator"), roots
    )
    return joined.filter("side = 'destination'").selectExpr(
        "root", "creator AS pair_id"
    )


def _count_present(routes: DataFrame, file_roots: DataFrame) -> DataFrame:
    """Count the files under each route's destination root before the route runs.

    Files are counted per root rather than per pair, as many pairs may share one large directory.
    """
    route_markers = routes.selectExpr(
        "destination_root AS root", "pair_id", "true AS is_turn"
    )
    # Existing files have a null pair_id, which sorts first. A root has at most one row per spec.
    root_window = Window.partitionBy("root").orderBy("pair_id")
    preceding_rows = root_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        union_tables(route_markers, file_roots)
        .groupBy("root", "pair_id")
        .agg(
            count_if(isnull("is_turn")).alias("n_files"),
            F.max("is_turn").alias("is_turn"),
        )
        .withColumn("n_present", zeroifnull(F.sum("n_files").over(preceding_rows)))
        .filter("is_turn")
        .select("pair_id", "n_present")
    )
