"""Resolves copies for overlapping routes as if the routes ran sequentially in ``pair_id`` order.

Several routes may write to the same path, and one may *relay* a file another has just written.
Running them sequentially would take one step per route, so the outcome is computed per file
instead. Each route contributes a *candidate* for a destination path, which is copied if it is newer
than the file there at that point in the sequence. A file copied in this run is newer than all
listed files and than the copies made by all earlier routes.

Every candidate is traced back to its ``origin``, the listed file that supplies its content, so no
copy has to read another's output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from tableferry.operators.graphs import longest_paths
from tableferry.operators.lookup import Lookup
from tableferry.operators.sides import split_sides, union_tables
from tableferry.operators.specs import join_files_to_roots
from tableferry.sources.workspace import checkpoint

_DESTINATION_EXPR = "concat(destination_root, '/', rel_path) AS destination"

# Reduce to the latest state per (destination, pair_id) and attach the listed destination file to
# each candidate. A destination has at most one row per spec.
_GATHER_CANDIDATES_SQL = """
    WITH turns AS (
        SELECT destination, pair_id, max(listed) AS listed, max(found) AS found,
               max_by(relayed, offered_at) AS relayed,
               max_by(assumed_origin, judged_at) AS assumed_origin,
               coalesce(max_by(relayed, offered_at), max(listed)) AS offer
        FROM (SELECT * FROM {facts} DISTRIBUTE BY destination)
        GROUP BY destination, pair_id
    )
    SELECT * EXCEPT (offer), offer.*,
           max(found.mtime) OVER so_far AS destination_mtime,
           max(found.length) OVER so_far AS destination_length
    FROM turns
    WINDOW so_far AS (PARTITION BY destination ORDER BY pair_id NULLS FIRST)
"""

# The first candidate that supersedes the listed file is copied. Later candidates are copied only if
# they are relayed and were written after the destination's latest write, which is assumed from the
# previous evaluation. A row is flagged in_doubt if that assumption turns out to be wrong.
_EVALUATE_CANDIDATES_SQL = """
    WITH with_writes AS (
        SELECT *, greatest(
                      min(IF(beats_listed, pair_id, NULL)) OVER earlier,
                      max(IF(assumed_origin IS NOT NULL, pair_id, NULL)) OVER earlier
                  ) AS latest_write
        FROM {turns}
        WINDOW earlier AS (
            PARTITION BY destination ORDER BY pair_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    ), judged AS (
        SELECT *, latest_write IS NOT NULL AS written_before,
               IF(latest_write IS NULL, beats_listed, relayed_by > latest_write) IS TRUE AS due
        FROM with_writes
    )
    SELECT destination, pair_id, listed, found, relayed, destination_root, origin,
           source_length AS length, destination_mtime, due, written_before,
           assumed_origin IS NOT NULL AS was_due,
           bool_or(IF(due, origin, NULL) IS DISTINCT FROM assumed_origin) OVER all_turns AS revised,
           latest_write IS DISTINCT FROM lag(IF(due, pair_id, NULL)) IGNORE NULLS OVER in_order
               AS in_doubt,
           lead(IF(due, pair_id, NULL)) IGNORE NULLS OVER in_order AS next_writer,
           max(IF(due, pair_id, NULL)) OVER all_turns AS last_writer
    FROM judged
    WINDOW in_order AS (PARTITION BY destination ORDER BY pair_id),
           all_turns AS (
               PARTITION BY destination ORDER BY pair_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
           )
"""


def resolve_sequential_copies(
    listing: DataFrame, roots: Lookup, needs_copy: Column
) -> DataFrame:
    """Return one row per candidate, with the columns of ``CopyPlan.files`` up to ``last_writer``.

    ``listing`` holds the listed files joined to ``roots``; ``needs_copy`` compares two such files.

    The first iteration evaluates every destination against the listing. Each later one evaluates,
    shuffles and checkpoints only the destinations whose candidates changed in the previous one. A
    decision depends only on earlier pairs, so the number of iterations scales with the longest
    relay chain, not the number of specs.
    """
    relayed_or_newer = isnotnull("relayed_by") | (isnotnull("origin") & needs_copy)
    spark = listing.sparkSession
    state = _aggregate_listing_by_destination(listing)
    iterations = []
    while True:
        candidates = spark.sql(_GATHER_CANDIDATES_SQL, facts=state).withColumn(
            "beats_listed", relayed_or_newer
        )
        decisions = spark.sql(_EVALUATE_CANDIDATES_SQL, turns=candidates)
        iterations.append(
            checkpoint(decisions).withColumn("judged_at", lit(len(iterations)))
        )
        updates = Lookup(_propagate_updates(iterations[-1], roots), "destination")
        if updates.is_empty():
            return _merge_latest_decisions(*iterations).filter("origin IS NOT NULL")
        previous_state = updates.join(
            union_tables(*iterations), "left_semi"
        ).selectExpr(
            *("destination", "pair_id", "listed", "found", "relayed", "judged_at"),
            "double(judged_at) AS offered_at",
            "IF(due, origin, NULL) AS assumed_origin",
        )
        state = union_tables(previous_state, updates.table)


def assign_stages(turns: DataFrame, roots: Lookup) -> DataFrame:
    """Add ``stage`` and ``origin_replaced`` to the output of ``resolve_sequential_copies``.

    The next run must see the same mtime order that a sequential run would have produced. When a
    route links two written files, the one with the earlier last writer must therefore be written
    first, even if neither file existed yet at that route's position in the sequence.
    """
    final_writes = turns.filter("pair_id = last_writer").select(
        "destination", "pair_id"
    )
    dependencies = (
        join_files_to_roots(final_writes.toDF("location", "source_writer"), roots)
        .filter("side = 'source'")
        .selectExpr(_DESTINATION_EXPR, "source_writer")
        .join(final_writes.toDF("destination", "last_writer"), "destination")
        .filter("source_writer != last_writer")
        .selectExpr(
            "greatest(source_writer, last_writer) AS node",
            "least(source_writer, last_writer) AS parent",
            "1 AS weight",
        )
    )
    stages = longest_paths(dependencies.distinct()).toDF("pair_id", "stage")
    return (
        Lookup(stages, "pair_id")
        .join(turns, "left")
        .fillna({"stage": 0})
        .join(final_writes.toDF("origin", "origin_writer"), "origin", "left")
        .withColumn("origin_replaced", isnotnull("origin_writer"))
    )


def _candidate_struct_sql(
    origin: str, mtime: str = "NULL", relayed_by: str = "NULL"
) -> str:
    return f"""struct(
        destination_root, {origin} AS origin, length AS source_length,
        CAST({mtime} AS TIMESTAMP_NTZ) AS source_mtime, CAST({relayed_by} AS BIGINT) AS relayed_by
    )"""


def _aggregate_listing_by_destination(listing: DataFrame) -> DataFrame:
    """Build each destination's initial state from the listing: its candidates and existing file."""
    sources, destinations = split_sides(listing)
    candidate_sql = _candidate_struct_sql("location", mtime="mtime")
    return union_tables(
        sources.selectExpr(_DESTINATION_EXPR, "pair_id", f"{candidate_sql} AS listed"),
        destinations.selectExpr(
            "location AS destination", "struct(mtime, length) AS found"
        ),
    ).selectExpr(
        "*",
        "IF(false, listed, NULL) AS relayed",
        "string(NULL) AS assumed_origin",
        "0 AS offered_at",
        "0 AS judged_at",
    )


def _propagate_updates(decisions: DataFrame, roots: Lookup) -> DataFrame:
    """Return the changed candidates and ``in_doubt`` destinations for the next iteration.

    A write becomes a candidate for each route that reads the file before it is overwritten. A write
    that is no longer needed retracts its candidates, and retractions are ordered just before any
    replacement candidates.
    """
    writes = decisions.filter("revised AND (due OR was_due)").selectExpr(
        *(
            "destination AS location",
            "pair_id AS writer",
            "next_writer",
            "origin",
            "length",
            "due",
        ),
        "judged_at + IF(due, 0.5D, 0.25D) AS offered_at",
    )
    candidate_sql = f"IF(due, {_candidate_struct_sql('origin', relayed_by='writer')}, NULL) AS relayed"
    candidates = (
        join_files_to_roots(writes, roots)
        .filter(
            "side = 'source' AND writer < pair_id AND pair_id <= coalesce(next_writer, pair_id)"
        )
        .selectExpr(_DESTINATION_EXPR, "pair_id", candidate_sql, "offered_at")
    )
    return union_tables(candidates, decisions.filter("in_doubt").select("destination"))


def _merge_latest_decisions(initial: DataFrame, *revisions: DataFrame) -> DataFrame:
    if not revisions:
        return initial
    latest = F.max("judged_at").over(Window.partitionBy("destination"))
    current = (
        union_tables(*revisions)
        .withColumn("latest", latest)
        .filter("judged_at = latest")
        .drop("latest")
    )
    reevaluated = Lookup(current, "destination")
    return reevaluated.join(initial, "left_anti").union(reevaluated.table)
