"""Comparison of commit histories, which have one row per ``(pair_id, version)``.

Two commits match if all columns except ``commit_time`` are equal. That column is the commit
file's modification time, which copying does not preserve.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    create_map,
    equal_null,
    inline,
    isnotnull,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    map_keys,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType

from tableferry.functions.maps import render_entries, sorted_entries
from tableferry.operators.sides import SIDES, join_sides

COMMIT_KEY = ("pair_id", "version")

_MAP_LABELS = {"operation_parameters": "parameter", "operation_metrics": "metric"}


def canonicalize_history(history: DataFrame) -> DataFrame:
    """Drop ``commit_time`` and expand each map into its sorted entries, keys and values."""
    columns = []
    for name in history.drop("commit_time").columns:
        if _is_map(history, name):
            entries = sorted_entries(name)
            label = _MAP_LABELS.get(name, name)
            columns.append(entries.alias(name))
            columns.append(entries["key"].alias(f"{label}_keys"))
            columns.append(entries["value"].alias(f"{label}_values"))
        else:
            columns.append(col(name))
    return history.select(*columns)


def commit_content(history: DataFrame, keep_map_order: bool = False) -> Column:
    """Build a struct of the fields used to compare commits, with maps as arrays of entries."""
    to_entries = map_entries if keep_map_order else sorted_entries
    names = _content_fields(history)
    return struct(
        *[to_entries(n).alias(n) if _is_map(history, n) else n for n in names]
    )


def join_commits(
    source: DataFrame, destination: DataFrame, keep_map_order: bool = False
) -> DataFrame:
    """Full outer join the histories, adding ``in_source``, ``in_destination`` and ``alike``.

    ``alike`` is true if both sides have the version with the same content. Each side's ``_time`` is
    included, but its ``_commit`` is only populated for mismatches, to keep the result small.
    ``keep_map_order`` enables the legacy rule, under which maps differ if their entries are stored
    in a different order.
    """
    content = commit_content(source, keep_map_order).alias("commit")
    sides = [
        history.select(*COMMIT_KEY, col("commit_time").alias("time"), content)
        for history in (source, destination)
    ]
    is_match = equal_null("source_commit", "destination_commit")
    return join_sides(*sides, COMMIT_KEY).withColumns(
        {"alike": is_match}
        | {f"in_{side}": isnotnull(f"{side}_commit") for side in SIDES}
        | {f"{side}_commit": when(~is_match, col(f"{side}_commit")) for side in SIDES}
    )


def is_unmatched(side: str) -> Column:
    """Check whether a ``join_commits`` row has a commit on ``side`` that the other side lacks."""
    return col(f"in_{side}") & ~col("alike")


def unmatched_commits(joined_commits: DataFrame) -> DataFrame:
    """Return unmatched commits from ``join_commits``; a changed version yields a row per side."""
    candidates = [
        when(
            is_unmatched(side),
            struct(lit(f"{side}_only").alias("side"), *_display_columns(side)),
        )
        for side in SIDES
    ]
    rows = inline(array_compact(array(*candidates)))
    return joined_commits.filter(~col("alike")).select("pair_id", rows)


def find_unmatched_source_commits(joined_commits: DataFrame) -> DataFrame:
    """Return source commits from ``join_commits`` that are missing or differ at the destination."""
    return joined_commits.filter(is_unmatched("source")).select(
        "pair_id", *_display_columns("source")
    )


def diff_commit_fields(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return one row per differing column or map entry, for versions present on both sides."""
    changes = [
        _map_changes(name) if _is_map(source, name) else _column_change(name)
        for name in _content_fields(source)
    ]
    mismatched = join_commits(source, destination).filter(
        "in_source AND in_destination AND NOT alike"
    )
    return mismatched.select(*COMMIT_KEY, inline(array_compact(concat(*changes))))


def _column_change(name: str) -> Column:
    before, after = (col(f"{side}_commit")[name] for side in SIDES)
    change_type = when(~before.eqNullSafe(after), "changed")
    return array(_change(name, lit(None), change_type, before, after))


def _map_changes(name: str) -> Column:
    empty_map = create_map().cast("map<string,string>")
    before, after = (
        coalesce(map_from_entries(col(f"{side}_commit")[name]), empty_map)
        for side in SIDES
    )

    def diff_entry(key: Column) -> Column:
        change_type = (
            when(~map_contains_key(after, key), "source_only")
            .when(~map_contains_key(before, key), "destination_only")
            .when(~before[key].eqNullSafe(after[key]), "changed")
        )
        return _change(name, key, change_type, before[key], after[key])

    return transform(array_union(map_keys(before), map_keys(after)), diff_entry)


def _change(
    name: str, key: Column, change_type: Column, before: Column, after: Column
) -> Column:
    row = struct(
        lit(name).alias("field"),
        key.cast("string").alias("map_key"),
        change_type.alias("change"),
        before.cast("string").alias("source_value"),
        after.cast("string").alias("destination_value"),
    )
    return when(change_type.isNotNull(), row)


def _display_columns(side: str) -> list[Column]:
    commit = col(f"{side}_commit")
    return [
        col("version"),
        commit["operation"].alias("operation"),
        render_entries(commit["operation_parameters"]).alias("parameters"),
        render_entries(commit["operation_metrics"]).alias("metrics"),
    ]


def _content_fields(history: DataFrame) -> list[str]:
    return [
        name for name in history.columns if name not in (*COMMIT_KEY, "commit_time")
    ]


def _is_map(history: DataFrame, name: str) -> bool:
    return isinstance(history.schema[name].dataType, MapType)
