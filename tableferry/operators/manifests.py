"""Comparison of manifests: file listings with one row per ``(pair_id, rel_path)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    call_function,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    nullif,
    split,
    struct,
    transform,
    when,
)

from tableferry.functions.aggregates import min_if, sum_if
from tableferry.functions.paths import (
    ancestors,
    in_table_log,
    parent_folder,
    percent_decode,
)
from tableferry.operators.lookup import Lookup
from tableferry.operators.running import with_running_aggregates
from tableferry.operators.sides import SIDES, join_sides, is_from_side, union_sides
from tableferry.sources.file_tasks import BYTES_PER_TASK, FILES_PER_TASK

FILE_KEY = ("pair_id", "rel_path")

# Placeholder for a null partition value in Hive-style folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def needs_copy(compare_lengths: bool = False) -> Column:
    """Build the incremental copy predicate: the destination file is missing or older.

    With ``compare_lengths``, a length mismatch also triggers a copy, regardless of mtime.
    """
    is_stale = expr("destination_mtime IS NULL OR source_mtime > destination_mtime")
    return (
        is_stale | expr("source_length != destination_length")
        if compare_lengths
        else is_stale
    )


def match_source_files(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Left join the source files to their destination copies."""
    return join_sides(source, destination, FILE_KEY, "left")


def plan_sync_actions(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Assign each file its next sync action: copy_missing, copy_newer, skip or extra (retained)."""
    action = (
        when(isnull("source_mtime"), "extra")
        .when(isnull("destination_mtime"), "copy_missing")
        .when(needs_copy(), "copy_newer")
        .otherwise("skip")
    )
    return join_sides(source, destination, FILE_KEY).select(
        *FILE_KEY,
        action.alias("action"),
        "source_length",
        "destination_length",
        when(needs_copy(), col("source_length")).otherwise(0).alias("bytes_to_copy"),
    )


def find_misclassified_files(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Find corrupt copies that the mtime check skips and identical files that it recopies."""
    same_length = col("source_length") == col("destination_length")
    same_digest = _normalize_digest("source_content_md5") == _normalize_digest(
        "destination_content_md5"
    )
    finding = (
        when(needs_copy(), when(same_length & same_digest, "needless_copy"))
        .when(~same_length, "skipped_length_differs")
        .when(~same_digest, "skipped_digest_differs")
    )
    return (
        join_sides(source, destination, FILE_KEY, "inner")
        .select(
            *FILE_KEY, finding.alias("finding"), "source_length", "destination_length"
        )
        .filter(isnotnull("finding"))
    )


def find_moved_files(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Find missing files that match a destination-only file by length and digest."""

    def find_unmatched_files(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            left.select(
                *FILE_KEY, "length", _normalize_digest("content_md5").alias("digest")
            )
            .filter(isnotnull("digest") & (col("length") > 0))
            .join(right, list(FILE_KEY), "left_anti")
        )

    content_key = ("pair_id", "length", "digest")
    candidates = (
        find_unmatched_files(destination, source)
        .groupBy(*content_key)
        .agg(F.min("rel_path").alias("found_at"), count("*").alias("n_candidates"))
    )
    return (
        Lookup(candidates, *content_key)
        .join(find_unmatched_files(source, destination))
        .select(*FILE_KEY, "length", "found_at", "n_candidates")
    )


def find_mismatched_partitions(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Find partition values (from ``column=value`` folders) whose file or byte counts differ."""

    def parse_partition(segment: Column) -> Column:
        parts = split(segment, "=", 2)
        value = nullif(percent_decode(parts[1]), lit(_NULL_PARTITION))
        return struct(
            parts[0].alias("partition_column"), value.alias("partition_value")
        )

    metrics = {f"{side}_files": count_if(is_from_side(side)) for side in SIDES} | {
        f"{side}_bytes": sum_if(is_from_side(side), "length") for side in SIDES
    }
    segments = F.filter(split("folder", "/"), lambda segment: segment.contains("="))
    return (
        union_sides(source, destination)
        .filter(~in_table_log(col("rel_path")) & col("rel_path").contains("="))
        .groupBy("pair_id", parent_folder(col("rel_path")).alias("folder"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select("*", inline(array_distinct(transform(segments, parse_partition))))
        .groupBy("pair_id", "partition_column", "partition_value")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .filter(
            (col("source_files") != col("destination_files"))
            | (col("source_bytes") != col("destination_bytes"))
        )
    )


def backlog_by_folder(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Roll up total and pending source files and bytes recursively for folders with a backlog."""
    slash = lit("/")
    folders = ancestors(col("rel_path"))
    subfolders = transform(folders, lambda path: concat(slash, path, slash))
    return (
        match_source_files(source, destination)
        .withColumn("folder", explode(array_prepend(subfolders, "/")))
        .groupBy("pair_id", "folder")
        .agg(
            count("*").alias("total_files"),
            F.sum("source_length").alias("total_bytes"),
            count_if(needs_copy()).alias("due_files"),
            sum_if(needs_copy(), "source_length").alias("due_bytes"),
            min_if(needs_copy(), "source_mtime").alias("oldest_due"),
        )
        .filter(col("due_files") > 0)
    )


def backlog_by_day(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Compute the bytes added and copied per day, and the end-of-day backlog."""

    def build_event(time_column: str, sign: int) -> Column:
        return struct(
            col(time_column).cast("date").alias("day"), lit(sign).alias("sign")
        )

    added = build_event("source_mtime", 1)
    copied = build_event("destination_mtime", -1)
    events = when(needs_copy(), array(added)).otherwise(array(added, copied))
    daily_totals = (
        match_source_files(source, destination)
        .select("source_length", inline(events))
        .groupBy("day")
        .agg(
            sum_if(col("sign") > 0, "source_length").alias("bytes_appeared"),
            sum_if(col("sign") < 0, "source_length").alias("bytes_landed"),
            F.sum("sign").alias("net_files"),
        )
    )
    backlog = {
        "backlog_files": col("net_files"),
        "backlog_bytes": col("bytes_appeared") - col("bytes_landed"),
    }
    return with_running_aggregates(daily_totals, [], ["day"], sums=backlog).drop(
        "net_files"
    )


def pack_batches(
    source: DataFrame,
    destination: DataFrame,
    max_files: int = FILES_PER_TASK,
    max_bytes: int = BYTES_PER_TASK,
) -> DataFrame:
    """Pack pending files into batches; data files (phase 1) get lower ids than logs (phase 2).

    Files are bucketed by their starting offset in a running sum of sizes, with a boundary every
    ``max_bytes``. Each size is clamped between ``ceil(max_bytes / max_files)`` and ``max_bytes``,
    so a batch has at most ``max_files`` files and, excluding its largest, at most ``max_bytes``.
    """
    min_size = -(-max_bytes // max_files)
    clamped_size = least(greatest("length", lit(min_size)), lit(max_bytes))
    pending_files = (
        match_source_files(source, destination)
        .filter(needs_copy())
        .select(
            *FILE_KEY,
            col("source_length").alias("length"),
            when(in_table_log(col("rel_path")), 2).otherwise(1).alias("phase"),
        )
    )
    with_offsets = with_running_aggregates(
        pending_files,
        [],
        ["phase", *FILE_KEY],
        sums={"offset": clamped_size},
        include_current=False,
    )
    batch_id = call_function("div", col("offset"), lit(max_bytes)) + col("phase") - 1
    return with_offsets.select(*pending_files.columns, batch_id.alias("batch_id"))


def _normalize_digest(column_name: str) -> Column:
    """Lowercase a digest column, returning null if the store provided no digest."""
    return nullif(lower(column_name), lit(""))
