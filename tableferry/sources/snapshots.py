"""Reconstruct the current snapshots of many tables at once from their commit logs.

Each log is replayed from its latest valid Parquet checkpoint, or from commit 0 if there is none.
Live files are then resolved in one aggregation by table and location. No connector is required.
Deletion vectors, column mapping and multi-part checkpoints are not supported.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    try_sum,
    when,
)
from pyspark.sql.types import StructType

from tableferry.functions.json_text import canonicalize_object, parse_object
from tableferry.functions.paths import (
    LOG_FOLDER,
    join_path,
    parent_folder,
    percent_decode,
)
from tableferry.operators.sides import union_tables
from tableferry.sources.commit_log import align_blocks_to_lines
from tableferry.sources.file_columns import ColumnReader
from tableferry.sources.file_store import FileStore
from tableferry.sources.file_tasks import for_each_row, compute_task_count
from tableferry.sources.listing import list_files
from tableferry.sources.workspace import materialize, materialize_and_measure

# The actions that describe a snapshot: JSON fields in a commit, or columns in a checkpoint.
_LOG_ACTION_SCHEMA = (
    "add: struct<path: string, partitionValues: map<string, string>, size: bigint, stats: string>, "
    "metaData: struct<schemaString: string, partitionColumns: array<string>, "
    "configuration: map<string, string>>, "
    "protocol: struct<minReaderVersion: int, minWriterVersion: int, "
    "readerFeatures: array<string>, writerFeatures: array<string>>"
)
_LOG_FILE = r"\A([0-9]{20})\.(?:json|checkpoint\.parquet)\z"
_ABSOLUTE_URI_PATTERN = r"\Aabfss://([^@/]+)@([^/]+)\.dfs\.core\.windows\.net/"


@dataclass(frozen=True)
class Snapshots:
    """Current snapshots of the tables that have a commit log.

    - ``tables``: ``root, version``, the latest ``metaData`` and ``protocol``, and an ``error`` if
      the log is invalid: a required commit is missing, or no schema is declared.
    - ``live_files``: ``root, location`` and the ``add`` action that made the file live.
    - ``commits``: ``root, version`` and the first ``info`` of each commit file that was read, as
      canonical JSON (independent of key order) without the timestamp.

    ``tasks`` is the recommended task count for reading the live files.
    """

    tables: DataFrame
    live_files: DataFrame
    commits: DataFrame
    tasks: int


def read_snapshots(
    store: FileStore, roots: DataFrame, all_commits: bool = False
) -> Snapshots:
    """Replay the log of each ``root``. With ``all_commits``, also read checkpointed commits."""
    listing = list_files(
        store, roots.select(join_path("root", lit(LOG_FOLDER)).alias("root"))
    )
    root = parent_folder(col("root")).alias("root")
    log_files = listing.files.filter(col("rel_path").rlike(_LOG_FILE)).select(
        root,
        "location",
        "length",
        regexp_extract("rel_path", _LOG_FILE, 1).try_cast("bigint").alias("version"),
        col("rel_path").endswith(".json").alias("is_commit"),
    )
    reader = ColumnReader(store)
    checkpoints = log_files.filter("NOT is_commit")
    footers = reader.read(_with_columns(checkpoints, []), [], listing.tasks)
    version_ranges = materialize(
        union_tables(
            log_files,
            footers.filter("error IS NULL").selectExpr("root", "version AS base"),
        )
        .groupBy("root")
        .agg(
            F.max("version").alias("latest"),
            coalesce(F.max("base"), lit(-1)).alias("base"),
        )
    )

    files_with_ranges = log_files.join(version_ranges, "root")
    schema = StructType.fromDDL(f"struct<{_LOG_ACTION_SCHEMA}>")
    base_checkpoints = _with_columns(
        files_with_ranges.filter("NOT is_commit AND version = base"), schema.names
    )
    checkpoint_actions = reader.read(
        base_checkpoints, [field.dataType for field in schema], listing.tasks
    ).select(
        *("root", "version", "is_commit", "error", lit(True).alias("counts")),
        lit(0).alias("line"),
        *[col(f"value_{i}").alias(name) for i, name in enumerate(schema.names)],
    )
    commit_files = files_with_ranges.filter("is_commit").withColumn(
        "counts", expr("version > base")
    )
    commits_to_read = commit_files.filter(col("counts") | all_commits)
    actions = materialize(
        union_tables(
            checkpoint_actions,
            _read_commit_lines(store, commits_to_read, listing.tasks),
        )
    )

    live_files, metrics = materialize_and_measure(
        _resolve_live_files(actions.filter("counts")),
        files=count("*"),
        bytes=try_sum("add.size"),
    )
    listing_errors = listing.errors.select(root, "error")
    return Snapshots(
        tables=materialize(
            _aggregate_table_state(
                union_tables(version_ranges, actions.filter("counts"), listing_errors)
            )
        ),
        live_files=live_files,
        commits=_extract_commit_info(actions.filter("is_commit")),
        tasks=compute_task_count(
            roots.sparkSession, metrics["files"], max(metrics["bytes"] or 0, 0)
        ),
    )


def _with_columns(files: DataFrame, column_names: list[str]) -> DataFrame:
    return files.withColumn("columns", lit(column_names).cast("array<string>"))


def _read_commit_lines(store: FileStore, files: DataFrame, tasks: int) -> DataFrame:
    """Return one row per line, and at least one per file. Large files are read in chunks."""

    def read_chunks(location: str, **metadata: object) -> Iterator[tuple]:
        error = None
        try:
            for index, chunk in enumerate(
                align_blocks_to_lines(store.blocks(location))
            ):
                yield *metadata.values(), index, chunk, None
        except OSError as exc:
            error = str(exc)
        yield *metadata.values(), -1, b"", error

    metadata_cols = ("root", "version", "is_commit", "counts")
    chunks = for_each_row(
        files.select("location", *metadata_cols).repartition(tasks, "location"),
        read_chunks,
        "root string, version bigint, is_commit boolean, counts boolean, piece bigint, "
        "content binary, error string",
        store.threads,
    )
    parsed_action = parse_object(
        col("text"),
        f"{_LOG_ACTION_SCHEMA}, remove: struct<path: string>, commitInfo: string",
    )
    lines = posexplode(split(col("content").cast("string"), "\n")).alias("line", "text")
    return chunks.select(*metadata_cols, "error", "piece", lines).select(
        *metadata_cols,
        "error",
        expr("shiftleft(piece, 32) + line AS line"),
        inline(array(parsed_action)),
    )


def _resolve_logged_path(logged_path: Column) -> Column:
    """Resolve a path from the log against the table root, unless it is an absolute URI."""
    path = percent_decode(logged_path)
    uri_location = regexp_replace(path, _ABSOLUTE_URI_PATTERN, "$2/$1/")
    return when(path.rlike(_ABSOLUTE_URI_PATTERN), uri_location).otherwise(
        join_path("root", path)
    )


def _resolve_live_files(actions: DataFrame) -> DataFrame:
    """Return files whose latest action is an add. Within a version, add overrides remove."""
    path = coalesce("add.path", "remove.path")
    latest_action = max_by("add", struct("version", isnotnull("add"), "line"))
    return (
        actions.filter(path != "")
        .groupBy("root", _resolve_logged_path(path).alias("location"))
        .agg(latest_action.alias("add"))
        .filter(isnotnull("add"))
    )


def _aggregate_table_state(log_records: DataFrame) -> DataFrame:
    def get_latest_value(name: str) -> Column:
        return max_by(name, when(isnotnull(name), struct("version", "line"))).alias(
            name
        )

    # Each commit file has one sentinel row with a negative line number.
    error = coalesce(
        F.min("error"),
        when(
            expr("count_if(line < 0) - 1 != max(latest - 1 - base)"), "a commit is lost"
        ),
        when(count("metaData") == 0, "the log declares no schema"),
    )
    return log_records.groupBy("root").agg(
        F.max("latest").alias("version"),
        get_latest_value("metaData"),
        get_latest_value("protocol"),
        error.alias("error"),
    )


def _extract_commit_info(lines: DataFrame) -> DataFrame:
    first_info = min_by("commitInfo", when(isnotnull("commitInfo"), col("line")))
    return (
        lines.groupBy("root", "version")
        .agg(coalesce(first_info, lit("{}")).alias("info"))
        .withColumn("info", canonicalize_object(col("info"), without="timestamp"))
    )
