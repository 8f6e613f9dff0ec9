"""Read commit history, file actions and schemas from JSON transaction log files.

The ``scan_`` functions parse a DataFrame of files (``location, mtime, content``), and the ``read_``
functions first fetch those files from storage. No connector is required. Commits already removed
by log cleanup cannot be recovered.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from tableferry.functions.json_text import parse_object, quote_decimals
from tableferry.functions.paths import LOG_FOLDER, percent_decode
from tableferry.sources.file_store import FileStore
from tableferry.sources.file_tasks import RowAction, for_each_row
from tableferry.sources.listing import Listing

CommitFields = Mapping[str, tuple[str, str]]

# Maps each history column to its commitInfo field name and data type.
COMMIT_FIELDS = {
    "operation": ("operation", "string"),
    "operation_parameters": ("operationParameters", "map<string,string>"),
    "operation_metrics": ("operationMetrics", "map<string,string>"),
    "read_version": ("readVersion", "bigint"),
    "isolation_level": ("isolationLevel", "string"),
    "is_blind_append": ("isBlindAppend", "boolean"),
    "user_metadata": ("userMetadata", "string"),
    "engine_info": ("engineInfo", "string"),
}

_FILE_ACTIONS = ("add", "remove")
_COMMIT_FILE = rf"{LOG_FOLDER}/([0-9]{{20}})\.json\z"
_COMMIT_LOCATION = rf"(?s)\A(.*)/{_COMMIT_FILE}"


def extend_commit_fields(json_keys: Iterable[str]) -> CommitFields:
    """Return ``COMMIT_FIELDS`` plus extra fields, such as ``userName``, typed as strings."""
    known_keys = {key for key, _ in COMMIT_FIELDS.values()}
    extra_keys = sorted(set(json_keys) - known_keys)
    return COMMIT_FIELDS | {
        f"member_{i}": (key, "string") for i, key in enumerate(extra_keys)
    }


def filter_commit_files(listing: Listing) -> DataFrame:
    """Filter a listing to the commit files of the table at each root."""
    return listing.files.filter(col("rel_path").rlike(rf"\A{_COMMIT_FILE}"))


def read_commits(
    store: FileStore, listing: Listing, fields: CommitFields = COMMIT_FIELDS
) -> DataFrame:
    """Run ``scan_commits`` for each listed ``root``, setting ``error`` for unreadable files.

    A commit may add millions of files, so file action lines are dropped while streaming the file.
    """
    files_df = _fetch_commit_files(store, listing, _read_without_file_actions)
    return (
        scan_commits(files_df, fields)
        .withColumnRenamed("table_root", "root")
        .drop("bad_lines")
    )


def read_file_actions(store: FileStore, listing: Listing) -> DataFrame:
    """Run ``scan_file_actions`` for each listed ``root``, reading large commits in chunks."""
    chunks_df = _fetch_commit_files(store, listing, _read_in_chunks)
    return scan_file_actions(chunks_df).withColumnRenamed("table_root", "root")


def scan_commits(
    files_df: DataFrame, fields: CommitFields = COMMIT_FIELDS
) -> DataFrame:
    """Parse each commit file into one history row.

    Each row has ``table_root``, ``version``, ``commit_time`` and the ``fields`` of the file's first
    ``commitInfo`` line. Lines that are not JSON objects are skipped and counted in ``bad_lines``.
    Numeric literals in maps are preserved verbatim. Extra columns of ``files_df`` pass through.
    """
    fields_ddl = ", ".join(
        f"`{key}`: {data_type}" for key, data_type in fields.values()
    )
    return (
        _parse_commit_locations(files_df)
        .withColumn(
            "lines",
            _parse_lines(
                f"commitInfo: struct<{fields_ddl}>", _preserve_decimal_literals
            ),
        )
        .withColumn("info", get(array_compact("lines.commitInfo"), 0))
        .select(
            "table_root",
            "version",
            col("mtime").alias("commit_time"),
            *[col("info")[key].alias(name) for name, (key, _) in fields.items()],
            size(F.filter("lines", isnull)).cast("bigint").alias("bad_lines"),
            *[name for name in files_df.columns if name not in ("mtime", "content")],
        )
    )


def scan_schema_texts(files_df: DataFrame) -> DataFrame:
    """Return every schema declared in a commit as ``table_root, version, line, schema_text``."""
    schema_texts = _parse_lines("metaData: struct<schemaString: string>")["metaData"][
        "schemaString"
    ]
    return (
        _parse_commit_locations(files_df)
        .select(
            "table_root",
            "version",
            posexplode(schema_texts).alias("line", "schema_text"),
        )
        .filter(isnotnull("schema_text"))
    )


def scan_file_actions(files_df: DataFrame) -> DataFrame:
    """Parse add and remove actions into one row per version and data file.

    Returns ``table_root, version, action, rel_path, length, stats``. Log paths are URI-encoded, so
    they are decoded to match listings. If a commit both removes and adds a file, the add is kept.
    """
    action_schema = "struct<path: string, size: bigint, stats: string>"
    lines = _parse_lines(
        ", ".join(f"{action}: {action_schema}" for action in _FILE_ACTIONS)
    )
    file = coalesce(*_FILE_ACTIONS)
    action = when(isnotnull("add"), "add").otherwise("remove").alias("action")
    effective_action = F.min(
        struct(action, file["size"].alias("length"), file["stats"].alias("stats"))
    )
    return (
        _parse_commit_locations(files_df)
        .select("table_root", "version", inline(lines))
        .filter(file["path"].isNotNull())
        .groupBy(
            "table_root", "version", percent_decode(file["path"]).alias("rel_path")
        )
        .agg(effective_action.alias("kept"))
        .select(
            "table_root",
            "version",
            "kept.action",
            "rel_path",
            "kept.length",
            "kept.stats",
        )
    )


def align_blocks_to_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Re-chunk a byte stream so that it is split only at line boundaries."""
    remainder = b""
    for block in blocks:
        chunk, _, remainder = (remainder + block).rpartition(b"\n")
        if chunk:
            yield chunk
    if remainder:
        yield remainder


def _parse_commit_locations(files_df: DataFrame) -> DataFrame:
    return files_df.filter(col("location").rlike(_COMMIT_LOCATION)).withColumns(
        {
            "table_root": regexp_extract("location", _COMMIT_LOCATION, 1),
            "version": regexp_extract("location", _COMMIT_LOCATION, 2).try_cast(
                "bigint"
            ),
        }
    )


def _preserve_decimal_literals(line: Column) -> Column:
    return when(line.contains("commitInfo"), quote_decimals(line)).otherwise(line)


def _parse_lines(
    fields_ddl: str, preprocess: Callable[[Column], Column] = lambda line: line
) -> Column:
    """Parse non-blank lines with ``parse_object``. CRLF is safe, as JSON treats CR as whitespace."""
    lines = split(col("content").cast("string"), "\n")
    non_blank_lines = F.filter(lines, lambda line: line.rlike(r"\S"))
    return transform(
        non_blank_lines, lambda line: parse_object(preprocess(line), fields_ddl)
    )


def _fetch_commit_files(
    store: FileStore, listing: Listing, read_file: RowAction
) -> DataFrame:
    commit_files_df = filter_commit_files(listing).select("location", "mtime")
    return for_each_row(
        commit_files_df.repartition(listing.tasks, "location"),
        partial(read_file, store),
        "location string, mtime timestamp_ntz, content binary, error string",
        store.threads,
    )


def _read_without_file_actions(
    store: FileStore, location: str, mtime: datetime
) -> Iterator[tuple]:
    action_prefixes = tuple(f'{{"{action}":'.encode() for action in _FILE_ACTIONS)
    try:
        lines = [
            line
            for chunk in align_blocks_to_lines(store.blocks(location))
            for line in chunk.split(b"\n")
            if b"commitInfo" in line or not line.startswith(action_prefixes)
        ]
    except OSError as error:
        yield location, mtime, b"", str(error)
    else:
        yield location, mtime, b"\n".join(lines), None


def _read_in_chunks(
    store: FileStore, location: str, mtime: datetime
) -> Iterator[tuple]:
    for chunk in align_blocks_to_lines(store.blocks(location)):
        yield location, mtime, chunk, None
