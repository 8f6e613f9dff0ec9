"""Copy full tables of any schema and format with Spark and validate row counts per group."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tableferry.functions.fingerprints import multiset_digest, row_hash
from tableferry.operators.sides import count_sides, counts_differ
from tableferry.session import run_concurrently
from tableferry.sources.workspace import Folder, escape_glob

# Marker file that identifies a copy written by this job and stores the digest of its source files.
_COPIED_FROM = "_copied_from"


@dataclass(frozen=True)
class TableCopy:
    """Copy spec for a file-based table: paths, format and a SQL expression to group counts by."""

    name: str
    source_path: str
    destination_path: str
    group_by: str
    source_format: str = "parquet"


def copy_tables(spark: SparkSession, tables: Sequence[TableCopy]) -> DataFrame:
    """Refresh each copy, read it back and compare its row counts per group with the source.

    Each copy is a plain Parquet table, staged next to its destination and committed with a folder
    rename, so reruns are idempotent. The write is skipped if the source files are unchanged.
    An outdated copy is moved to a hidden sibling folder. A non-empty destination that this job did
    not write raises ``FileExistsError``.
    """
    comparisons = run_concurrently(
        spark, lambda table: _copy_and_compare(spark, table), tables
    )
    return reduce(DataFrame.unionByName, comparisons)


def compare_groups(
    source: DataFrame, destination: DataFrame, group_by: str
) -> DataFrame:
    """Compare row counts grouped by a SQL expression. The key is cast to string after grouping."""
    key = expr(group_by).alias("group_key")
    return count_sides(
        source.select(key), destination.select(key), ["group_key"]
    ).withColumns(
        {"group_key": col("group_key").cast("string"), "is_match": ~counts_differ()}
    )


def _copy_and_compare(spark: SparkSession, table: TableCopy) -> DataFrame:
    source = spark.read.format(table.source_format).load(escape_glob(table.source_path))
    parent, _, name = table.destination_path.rstrip("/").rpartition("/")
    folder = Folder(spark, parent or ".")
    _refresh_copy(
        folder,
        name,
        source,
        digest=_compute_files_digest(spark, table.source_path) or "",
    )
    comparison = compare_groups(source, folder.read_table(name), table.group_by)
    return comparison.select(lit(table.name).alias("table_name"), "*")


def _refresh_copy(folder: Folder, name: str, source: DataFrame, digest: str) -> None:
    destination = folder.child(name)
    staging = folder.fresh(f"_{name}")
    if destination.holds(_COPIED_FROM):
        if destination.read_text(_COPIED_FROM) == digest:
            return
    elif destination.names():
        raise FileExistsError(
            f"{destination.path} holds files that this job did not write"
        )
    staging.write_table("new", source)
    staging.child("new").write_text(_COPIED_FROM, digest)
    if folder.holds(name):
        destination.move_to(staging.child("outdated"))
    staging.child("new").move_to(destination)


def _compute_files_digest(spark: SparkSession, path: str) -> str | None:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    files = spark.read.load(escape_glob(path), "binaryFile", recursiveFileLookup=True)
    hashes = files.select(row_hash(["path", "length", "modificationTime"]))
    return hashes.agg(multiset_digest(lit(True))).first()[0]
