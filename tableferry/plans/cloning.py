"""Deep-clones table snapshots: copies only the live files and writes a new single-commit log."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    equal_null,
    expr,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    unix_millis,
    when,
    zeroifnull,
)

from tableferry.functions.paths import LOG_FOLDER, is_under_root
from tableferry.operators.specs import Accounts, complete_specs
from tableferry.plans.file_copier import clear_staging
from tableferry.plans.outcome import OnFailure, raise_on_failures
from tableferry.plans.transfer import CopyOptions
from tableferry.sources.file_columns import ColumnReader
from tableferry.sources.file_copy import with_retries
from tableferry.sources.file_store import FileStore, Staging
from tableferry.sources.file_tasks import MemoryLimit, for_each_row, threads_per_task
from tableferry.sources.snapshots import Snapshots, read_snapshots
from tableferry.sources.workspace import (
    materialize,
    run_folder,
    temporary_intermediates,
)

_FIRST_COMMIT = f"{LOG_FOLDER}/{0:020d}.json"


def clone_snapshots(
    specs: DataFrame,
    store: FileStore,
    target: FileStore,
    options: CopyOptions = CopyOptions(),
    *,
    accounts: Accounts = Accounts(),
    output_dir: str | None = None,
    on_failure: OnFailure = "raise",
) -> DataFrame:
    """Clone the current version of each spec's source to ``pair-ID/version-N`` in the target.

    A clone is self-contained, with one copy of every live file, including those outside the source
    folder. Its commit is written last, and the row count is then verified through that commit.
    Paths are derived from the source, so a rerun or restart only writes missing files.

    Returns one row per spec. ``status`` is cloned, missing (no log), unreadable (corrupt log, or a
    missing or corrupt live file) or failed (storage error). Only successful clones get a log and
    metrics. Raises after writing the report unless all are cloned or ``on_failure`` is "report".
    """
    folder = run_folder(specs.sparkSession, "clones", output_dir)
    staging = Staging(target, hashlib.sha256(target.address.encode()).hexdigest()[:16])
    sources = complete_specs(specs, accounts).selectExpr(
        "pair_id", "source_root AS root"
    )
    with temporary_intermediates(folder.spark):
        snapshots = read_snapshots(store, sources)
        pairs = materialize(
            sources.join(_with_row_counts(store, snapshots), "root", "left").withColumn(
                "clone", format_string("pair-%d/version-%d", "pair_id", "version")
            )
        )
        valid_pairs = pairs.filter("version IS NOT NULL AND error IS NULL")
        files = valid_pairs.select("root", "clone").join(snapshots.live_files, "root")
        copy_results = materialize(
            _copy_files(files, store, staging, options, snapshots.tasks)
        )
        totals = copy_results.groupBy("clone").agg(
            count("*").alias("n_files"),
            F.sum("size").alias("n_bytes"),
            count_if("is_outside").alias("n_outside"),
            F.min("error").alias("copy_error"),
        )
        copied_pairs = valid_pairs.join(
            copy_results.filter("error IS NOT NULL"), "clone", "left_anti"
        )
        _write_commits(copied_pairs, copy_results, staging, snapshots.tasks)
        clear_staging(staging, valid_pairs.selectExpr("clone AS destination_root"))

        clone_counts = _with_row_counts(
            target, read_snapshots(target, copied_pairs.selectExpr("clone AS root"))
        )
        clone_counts = clone_counts.selectExpr(
            "root AS clone", "n_rows AS row_count", "error AS clone_error"
        )
        outcomes = pairs.join(totals, "clone", "left").join(
            clone_counts, "clone", "left"
        )
        summary = folder.write_table("summary", _summarize_outcomes(outcomes))
    raise_on_failures(
        summary.filter("status != 'cloned'"), "were not cloned", folder, on_failure
    )
    return summary


def _with_row_counts(store: FileStore, snapshots: Snapshots) -> DataFrame:
    """Add ``n_rows`` from each table's live file footers, recording read failures in ``error``."""
    files = snapshots.live_files.selectExpr(
        "root", "location", "0 AS length", "CAST(array() AS ARRAY<STRING>) AS columns"
    )
    footer_counts = (
        ColumnReader(store)
        .read(files, [], snapshots.tasks)
        .groupBy("root")
        .agg(F.sum("n_rows").alias("n_rows"), F.min("error").alias("file_error"))
    )
    joined = snapshots.tables.join(footer_counts, "root", "left")
    return joined.withColumn("error", coalesce("error", "file_error")).drop(
        "file_error"
    )


def _copy_files(
    files: DataFrame,
    store: FileStore,
    staging: Staging,
    options: CopyOptions,
    tasks: int,
) -> DataFrame:
    def copy_if_missing(clone: str, location: str, destination: str) -> int:
        if not staging.store.stat(destination):
            staging.land(clone, destination, store.blocks(location))
        return staging.store.stat(destination).length

    def copy_file(location: str, size: int, **file_info: object) -> Iterator[tuple]:
        copy_fn = partial(
            copy_if_missing,
            file_info["clone"],
            location,
            f"{file_info['clone']}/{file_info['path']}",
        )
        size, _, error = with_retries(copy_fn, options.max_tries)
        yield *file_info.values(), size, error

    copy_plan = files.select(
        *("location", greatest("add.size", lit(0)).alias("size"), "clone"),
        format_string("part-%.32s.parquet", sha2("location", 256)).alias("path"),
        *("add.partitionValues", "add.stats"),
        (~is_under_root(col("location"), col("root"))).alias("is_outside"),
    )
    spark = files.sparkSession
    if options.concurrency < spark.sparkContext.defaultParallelism:
        tasks = min(tasks, options.concurrency)
    return for_each_row(
        copy_plan.repartition(tasks, "clone", "path"),
        copy_file,
        "clone string, path string, partitionValues map<string, string>, stats string, "
        "is_outside boolean, size bigint, error string",
        threads_per_task(spark, tasks, options.concurrency),
        MemoryLimit(
            options.buffer_mb << 20, lambda row: store.buffer_bytes(row["size"])
        ),
    )


def _write_commits(
    clones: DataFrame, copy_results: DataFrame, staging: Staging, tasks: int
) -> None:
    """Write each clone's commit file by streaming its sorted JSON lines from a single task."""

    def serialize_action(action: str, fields: Column) -> Column:
        return to_json(struct(fields.alias(action)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for clone, clone_rows in groupby(rows, key=lambda row: row["clone"]):
            if not staging.store.stat(commit_path := f"{clone}/{_FIRST_COMMIT}"):
                staging.land(
                    clone,
                    commit_path,
                    (f"{row['text']}\n".encode() for row in clone_rows),
                )
        yield from ()

    now = unix_millis(current_timestamp())
    operation_params = struct(
        col("root").alias("source"),
        col("version").cast("string").alias("sourceVersion"),
    )
    commit_info = struct(
        now.alias("timestamp"),
        lit("CLONE").alias("operation"),
        operation_params.alias("operationParameters"),
    )
    metadata = (
        col("metaData")
        .withField("id", expr("uuid()"))
        .withField("format", expr("struct('parquet' AS provider, map() AS options)"))
    )
    header_actions = array(
        serialize_action("commitInfo", commit_info),
        serialize_action("protocol", _protocol()),
        serialize_action("metaData", metadata),
    )
    add_fields = struct(
        *("path", "partitionValues", "size", "stats"),
        *(now.alias("modificationTime"), lit(True).alias("dataChange")),
    )
    add_actions = copy_results.join(clones, "clone", "left_semi").select(
        "clone", lit(3), serialize_action("add", add_fields)
    )
    (
        clones.select("clone", posexplode(header_actions).alias("place", "text"))
        .union(add_actions)
        .repartition(tasks, "clone")
        .sortWithinPartitions("clone", "place", "text")
        .mapInArrow(write_partition, "unused int")
        .write.save(format="noop", mode="append")
    )


def _protocol() -> Column:
    """Return the source's protocol, or a minimal default if its log has none."""
    default_protocol = expr(
        "struct(1 AS minReaderVersion, 2 AS minWriterVersion, "
        "NULL AS readerFeatures, NULL AS writerFeatures)"
    )
    return coalesce("protocol", default_protocol)


def _summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    row_count_error = when(
        ~equal_null("row_count", "n_rows"), "the clone's rows are not the source's"
    )
    failure = coalesce("copy_error", "clone_error", row_count_error)
    status = (
        when(isnotnull("error"), "unreadable")
        .when(isnull("version"), "missing")
        .when(failure.isNotNull(), "failed")
        .otherwise("cloned")
    )
    metrics = {
        name: zeroifnull(name)
        for name in ("n_files", "n_bytes", "n_outside", "row_count")
    }
    metrics = {"source_version": col("version"), **metrics, "clone": col("clone")}
    return outcomes.select(
        "pair_id",
        status.alias("status"),
        *[
            when(status == "cloned", metric).alias(name)
            for name, metric in metrics.items()
        ],
        coalesce("error", failure).alias("error"),
    )
