"""Folders on shared storage for reports, job state and intermediate tables."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tableferry.session import CLEAN_CHECKPOINTS, run_concurrently

_temporary_folder: ContextVar[Folder | None] = ContextVar(
    "temporary_folder", default=None
)


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark's file readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Folder:
    """A folder on any Hadoop-compatible file system. Existing files are never overwritten."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> Folder:
        """Return the subfolder with the given name."""
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def fresh(self, prefix: str) -> Folder:
        """Return a uniquely named subfolder. Names with the same prefix sort chronologically."""
        return self.child(
            f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def identity(self) -> str:
        """Return a short hash of the folder's URI that is safe to use in file names."""
        return hashlib.sha256(self.uri().encode()).hexdigest()[:16]

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        file_system, path = self.child(name)._hadoop()
        return file_system.exists(path)

    def make(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._hadoop()
        file_system.mkdirs(path)

    def move_to(self, target: Folder) -> None:
        """Rename this folder or file. The target must not exist yet, but its parent must."""
        file_system, path = self._hadoop()
        _, target_path = target._hadoop()
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"{self.path} could not be renamed to {target.path}")

    def write_table(self, name: str, table: DataFrame, *partition_by: str) -> DataFrame:
        """Write a new Parquet table and return a DataFrame backed by the written files."""
        table.write.parquet(
            self.child(name).path, partitionBy=list(partition_by) or None
        )
        return self.read_table(name, table.schema)

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Call ``write_table`` for several tables concurrently."""
        written = run_concurrently(
            self.spark, lambda item: self.write_table(*item), tables.items()
        )
        return dict(zip(tables, written))

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a Parquet table from this folder."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(escape_glob(self.child(name).path))

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        file_system, target_path = self.child(name)._hadoop()
        _, temp_path = self.child(f".{uuid.uuid4().hex}.draft")._hadoop()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            file_system.delete(temp_path, False)
            raise FileExistsError(
                f"{self.child(name).path} was written by someone else"
            )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        file_system, path = self.child(name)._hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _hadoop(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def scratch_folder(spark: SparkSession) -> Folder:
    """This application's folder below ``spark.checkpoint.dir``."""
    root = Folder(spark, _checkpoint_dir(spark))
    return root.child(f"tableferry-{spark.sparkContext.applicationId}")


def run_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> Folder:
    """Return a unique folder for a job run under ``output_dir`` (default: the scratch folder)."""
    parent = Folder(spark, output_dir) if output_dir else scratch_folder(spark)
    return parent.fresh(job_name)


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """Redirect ``materialize`` output to a new temporary folder that is deleted on exit."""
    folder = run_folder(spark, "temporary")
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        file_system, path = folder._hadoop()
        file_system.delete(path, True)


def materialize(table: DataFrame) -> DataFrame:
    """Compute the table once and persist it to shared storage so it survives executor loss.

    Writing Parquet gives downstream plans accurate size statistics and lets them prune their scans.
    """
    folder = _temporary_folder.get() or scratch_folder(table.sparkSession).child(
        "intermediate"
    )
    return folder.write_table(uuid.uuid4().hex, table)


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint the table. Faster than ``materialize``, but Spark keeps its prior size estimate.

    Avoid it for results that may be much larger than their input, or for iterative self-joins.
    """
    spark = table.sparkSession
    sc = table.sparkSession.sparkContext
    if _temporary_folder.get() and spark.conf.get(CLEAN_CHECKPOINTS, "false") != "true":
        return materialize(table)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_checkpoint_dir(spark))
    return table.checkpoint()


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize several tables concurrently."""
    return run_concurrently(tables[0].sparkSession, materialize, tables)


def materialize_and_measure(
    table: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the table and compute the named aggregate metrics in the same pass."""
    observed_df, observation = _observe(table, metrics)
    return materialize(observed_df), observation.get


def checkpoint_and_measure(
    table: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the table and compute the named aggregate metrics in the same pass."""
    observed_df, observation = _observe(table, metrics)
    return checkpoint(observed_df), observation.get


def _observe(
    table: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return table.observe(observation, *metric_cols), observation


def _checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableferry-"))
    return sc.getCheckpointDir()
