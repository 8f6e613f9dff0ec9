"""Sandbox runs on ``snapshot_files`` of the jobs that read tables through their commit logs."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.plans import cloning, snapshot_checks
from tableferry.sources.archive import create_sandbox_store
from tableferry.sources.file_store import FileStore
from tableferry.sources.inventory import Inventory
from tableferry.sources.workspace import run_folder


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair's full commits and its live rows by its grouping column or expression."""
    report = snapshot_checks.validate_snapshots(
        *_prepare_sandbox(spark, data_dir), on_failure="report"
    )
    return report.verdicts.drop("error")


def snapshot_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep clone the current version of each source table, copying only its live files."""
    target = FileStore(run_folder(spark, "cloned-tables").uri())
    summary = cloning.clone_snapshots(
        *_prepare_sandbox(spark, data_dir), target, on_failure="report"
    )
    return summary.drop("clone", "error")


def outside_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that copied tables still reference outside their table root."""
    return snapshot_checks.find_external_references(*_prepare_sandbox(spark, data_dir))


def _prepare_sandbox(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FileStore]:
    inventory = Inventory(spark, data_dir)
    specs = inventory.table("snapshot_specs").withColumnRenamed(
        "group_by", "group_column"
    )
    return specs, create_sandbox_store(
        inventory.table("snapshot_files"), keep_times=False
    )
