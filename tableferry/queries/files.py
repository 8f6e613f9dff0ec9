"""Queries on the file manifests of the large tables. No data files are read."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import live_files, manifests
from tableferry.sources.inventory import Inventory
from tableferry.sources.workspace import run_folder


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each file's action for the next incremental copy and write the plan as a table."""
    plan = manifests.plan_sync_actions(*_load_manifests(spark, data_dir))
    return run_folder(spark, "sync-plan").write_table("plan", plan)


def copy_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack pending files into balanced batches, with data files before log files."""
    return manifests.pack_batches(*_load_manifests(spark, data_dir))


def sync_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that a sync based on modification time misclassifies."""
    return manifests.find_misclassified_files(*_load_manifests(spark, data_dir))


def moved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing files that already exist at the destination under a different path."""
    return manifests.find_moved_files(*_load_manifests(spark, data_dir))


def partition_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions whose file count or total size differs between source and destination."""
    return manifests.find_mismatched_partitions(*_load_manifests(spark, data_dir))


def sync_backlog_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pending file and byte counts over each pair's folder tree."""
    return manifests.backlog_by_folder(*_load_manifests(spark, data_dir))


def backlog_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and bytes pending copy at the end of each day."""
    return manifests.backlog_by_day(*_load_manifests(spark, data_dir))


def missing_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source's live data files that are missing or incomplete at the destination."""
    read_table = Inventory(spark, data_dir).table
    return live_files.find_missing_live_files(
        read_table("file_actions"),
        read_table("destination_manifest"),
        read_table("destination_history"),
    )


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination files not referenced by the current source version. Nothing is deleted."""
    inventory = Inventory(spark, data_dir)
    return live_files.find_orphan_files(
        inventory.table("file_actions"), *inventory.sides("manifest")
    )


def last_complete_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest version with all data files copied, as a fallback for a broken copy."""
    read_table = Inventory(spark, data_dir).table
    return live_files.get_latest_complete_version(
        read_table("source_history"),
        read_table("file_actions"),
        read_table("destination_manifest"),
    )


def log_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each destination's row count against the source's log for the copied version."""
    read_table = Inventory(spark, data_dir).table
    return live_files.check_logged_counts(
        read_table("file_actions"),
        read_table("destination_history"),
        read_table("destination_rows"),
    )


def _load_manifests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return Inventory(spark, data_dir).sides("manifest")
