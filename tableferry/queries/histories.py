"""Queries on the commit histories of the large tables."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import history, replication
from tableferry.sources.inventory import Inventory


def history_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize source commits by converting maps to sorted lists and dropping timestamps."""
    return history.canonicalize_history(
        Inventory(spark, data_dir).table("source_history")
    )


def history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits present on only one side, ignoring map entry order."""
    return history.unmatched_commits(
        history.join_commits(*_load_histories(spark, data_dir))
    )


def history_diff_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source commits missing at the destination under the legacy rule (map order matters)."""
    commits = history.join_commits(
        *_load_histories(spark, data_dir), keep_map_order=True
    )
    return history.find_unmatched_source_commits(commits)


def history_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the commit fields and map entries of versions present on both sides."""
    return history.diff_commit_fields(*_load_histories(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find version gaps in each history and how much of each the other side could backfill."""
    return replication.version_gaps(*_load_histories(spark, data_dir))


def replication_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each copy as in sync, behind, ahead or diverged, to show if a resync is safe."""
    return replication.replication_state(*_load_histories(spark, data_dir))


def time_travel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the destination version that time travel returns at each source commit's timestamp."""
    return replication.time_travel_drift(*_load_histories(spark, data_dir))


def count_gap_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each row count gap uncopied commits explain, to tell lag from loss."""
    inventory = Inventory(spark, data_dir)
    return replication.explain_count_gaps(
        *inventory.sides("rows"), *inventory.sides("history")
    )


def _load_histories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return Inventory(spark, data_dir).sides("history")
