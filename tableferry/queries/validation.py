"""Row count checks for the large tables, and reports that combine them with other checks."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import counts, history, manifests, verdicts
from tableferry.operators.sides import count_sides
from tableferry.plans.scan_validation import (
    Sides,
    validate_scans,
    validate_waves_by_legacy_rules,
)
from tableferry.sources.inventory import Inventory


def total_rows_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total source and destination row counts per pair. This is the fastest check."""
    inventory = Inventory(spark, data_dir)
    return counts.total_rows(
        inventory.table("transfer_specs"), *inventory.sides("rows")
    )


def rows_per_group_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups with mismatched row counts, using a symmetric, null-safe comparison."""
    return counts.differing_groups(_group_counts(spark, data_dir))


def rows_per_group_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched groups under the legacy rule: source groups only, null keys never match."""
    return counts.find_unmatched_source_groups(_group_counts(spark, data_dir))


def validate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate row counts, group counts and history, returning one row per pair and check."""
    return validate_scans(*_load_validation_inputs(spark, data_dir)).verdicts


def container_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sign-off row per pair with its failed checks and the size of each mismatch."""
    return verdicts.pair_verdicts(validate_all(spark, data_dir))


def validate_waves_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three checks under the legacy rules, stopping each wave at its first failing pair."""
    return validate_waves_by_legacy_rules(
        *_load_validation_inputs(spark, data_dir), on_failure="report"
    ).verdicts


def cutover_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a go/no-go decision for each wave based on its files, row counts and histories."""
    inventory = Inventory(spark, data_dir)
    return verdicts.wave_readiness(
        inventory.table("transfer_specs"),
        manifests.match_source_files(*inventory.sides("manifest")),
        count_sides(*inventory.sides("rows"), ["pair_id"]),
        history.join_commits(*inventory.sides("history")),
    )


def _group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inventory = Inventory(spark, data_dir)
    return counts.PairGrouper(inventory.table("transfer_specs")).count(
        *inventory.sides("rows")
    )


def _load_validation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sides, Sides]:
    inventory = Inventory(spark, data_dir)
    return (
        inventory.table("transfer_specs"),
        inventory.sides("rows"),
        inventory.sides("history"),
    )
