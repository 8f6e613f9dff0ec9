"""Preflight queries on the transfer specs, to run before anything is copied."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import spec_overlaps
from tableferry.operators.specs import accepted_routes, resolve_addresses
from tableferry.sources.inventory import Inventory


def resolve_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each spec's addresses with defaults and flag whether it is complete enough to run."""
    return resolve_addresses(Inventory(spark, data_dir).table("transfer_specs"))


def spec_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairwise conflicts between specs that would write to the same location."""
    return spec_overlaps.find_conflicting_specs(_load_routes(spark, data_dir))


def spec_conflict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each spec's conflicts, returning one row per spec however many share a location."""
    return spec_overlaps.count_conflicts(_load_routes(spark, data_dir))


def spec_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order specs into stages so each folder is written before it is read. Cycles are blocked."""
    return spec_overlaps.compute_run_order(_load_routes(spark, data_dir))


def spec_isolation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign specs to independent groups that share no data and can run concurrently."""
    return spec_overlaps.assign_isolation_groups(_load_routes(spark, data_dir))


def _load_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_routes(Inventory(spark, data_dir).table("transfer_specs"))
