"""Queries that explain row-level differences between source and destination."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import columns, counts, records, sketches
from tableferry.sources.inventory import Inventory
from tableferry.sources.workspace import run_folder


def record_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are missing, extra, changed or duplicated at the destination."""
    return records.diff_records(*_rows(spark, data_dir))


def row_multiset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full rows whose occurrence counts differ between the two sides. No key is required."""
    return records.diff_rows(*_rows(spark, data_dir))


def group_content_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-day content digests to detect changes that row counts miss."""
    return records.compare_group_digests(*_rows(spark, data_dir))


def duplicate_entries_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit duplicate destination keys, separating copy artifacts from source duplicates."""
    return records.audit_duplicates(*_rows(spark, data_dir))


def missing_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of record IDs missing from each destination, for backfilling."""
    return records.missing_key_ranges(*_rows(spark, data_dir))


def sampled_record_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full comparison on a deterministic 5% sample of the records."""
    return records.compare_sampled_records(*_rows(spark, data_dir))


def column_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches in copied records by column and likely cause."""
    return columns.count_mismatch_causes(*_rows(spark, data_dir))


def column_profile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's null count, distinct count and range, without matching rows."""
    return columns.compare_profiles(*_rows(spark, data_dir))


def count_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down count differences by table, year, month and day, even if they net to zero."""
    return counts.calendar_drilldown(*_rows(spark, data_dir))


def backfill_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest date ranges to backfill so that all daily row counts match."""
    return counts.find_backfill_ranges(*_rows(spark, data_dir))


def group_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose group key differs at the destination, such as dates shifted by a day."""
    grouper = counts.PairGrouper(Inventory(spark, data_dir).table("transfer_specs"))
    return counts.group_moves(grouper, *_rows(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IDs on each side and on both, a cheap check for missing or extra rows."""
    return sketches.estimate_distinct_keys(*_rows(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the source and destination amounts."""
    return sketches.estimate_quantiles(*_rows(spark, data_dir))


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing records using a persisted Bloom filter of the destination keys.

    False positives in the filter may hide a few missing records.
    """
    source, destination = _rows(spark, data_dir)
    folder = run_folder(spark, "key-summary")
    bloom_filter = folder.write_table(
        "bloom_filter", sketches.build_key_bloom_filter(destination)
    )
    return sketches.find_keys_not_in_bloom_filter(bloom_filter, source)


def _rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return Inventory(spark, data_dir).sides("rows")
