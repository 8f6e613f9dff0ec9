"""Queries on the small tables whose files are archived byte for byte in ``stored_files``."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.maps import render_entries, sorted_entries
from tableferry.operators import archives, live_files, schemas
from tableferry.operators.specs import accepted_routes, complete_specs
from tableferry.plans import folder_validation, migration, stocktaking, transfer
from tableferry.sources import commit_log
from tableferry.sources.archive import create_sandbox_store
from tableferry.sources.file_store import FileStore
from tableferry.sources.inventory import Inventory
from tableferry.sources.workspace import run_folder

_DIAGNOSTIC_COLUMNS = ("files_failed", "drafts_ignored", "error")


def transfer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transfer in a sandbox and return each pair's status and file and byte counts."""
    return _run_sandbox_transfer(spark, data_dir).summary.drop(*_DIAGNOSTIC_COLUMNS)


def transfer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the transfer and count the files each pair would add, overwrite and skip."""
    return transfer.preview_transfer(*_prepare_sandbox(spark, data_dir))


def transfer_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transfer in a sandbox, also comparing file sizes to repair truncated copies."""
    return _run_sandbox_transfer(spark, data_dir, compare_lengths=True).summary.drop(
        *_DIAGNOSTIC_COLUMNS
    )


def sync_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transfer in a sandbox and return each file's status and content origin."""
    return _run_sandbox_transfer(spark, data_dir).files.select(
        "pair_id", "rel_path", "length", "status", "was_present", "superseded", "origin"
    )


def validate_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both table folders of each spec and compare row counts, group counts and history."""
    specs, store = _prepare_sandbox(spark, data_dir, keep_times=False)
    report = folder_validation.validate_folders(specs, store, on_failure="report")
    return report.verdicts.drop("error", "warning")


def transfer_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full migration (copy and validate) in a sandbox and return one result per pair."""
    inputs = _prepare_sandbox(spark, data_dir)
    state_dir = run_folder(spark, "state").path
    return migration.migrate(*inputs, state_dir=state_dir, on_failure="report").verdicts


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all files in storage under both roots of each accepted spec, including hidden files."""
    return stocktaking.write_manifest(*_prepare_sandbox(spark, data_dir))


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the commit history of every archived table from its raw commit files."""
    commits = commit_log.scan_commits(Inventory(spark, data_dir).table("stored_files"))
    aliases = {"operation_parameters": "parameters", "operation_metrics": "metrics"}
    rendered = commits.withColumns(
        {name: render_entries(sorted_entries(name)) for name in aliases}
    )
    return rendered.withColumnsRenamed(aliases).drop("location")


def file_actions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the add and remove file actions from the commits of every archived table."""
    return commit_log.scan_file_actions(
        Inventory(spark, data_dir).table("stored_files")
    )


def folder_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory the folders and find data files missing from each copy, without reading data."""
    read_table = stocktaking.write_inventory(
        *_prepare_sandbox(spark, data_dir, keep_times=False)
    ).table
    return live_files.find_missing_live_files(
        read_table("file_actions"),
        read_table("destination_manifest"),
        read_table("destination_history"),
    )


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each pair's current source and destination schemas, including nested fields."""
    specs, archive = _load_specs_and_archive(spark, data_dir)
    latest_schemas = schemas.get_latest_schemas(commit_log.scan_schema_texts(archive))
    return schemas.diff_schema_fields(complete_specs(specs), latest_schemas)


def file_content_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the contents of files present on both sides and find the first differing byte."""
    specs, archive = _load_specs_and_archive(spark, data_dir)
    return archives.verify_contents(accepted_routes(specs), archive)


def uncovered_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders with files that would not be migrated because no accepted spec covers them."""
    return archives.find_uncovered_folders(*_load_specs_and_archive(spark, data_dir))


def _load_specs_and_archive(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inventory = Inventory(spark, data_dir)
    return inventory.table("folder_specs"), inventory.table("stored_files")


def _prepare_sandbox(
    spark: SparkSession, data_dir: str, keep_times: bool = True
) -> tuple[DataFrame, FileStore]:
    specs, archive = _load_specs_and_archive(spark, data_dir)
    return specs, create_sandbox_store(archive, keep_times)


def _run_sandbox_transfer(
    spark: SparkSession, data_dir: str, compare_lengths: bool = False
) -> transfer.TransferReport:
    return transfer.transfer(
        *_prepare_sandbox(spark, data_dir),
        transfer.CopyOptions(compare_lengths=compare_lengths),
        state_dir=run_folder(spark, "state").path,
        on_failure="report",
    )
