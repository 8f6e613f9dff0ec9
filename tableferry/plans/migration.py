"""End-to-end migration: copy all folders, then validate the destinations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tableferry.operators.specs import Accounts
from tableferry.plans.folder_validation import CheckOptions, validate_folders
from tableferry.plans.outcome import OnFailure, raise_on_failures
from tableferry.plans.scan_validation import ValidationReport
from tableferry.plans.transfer import CopyOptions, TransferReport, transfer
from tableferry.sources.file_store import FileStore
from tableferry.sources.workspace import Folder, run_folder


@dataclass(frozen=True)
class MigrationReport:
    """One verdict per spec, written to ``folder``, plus the transfer and validation reports."""

    folder: Folder
    verdicts: DataFrame
    copies: TransferReport
    checks: ValidationReport


def migrate(
    specs: DataFrame,
    store: FileStore,
    copy_options: CopyOptions = CopyOptions(),
    check_options: CheckOptions = CheckOptions(),
    *,
    accounts: Accounts = Accounts(),
    state_dir: str,
    on_failure: OnFailure = "raise",
) -> MigrationReport:
    """Run ``transfer``, then run ``validate_folders`` on the resulting storage state.

    Rejected and failed specs are validated too. Raises after writing the report unless every pair
    both completed and passed, or ``on_failure`` is "report".
    """
    transfer_report = transfer(
        specs,
        store,
        copy_options,
        accounts=accounts,
        state_dir=state_dir,
        on_failure="report",
    )
    validation_report = validate_folders(
        specs,
        store,
        check_options,
        accounts=accounts,
        output_dir=state_dir,
        on_failure="report",
    )
    copy_results = transfer_report.summary.select(
        "pair_id", col("status").alias("copy_status"), "files_copied"
    )
    check_results = validation_report.verdicts.select(
        "pair_id",
        col("status").alias("check_status"),
        "source_count",
        "destination_count",
    )
    folder = run_folder(specs.sparkSession, "migration", state_dir)
    verdicts = folder.write_table(
        "verdicts", copy_results.join(check_results, "pair_id")
    )
    failed_pairs = verdicts.filter(
        "copy_status != 'completed' OR check_status != 'passed'"
    )
    raise_on_failures(
        failed_pairs, "were not copied or did not pass", folder, on_failure
    )
    return MigrationReport(folder, verdicts, transfer_report, validation_report)
