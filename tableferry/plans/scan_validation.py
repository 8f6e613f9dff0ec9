"""Validation of pairs whose rows and commits are provided as DataFrames with a ``pair_id``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tableferry.operators import counts, history, verdicts
from tableferry.plans.outcome import OnFailure, raise_on_failures
from tableferry.sources.workspace import (
    Folder,
    materialize,
    materialize_all,
    run_folder,
    temporary_intermediates,
)

Sides = tuple[DataFrame, DataFrame]


@dataclass(frozen=True)
class ValidationReport:
    """The verdicts and mismatch details that a validation wrote to ``folder``."""

    folder: Folder
    verdicts: DataFrame
    differing_groups: DataFrame
    unmatched_commits: DataFrame


def validate_scans(
    specs: DataFrame,
    rows: Sides,
    histories: Sides,
    *,
    groupings: Sequence[str] = counts.GROUP_COLUMNS,
    output_dir: str | None = None,
    on_failure: OnFailure = "report",
) -> ValidationReport:
    """Validate total row counts, per-group row counts and history, giving three verdicts per pair.

    ``rows`` and ``histories`` are (source, destination) tuples. Each is read once.
    """
    pairs = specs.select(
        "pair_id", counts.resolve_group_column(groupings).alias("grouping")
    )
    folder = run_folder(specs.sparkSession, "validation", output_dir)
    with temporary_intermediates(folder.spark):
        group_counts, commits = materialize_all(
            counts.PairGrouper(specs, groupings).count(*rows),
            history.join_commits(*histories),
        )
        report_tables = folder.write_tables(
            verdicts=verdicts.build_check_report(
                verdicts.compute_pair_metrics(pairs, group_counts, commits)
            ),
            differing_groups=counts.differing_groups(group_counts),
            unmatched_commits=history.unmatched_commits(commits),
        )
    raise_on_failures(
        report_tables["verdicts"].filter("NOT passed"),
        "failed a check",
        folder,
        on_failure,
    )
    return ValidationReport(folder, **report_tables)


def validate_waves_by_legacy_rules(
    specs: DataFrame,
    rows: Sides,
    histories: Sides,
    *,
    groupings: Sequence[str] = counts.GROUP_COLUMNS,
    output_dir: str | None = None,
    on_failure: OnFailure = "raise",
) -> ValidationReport:
    """Validate with one-sided group checks, order-sensitive map comparison and fail-fast waves.

    Reproduces the verdicts of a simple sequential check, for comparison with earlier sign-offs.
    Mismatch details cover only the first failed pair of each wave.
    """
    pairs = specs.select(
        "pair_id", "wave_id", counts.resolve_group_column(groupings).alias("grouping")
    )
    folder = run_folder(specs.sparkSession, "legacy-validation", output_dir)
    with temporary_intermediates(folder.spark):
        group_counts, commits = materialize_all(
            counts.PairGrouper(specs, groupings).count(*rows),
            history.join_commits(*histories, keep_map_order=True),
        )
        metrics = materialize(
            verdicts.compute_pair_metrics(pairs, group_counts, commits)
        )
        report = folder.write_table("verdicts", verdicts.legacy_wave_report(metrics))
        failed_pairs = report.filter("status = 'failed'").select("pair_id")
        mismatch_tables = folder.write_tables(
            differing_groups=counts.find_unmatched_source_groups(group_counts).join(
                failed_pairs, "pair_id"
            ),
            unmatched_commits=history.find_unmatched_source_commits(commits).join(
                failed_pairs, "pair_id"
            ),
        )
    raise_on_failures(failed_pairs, "stopped their wave", folder, on_failure)
    return ValidationReport(folder, report, **mismatch_tables)
