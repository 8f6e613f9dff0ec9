"""The validation job: loads both table folders of every spec and compares them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, expr, lit, when

from tableferry.functions.paths import LOG_FOLDER
from tableferry.operators.counts import (
    GROUP_COLUMNS,
    differing_groups,
    resolve_group_column,
)
from tableferry.operators.history import COMMIT_KEY, join_commits, unmatched_commits
from tableferry.operators.sides import SIDES, split_sides, union_tables
from tableferry.operators.specs import Accounts, complete_specs, unpivot_roots
from tableferry.operators.verdicts import folder_verdicts, compute_pair_metrics
from tableferry.plans.outcome import OnFailure, raise_on_failures
from tableferry.plans.scan_validation import ValidationReport
from tableferry.sources import commit_log
from tableferry.sources.data_files import count_by_file, count_by_table, counts_per_pair
from tableferry.sources.file_columns import FILE_FORMATS, ColumnReader
from tableferry.sources.file_store import FileStore
from tableferry.sources.listing import Listing, list_files
from tableferry.sources.workspace import (
    materialize,
    materialize_all,
    run_folder,
    temporary_intermediates,
)


@dataclass(frozen=True)
class CheckOptions:
    """Options for reading tables during validation.

    ``groupings`` lists the columns and SQL expressions allowed as a spec's ``group_column``. None
    allows any, which is only safe for trusted specs. With ``partition_folders``, ``name=value``
    folders are read as partition columns. ``commit_members`` lists commit fields to compare in
    addition to the defaults.

    Parquet and ORC tables are read in one batch, using only footers and group columns;
    ``decode_all`` decodes every column to detect corruption anywhere in a file. Any other
    ``table_format``, such as "delta", uses Spark's reader, one table at a time.
    """

    table_format: str = "parquet"
    groupings: Sequence[str] | None = GROUP_COLUMNS
    decode_all: bool = False
    partition_folders: bool = False
    commit_members: Sequence[str] = ()


def validate_folders(
    specs: DataFrame,
    store: FileStore,
    options: CheckOptions = CheckOptions(),
    *,
    accounts: Accounts = Accounts(),
    output_dir: str | None = None,
    on_failure: OnFailure = "raise",
) -> ValidationReport:
    """Compare total row counts, per-group row counts and commit history of each spec's two tables.

    A pair is *missing* if a side has no commit file and *unreadable* if a side is corrupt; neither
    affects other pairs. A table shared by several specs is read once per grouping. A pair whose
    rows all lack the group column gets a single null group and a ``warning``.

    Raises after writing the report unless all pairs passed or ``on_failure`` is "report".
    """
    pairs = complete_specs(specs, accounts).withColumn(
        "grouping", resolve_group_column(options.groupings)
    )
    folder = run_folder(specs.sparkSession, "validation", output_dir)
    commit_fields = commit_log.extend_commit_fields(options.commit_members)
    with temporary_intermediates(folder.spark):
        listing = list_files(store, unpivot_roots(pairs), marker=LOG_FOLDER)
        sides = materialize(_sides_of_present_pairs(pairs, listing))
        group_counts, commits = materialize_all(
            counts_per_pair(sides, _count_groups(store, listing, sides, options)),
            commit_log.read_commits(store, listing, commit_fields).join(sides, "root"),
        )
        errors = union_tables(
            commits.filter("error IS NOT NULL"), listing.errors.join(sides, "root")
        )
        commits_to_compare = commits.select(
            "side", *COMMIT_KEY, "commit_time", *commit_fields
        )
        joined_commits, diagnostics = materialize_all(
            join_commits(*split_sides(commits_to_compare)),
            _with_diagnostics(pairs, sides, group_counts, errors),
        )
        readable_pairs = diagnostics.filter("problem IS NULL")
        grouped_pairs = readable_pairs.filter("grouping IS NOT NULL")
        report_tables = folder.write_tables(
            verdicts=folder_verdicts(
                compute_pair_metrics(diagnostics, group_counts, joined_commits)
            ),
            differing_groups=differing_groups(group_counts).join(
                grouped_pairs, "pair_id", "left_semi"
            ),
            unmatched_commits=unmatched_commits(joined_commits).join(
                readable_pairs, "pair_id", "left_semi"
            ),
        )
    raise_on_failures(
        report_tables["verdicts"].filter("status != 'passed'"),
        "did not pass",
        folder,
        on_failure,
    )
    return ValidationReport(folder, **report_tables)


def _sides_of_present_pairs(pairs: DataFrame, listing: Listing) -> DataFrame:
    """Apply ``unpivot_roots`` to pairs whose roots both have a commit file or a listing error."""
    commits_and_errors = union_tables(
        commit_log.filter_commit_files(listing), listing.errors
    )
    present_roots = commits_and_errors.select("root").distinct()
    for side in SIDES:
        pairs = pairs.withColumn("root", col(f"{side}_root")).join(
            present_roots, "root", "left_semi"
        )
    return unpivot_roots(pairs.drop("root"), "grouping")


def _count_groups(
    store: FileStore, listing: Listing, sides: DataFrame, options: CheckOptions
) -> DataFrame:
    tables = sides.select("root", "grouping").distinct()
    if options.table_format not in FILE_FORMATS:
        return count_by_table(store, tables, options.table_format)
    reader = ColumnReader(store, options.table_format, options.decode_all)
    return count_by_file(reader, listing, tables, options.partition_folders)


def _with_diagnostics(
    pairs: DataFrame,
    present_sides: DataFrame,
    group_counts: DataFrame,
    errors: DataFrame,
) -> DataFrame:
    """Return each pair's usable ``grouping`` and any ``problem``, ``error`` or ``warning``."""
    problem = when(count("side") == 0, "missing").when(count("error") > 0, "unreadable")
    grouping = when(count_if(~col("usable")) == 0, F.max("grouping"))
    is_group_column_missing = expr(
        "sum(source_count + destination_count) > 0 AND NOT bool_or(found)"
    )
    warning = when(
        is_group_column_missing, concat(lit("no data file has a column for "), grouping)
    )
    combined = union_tables(
        pairs.select("pair_id", "grouping"),
        present_sides.select("pair_id", "side"),
        group_counts,
        errors.select("pair_id", "error"),
    )
    return combined.groupBy("pair_id").agg(
        grouping.alias("grouping"),
        problem.alias("problem"),
        F.min("error").alias("error"),
        warning.alias("warning"),
    )
