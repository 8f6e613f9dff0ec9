"""Transfer job that incrementally copies each spec's source folder to its destination."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from tableferry.functions.aggregates import sum_if
from tableferry.functions.paths import relative_to
from tableferry.functions.times import seconds_between
from tableferry.operators.copy_plan import PLAN_SCHEMA, plan_copies
from tableferry.operators.records import diff_rows
from tableferry.operators.specs import Accounts, complete_specs, unpivot_roots
from tableferry.plans.file_copier import FileCopier, clear_staging, with_outcomes
from tableferry.plans.outcome import OnFailure, raise_on_failures, logger
from tableferry.session import run_concurrently
from tableferry.sources.file_store import FileStore, Staging
from tableferry.sources.listing import Listing, list_files
from tableferry.sources.workspace import Folder, run_folder, temporary_intermediates

_JOB = "transfer"
_PLANNED = "PLANNED"
_REPORTED = "REPORTED"
_FINISHED = "FINISHED"


@dataclass(frozen=True)
class CopyOptions:
    """File copy settings.

    ``concurrency`` is the number of in-flight transfers across the cluster. A task runs fewer only
    when large-file buffers exhaust its ``buffer_mb``, or when small copies on a local store have
    little I/O wait. Transient failures are retried, up to ``max_tries`` attempts in total.
    With ``compare_lengths``, a file is also copied if its size differs at the destination, which
    repairs truncated copies whose modification time looks current.
    """

    concurrency: int = 4000
    log_level: str = "ERROR"
    max_tries: int = 3
    compare_lengths: bool = False
    buffer_mb: int = 512

    def __post_init__(self) -> None:
        if self.concurrency < 1 or self.max_tries < 1:
            raise ValueError("concurrency and max_tries must be at least 1")


@dataclass(frozen=True)
class TransferReport:
    """Report tables in ``folder``: ``files`` has a row per source file, ``summary`` per spec."""

    folder: Folder
    files: DataFrame
    summary: DataFrame
    options: CopyOptions

    def attempts(self, run_id: int) -> DataFrame:
        """Return the attempted transfers in the ``copy_attempts`` schema used by run reports."""
        run_id_col = lit(run_id).cast("bigint")
        return self.files.filter("status != 'skipped' AND NOT superseded").select(
            xxhash64(run_id_col, "pair_id", "rel_path").alias("attempt_id"),
            run_id_col.alias("run_id"),
            "pair_id",
            "rel_path",
            "length",
            lit(None).cast("string").alias("tier"),
            lit(self.options.concurrency).alias("concurrency"),
            "status",
            lit(None).cast("int").alias("error_code"),
            "started_at",
            "finished_at",
        )


@dataclass(frozen=True)
class _Run:
    """A run's folder and the plan and pairs tables persisted there before copying starts."""

    folder: Folder
    plan: DataFrame
    pairs: DataFrame


def transfer(
    specs: DataFrame,
    store: FileStore,
    options: CopyOptions = CopyOptions(),
    *,
    accounts: Accounts = Accounts(),
    state_dir: str,
    on_failure: OnFailure = "raise",
) -> TransferReport:
    """Copy the files under each spec's source root that are missing or older at the destination.

    Incomplete specs are rejected and nothing is deleted. Overlapping specs give the same result as
    running sequentially in ``pair_id`` order. The only files excluded are partial files in another
    run's staging folder, which the summary counts as ``drafts_ignored``.

    The plan is persisted to ``state_dir`` before copying starts. If the latest run there was
    interrupted, it is resumed without replanning, because a new listing could not distinguish its
    copies from the original files. If any pair was rejected or failed, the job raises after writing
    the report, unless ``on_failure`` is "report".
    """
    logger.setLevel(options.log_level.upper())
    pairs = _build_pairs(specs, accounts)
    run = _find_interrupted_run(pairs, state_dir)
    if run is None:
        run = _plan_run(
            pairs, store, options, run_folder(specs.sparkSession, _JOB, state_dir)
        )
        run.folder.write_text(_PLANNED, run.folder.identity())

    staging = Staging(store, run.folder.read_text(_PLANNED))
    if not run.folder.holds(_REPORTED):
        _copy_and_report(run, staging, options)
    folder = run.folder.child(run.folder.read_text(_REPORTED))
    files, summary = run_concurrently(
        specs.sparkSession, folder.read_table, ("files", "summary")
    )
    # Clear staging only after reporting: a restart needs the staged origins to detect copied files.
    clear_staging(staging, run.plan.filter("phase IS NOT NULL"))
    run.folder.write_text(_FINISHED, folder.path)
    logger.info("report written to %s", folder.path)

    raise_on_failures(
        summary.filter("status != 'completed'"),
        "were refused or failed",
        folder,
        on_failure,
    )
    return TransferReport(folder, files, summary, options)


def preview_transfer(
    specs: DataFrame,
    store: FileStore,
    options: CopyOptions = CopyOptions(),
    *,
    accounts: Accounts = Accounts(),
    output_dir: str | None = None,
) -> DataFrame:
    """Dry-run ``transfer`` and return a summary per spec, without modifying the store.

    Mainly useful for checking how many existing files would be overwritten. Also writes the
    per-file plan.
    """
    folder = run_folder(specs.sparkSession, "preview", output_dir)
    run = _plan_run(_build_pairs(specs, accounts), store, options, folder)
    needs_copy = col("due")
    exists = col("written_before") | isnotnull("destination_mtime")
    totals = run.plan.groupBy("pair_id").agg(
        count_if(needs_copy & ~exists).alias("files_to_add"),
        count_if(needs_copy & exists).alias("files_to_replace"),
        sum_if(needs_copy, "length").alias("bytes_to_copy"),
        count_if(~needs_copy).alias("files_to_skip"),
    )
    status = (
        when(~col("accepted"), "refused")
        .when(isnull("error"), "ready")
        .otherwise("failed")
    )
    pairs = run.pairs.select("pair_id", status.alias("status"))
    return folder.write_table(
        "summary", pairs.join(totals, "pair_id", "left").fillna(0)
    )


def _build_pairs(specs: DataFrame, accounts: Accounts) -> DataFrame:
    resolved_specs = complete_specs(specs, accounts)
    return resolved_specs.select(
        "pair_id", "accepted", "source_root", "destination_root"
    )


def _find_interrupted_run(pairs: DataFrame, state_dir: str) -> _Run | None:
    """Return the latest run in ``state_dir`` if it was planned but did not finish, else None."""
    state_folder = Folder(pairs.sparkSession, state_dir)
    run_names = [name for name in state_folder.names() if name.startswith(f"{_JOB}-")]
    if not run_names:
        return None
    latest = state_folder.child(run_names[-1])
    if not latest.holds(_PLANNED) or latest.holds(_FINISHED):
        return None
    run = _Run(
        latest, latest.read_table("plan", PLAN_SCHEMA), latest.read_table("pairs")
    )
    if not diff_rows(pairs, run.pairs).isEmpty():
        raise ValueError(
            f"{latest.path} stopped with other specs; finish it with those first"
        )
    logger.warning("resuming %s", latest.path)
    return run


def _plan_run(
    pairs: DataFrame, store: FileStore, options: CopyOptions, folder: Folder
) -> _Run:
    with temporary_intermediates(folder.spark):
        listing = list_files(store, unpivot_roots(pairs.filter("accepted")))
        pairs = _with_listing_errors(pairs, listing)
        routes = pairs.filter("accepted AND error IS NULL").drop("accepted", "error")
        plan = plan_copies(routes, listing.finished_files(), options.compare_lengths)
        ignored = (
            listing.drafts()
            .groupBy("root")
            .count()
            .toDF("source_root", "drafts_ignored")
        )
        pairs = pairs.join(plan.present, "pair_id", "left").join(
            ignored, "source_root", "left"
        )
        tables = ("plan", plan.files, "phase", "stage"), ("pairs", pairs)
        written = run_concurrently(
            folder.spark, lambda table: folder.write_table(*table), tables
        )
    return _Run(folder, *written)


def _copy_and_report(run: _Run, staging: Staging, options: CopyOptions) -> None:
    copier = FileCopier(
        staging, options.concurrency, options.max_tries, options.buffer_mb << 20
    )
    folder = run.folder.fresh("report")
    with temporary_intermediates(folder.spark):
        results = with_outcomes(run.plan, copier.run(run.plan))
        files = folder.write_table("files", _build_file_report(results))
    folder.write_table("summary", _summarize(run.pairs, files))
    run.folder.write_text(_REPORTED, folder.path.rpartition("/")[2])


def _with_listing_errors(pairs: DataFrame, listing: Listing) -> DataFrame:
    """Add an ``error`` column, set where a folder listing failed. Those pairs are not copied."""
    if not listing.n_errors:
        return pairs.withColumn("error", lit(None).cast("string"))
    logger.error("%d folders could not be listed", listing.n_errors)
    any_error = F.min("error").alias("error")
    failed_roots = unpivot_roots(pairs).join(
        listing.errors.groupBy("root").agg(any_error), "root"
    )
    return pairs.join(failed_roots.groupBy("pair_id").agg(any_error), "pair_id", "left")


def _build_file_report(results: DataFrame) -> DataFrame:
    """Build the per-file report.

    ``superseded`` marks a copy that a later pair overwrites; only the last copy is executed.
    """
    outcome = when(col("due"), "copied").otherwise("skipped")
    return results.select(
        "pair_id",
        relative_to(col("destination"), col("destination_root")).alias("rel_path"),
        "length",
        when(isnull("error"), outcome).otherwise("failed").alias("status"),
        expr("written_before OR destination_mtime IS NOT NULL").alias("was_present"),
        expr("due AND pair_id != last_writer").alias("superseded"),
        "origin",
        "resumed",
        "tries",
        "error",
        "started_at",
        "finished_at",
    )


def _summarize(pairs: DataFrame, files: DataFrame) -> DataFrame:
    is_copied = col("status") == "copied"
    is_skipped = col("status") == "skipped"
    started_at, finished_at = (
        when(~is_skipped, col(c)) for c in ("started_at", "finished_at")
    )
    totals = files.groupBy("pair_id").agg(
        count_if(is_copied).alias("files_copied"),
        sum_if(is_copied, "length").alias("bytes_copied"),
        count_if(is_skipped).alias("files_skipped"),
        count("error").alias("files_failed"),
        count_if("was_present").alias("n_matched"),
        seconds_between(F.min(started_at), F.max(finished_at)).alias("elapsed_seconds"),
        F.min("error").alias("file_error"),
    )
    error = coalesce("error", "file_error")
    status = (
        when(~col("accepted"), "refused")
        .when(error.isNull(), "completed")
        .otherwise("failed")
    )
    return (
        pairs.join(totals, "pair_id", "left")
        .fillna(0)
        .select(
            "pair_id",
            status.alias("status"),
            "files_copied",
            "bytes_copied",
            "files_skipped",
            (col("n_present") - col("n_matched")).alias("files_extra"),
            "elapsed_seconds",
            "files_failed",
            "drafts_ignored",
            error.alias("error"),
        )
    )
