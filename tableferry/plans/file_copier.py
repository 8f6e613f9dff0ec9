"""Runs a frozen copy plan on the executors."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from tableferry.functions.aggregates import sum_if
from tableferry.functions.paths import log_sort_key, table_root_from_log_path
from tableferry.operators.lookup import Lookup
from tableferry.plans.outcome import logger
from tableferry.sources import file_copy
from tableferry.sources.file_copy import OUTCOME_SCHEMA
from tableferry.sources.file_store import Staging
from tableferry.sources.file_tasks import (
    MemoryLimit,
    for_each_row,
    repartition_across_cores,
    run_for_each_row,
    compute_task_count,
    threads_per_task,
)
from tableferry.sources.workspace import checkpoint_and_measure, empty_table

LARGE_FILE_BYTES = 256 << 20

# A single-threaded store may be a fast disk or a slow mount. Timing the first copies shows which.
_SLOW_CALL_THRESHOLD_SECONDS = 0.1


@dataclass(frozen=True)
class FileCopier:
    """Executes a copy plan with ``concurrency`` transfers in flight across all tasks.

    A task runs fewer transfers only while large files exhaust its ``buffer_bytes``, or while a
    local store is fast enough that sequential small copies saturate its core.

    Every step is idempotent across task retries and job restarts: files that have already been
    copied are detected and skipped.
    """

    staging: Staging
    concurrency: int
    max_tries: int
    buffer_bytes: int

    def run(self, plan: DataFrame) -> DataFrame:
        """Write each destination once and return its outcome, as rows of ``OUTCOME_SCHEMA``.

        All data files are copied first. Log files are then staged in parallel and renamed into
        place in version order, stopping at each log's first failure. A pair's log is not published
        if any of its data files failed. Readers therefore never see a commit whose data files or
        earlier commits are missing.
        """
        copies = plan.filter("phase IS NOT NULL").withColumn("held_back", lit(False))
        steps = _collect_step_sizes(copies)
        self._save_origins(copies, sum(step.n_to_save for step in steps))

        data_outcomes, n_failed = self._take_steps(
            copies, steps, "data", file_copy.land_copy
        )
        if n_failed:
            copies = _mark_blocked_copies(copies, with_outcomes(plan, data_outcomes))
        staged_logs, _ = self._take_steps(copies, steps, "log", file_copy.stage_copy)
        n_staged = sum(step.n_files for step in steps if step.phase == "log")
        return (
            data_outcomes.union(self._publish(staged_logs, n_staged))
            if n_staged
            else data_outcomes
        )

    def _take_steps(
        self,
        copies: DataFrame,
        steps: list[Row],
        phase: str,
        action: file_copy.CopyStep,
    ) -> tuple[DataFrame, int]:
        outcomes = empty_table(copies.sparkSession, OUTCOME_SCHEMA)
        n_failed = 0
        for step in (step for step in steps if step.phase == phase):
            logger.info(
                "stage %d: copying %d %s files", step.stage, step.n_files, phase
            )
            files = copies.filter(f"phase = '{phase}' AND stage = {step.stage}")
            step_outcomes, n_errors = self._on_executors(
                *self._spread(files, step), action
            )
            outcomes = outcomes.union(step_outcomes)
            n_failed = n_failed + n_errors
        return outcomes, n_failed

    def _publish(self, staged_logs: DataFrame, n_files: int) -> DataFrame:
        tasks = min(
            compute_task_count(staged_logs.sparkSession, n_files), self.concurrency
        )
        sorted_logs = (
            staged_logs.withColumn(
                "table", table_root_from_log_path(col("destination"))
            )
            .repartition(tasks, "table")
            .sortWithinPartitions("table", log_sort_key(col("destination")))
        )
        publisher = file_copy.LogPublisher(self.staging, self.max_tries)
        return _materialize_outcomes(
            for_each_row(sorted_logs, publisher, OUTCOME_SCHEMA)
        )[0]

    def _save_origins(self, copies: DataFrame, n_files: int) -> None:
        if n_files:
            tasks = min(
                compute_task_count(copies.sparkSession, n_files), self.concurrency
            )
            files = copies.filter("origin_replaced").repartition(tasks, "destination")
            self._on_executors(files, tasks, file_copy.save_origin)

    def _spread(self, files: DataFrame, step: Row) -> tuple[DataFrame, int]:
        """Repartition a step's files and return them with the task count.

        One task is allocated per large file. These tasks start first to avoid stragglers.
        """
        spark = files.sparkSession
        small_tasks = compute_task_count(
            spark, step.n_files - step.n_large, step.small_bytes
        )
        tasks = small_tasks + step.n_large
        if self.concurrency < min(tasks, spark.sparkContext.defaultParallelism):
            return files.repartition(self.concurrency, "destination"), self.concurrency
        partitioned = files.filter(~_is_large()).repartition(small_tasks, "destination")
        if step.n_large:
            partitioned = (
                files.filter(_is_large()).repartition(step.n_large).union(partitioned)
            )
        return partitioned, tasks

    def _on_executors(
        self, files: DataFrame, tasks: int, step: file_copy.CopyStep
    ) -> tuple[DataFrame, int]:
        """Run ``step`` on every file and return the materialized outcomes and error count."""
        store = self.staging.store
        outcomes = for_each_row(
            files.select(*[field.name for field in fields(file_copy.CopyTask)]),
            partial(file_copy.attempt, step, self.staging, self.max_tries),
            OUTCOME_SCHEMA,
            threads_per_task(files.sparkSession, tasks, self.concurrency),
            MemoryLimit(
                self.buffer_bytes, lambda row: store.buffer_bytes(row["length"])
            ),
            patience=_SLOW_CALL_THRESHOLD_SECONDS if store.threads == 1 else 0,
        )
        return _materialize_outcomes(outcomes)


def clear_staging(staging: Staging, copies: DataFrame) -> None:
    """Remove the staging folders that the run created under each ``destination_root``."""
    roots = copies.select(col("destination_root").alias("root")).distinct()
    run_for_each_row(
        repartition_across_cores(roots), staging.clear, staging.store.threads
    )


def with_outcomes(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each plan row to the outcome of the write that it requests or depends on, if any."""
    depends_on_write = col("due") | col("written_before")
    write_outcomes = outcomes.drop("destination_root").withColumnRenamed(
        "destination", "written"
    )
    return plan.join(
        write_outcomes,
        depends_on_write & (col("destination") == col("written")),
        "left",
    )


def _materialize_outcomes(outcomes: DataFrame) -> tuple[DataFrame, int]:
    outcomes, metrics = checkpoint_and_measure(
        outcomes, n=count("error"), one=F.min("error")
    )
    if metrics["n"]:
        logger.error("%d files failed, as in: %s", metrics["n"], metrics["one"])
    return outcomes, metrics["n"]


def _is_large() -> Column:
    return col("length") >= LARGE_FILE_BYTES


def _collect_step_sizes(copies: DataFrame) -> list[Row]:
    """Collect step sizes in execution order: at most two rows per stage, data before logs."""
    sizes = copies.groupBy("phase", "stage").agg(
        count("*").alias("n_files"),
        count_if(_is_large()).alias("n_large"),
        sum_if(~_is_large(), "length").alias("small_bytes"),
        count_if("origin_replaced").alias("n_to_save"),
    )
    return sorted(sizes.collect())


def _mark_blocked_copies(copies: DataFrame, results: DataFrame) -> DataFrame:
    """Set ``held_back`` on the files of every pair that has an error in ``results``."""
    failed_pairs = results.filter(isnotnull("error")).select(
        "pair_id", lit(True).alias("held_back")
    )
    return Lookup(failed_pairs.distinct(), "pair_id").join(
        copies.drop("held_back"), "left"
    )
