"""Reports on copy attempt records, with one record per attempt to copy a file.

Records may be delivered twice. Rows with the same ``attempt_id`` are identical and counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tableferry.functions.aggregates import max_if, sum_if
from tableferry.functions.times import floor_to_minutes, minutes, seconds_between
from tableferry.operators.lookup import Lookup
from tableferry.operators.manifests import FILE_KEY
from tableferry.operators.running import with_running_aggregates

_SUCCESS_STATUSES = ("copied", "skipped")
_MAX_PLAUSIBLE_DURATION_MINUTES = 24 * 60


def deduplicate_attempts(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate attempts, shuffling only ``attempt_id`` and the given columns."""
    return attempts.select("attempt_id", *columns).distinct()


def summarize_runs(attempts: DataFrame) -> DataFrame:
    """Summarize each run's files, bytes, retries, elapsed time and status.

    A file's outcome is determined by its latest attempt in the run.
    """
    outcome = when(_is_successful(), col("status")).otherwise("failed").alias("outcome")
    ended_at = greatest("started_at", "finished_at").alias("ended_at")
    files = (
        deduplicate_attempts(
            attempts, *FILE_KEY, "run_id", "started_at", "length", ended_at, outcome
        )
        .groupBy(*FILE_KEY, "run_id")
        .agg(
            F.max(_attempt_sort_key("outcome", "length")).alias("last"),
            (count("*") - 1).alias("retries"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
    )
    has_outcome = {
        name: col("last.outcome") == name for name in (*_SUCCESS_STATUSES, "failed")
    }
    final_status = (
        when(~bool_or(has_outcome["failed"]), "Completed")
        .when(bool_and(has_outcome["failed"]), "Failed")
        .otherwise("CompletedWithErrors")
    )
    return files.groupBy("pair_id", "run_id").agg(
        *[count_if(cond).alias(f"files_{name}") for name, cond in has_outcome.items()],
        *[
            sum_if(cond, "last.length").alias(f"bytes_{name}")
            for name, cond in has_outcome.items()
        ],
        F.sum("retries").alias("retries"),
        (seconds_between(F.min("started_at"), F.max("ended_at")) / 60).alias(
            "elapsed_minutes"
        ),
        final_status.alias("final_status"),
    )


def build_retry_queue(attempts: DataFrame, source_manifest: DataFrame) -> DataFrame:
    """Return files whose latest attempt failed, with the failure count since their last success."""
    failing_files = (
        attempts.groupBy(*FILE_KEY)
        .agg(
            max_if(_is_successful(), _attempt_sort_key()).alias("last_good"),
            F.max(_attempt_sort_key()).alias("last"),
        )
        .filter(~col("last").eqNullSafe(col("last_good")))
        .drop("last")
    )
    failed_attempts = deduplicate_attempts(
        attempts.filter(~_is_successful()),
        *FILE_KEY,
        "started_at",
        "run_id",
        "error_code",
    )
    latest_attempt = F.max(_attempt_sort_key("run_id", "error_code"))
    source_lengths = source_manifest.select(
        *FILE_KEY, col("length").alias("source_length")
    )
    return (
        Lookup(failing_files, *FILE_KEY)
        .join(failed_attempts)
        .filter(isnull("last_good") | (_attempt_sort_key() > col("last_good")))
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("bad_attempts"),
            F.min("started_at").alias("failing_since"),
            latest_attempt["run_id"].alias("last_run_id"),
            latest_attempt["error_code"].alias("last_error_code"),
        )
        .join(source_lengths, list(FILE_KEY), "left")
    )


def throughput_by_minute(attempts: DataFrame) -> DataFrame:
    """Compute bytes transferred per clock minute, prorating each copied file over its duration.

    An attempt without a plausible duration is attributed entirely to its start minute.
    """
    start = col("started_at")
    end = col("finished_at")
    minute = col("minute_start")
    is_plausible = (end > start) & (
        end <= start + minutes(_MAX_PLAUSIBLE_DURATION_MINUTES)
    )
    copied = deduplicate_attempts(
        attempts.filter(col("status") == "copied"),
        "length",
        "started_at",
        when(is_plausible, end).alias("finished_at"),
    )
    minute_buckets = sequence(
        floor_to_minutes(start, 1), coalesce(end, start), minutes(1)
    )
    overlap_seconds = seconds_between(
        greatest(start, minute), least(end, minute + minutes(1))
    )
    share = when(end.isNull(), 1.0).otherwise(
        overlap_seconds / seconds_between(start, end)
    )
    return (
        copied.withColumn("minute_start", explode(minute_buckets))
        .filter(~minute.eqNullSafe(end))
        .groupBy("minute_start")
        .agg(
            count("*").alias("n_attempts"),
            F.sum(col("length") * share).alias("bytes_moved"),
        )
        .withColumn("gbit_per_second", col("bytes_moved") * 8 / 60 / 1e9)
    )


def peak_concurrency(attempts: DataFrame) -> DataFrame:
    """Return peak concurrency and when it occurred, for each hour in which a transfer started."""
    timed_attempts = attempts.filter(col("finished_at") > col("started_at"))

    def build_event(time_column: str, delta: int) -> Column:
        return struct(col(time_column).alias("instant"), lit(delta).alias("change"))

    events = (
        deduplicate_attempts(timed_attempts, "started_at", "finished_at")
        .select(
            inline(array(build_event("started_at", 1), build_event("finished_at", -1)))
        )
        .groupBy("instant")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("n_started"),
        )
    )
    earliest_peak = F.min(struct((-col("in_flight")).alias("rank"), "instant"))
    return (
        with_running_aggregates(
            events, [], ["instant"], sums={"in_flight": col("change")}
        )
        .filter(col("n_started") > 0)
        .groupBy(floor_to_minutes(col("instant"), 60).alias("hour_start"))
        .agg(
            F.sum("n_started").alias("n_started"),
            F.max("in_flight").alias("peak"),
            earliest_peak["instant"].alias("peak_at"),
        )
    )


def _is_successful() -> Column:
    return coalesce(col("status").isin(*_SUCCESS_STATUSES), lit(False))


def _attempt_sort_key(*extra_columns: str) -> Column:
    """Build a struct that sorts attempts chronologically."""
    return struct("started_at", "attempt_id", *extra_columns)
