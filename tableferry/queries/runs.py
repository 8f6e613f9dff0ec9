"""Queries on the per-file attempt records and console logs of previous copy runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tableferry.operators import attempts, forecast, manifests, models, run_logs
from tableferry.plans.transfer import CopyOptions
from tableferry.sources.inventory import Inventory
from tableferry.sources.workspace import run_folder

# Models are trained on attempts before this date and evaluated on the rest.
HOLDOUT_START = "2024-12-18"


def sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the files, bytes, retries, elapsed time and final status of each copy run."""
    return attempts.summarize_runs(_load_attempts(spark, data_dir))


def copy_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that still need a retry after failed or interrupted runs."""
    read_table = Inventory(spark, data_dir).table
    return attempts.build_retry_queue(
        read_table("copy_attempts"), read_table("source_manifest")
    )


def copy_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total throughput of all transfers per minute."""
    return attempts.throughput_by_minute(_load_attempts(spark, data_dir))


def copy_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent transfers per hour, for tuning concurrency."""
    return attempts.peak_concurrency(_load_attempts(spark, data_dir))


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each console log's pair, start time, elapsed time, final status and error count."""
    read_table = Inventory(spark, data_dir).table
    return run_logs.summarize_run_logs(
        read_table("run_logs"), read_table("transfer_specs")
    )


def log_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring error templates in the logs and count the runs affected by each."""
    return run_logs.error_templates(Inventory(spark, data_dir).table("run_logs"))


def copy_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a copy duration model and return its predictions on the holdout set."""
    train_df, holdout_df = _split(
        models.get_timed_copies(_load_attempts(spark, data_dir))
    )
    model = models.fit_durations(train_df)
    model.save(run_folder(spark, "duration-model"))
    predictions = models.predict_durations(model, holdout_df)
    return predictions.select("attempt_id", "actual_seconds", "predicted_seconds")


def copy_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a copy failure model and return failure probabilities on the holdout set."""
    train_df, holdout_df = _split(
        models.get_copied_or_failed_attempts(_load_attempts(spark, data_dir))
    )
    model = models.fit_failures(train_df)
    model.save(run_folder(spark, "failure-model"))
    return models.predict_failures(model, holdout_df).select(
        "attempt_id", "failed", "failure_chance"
    )


def transfer_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each wave's remaining copy time, starting from the latest attempt's start time."""
    inventory = Inventory(spark, data_dir)
    past_attempts = _load_attempts(spark, data_dir)
    (last_start,) = past_attempts.agg(F.max("started_at").cast("string")).first()
    files = manifests.match_source_files(*inventory.sides("manifest"))
    start = last_start or HOLDOUT_START
    transfers = forecast.plan_transfers(
        files, past_attempts, start, CopyOptions.concurrency
    )
    model = models.fit_durations(models.get_timed_copies(past_attempts))
    return forecast.forecast_waves(inventory.table("transfer_specs"), transfers, model)


def _load_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inventory(spark, data_dir).table("copy_attempts")


def _split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_train = col("started_at") < lit(HOLDOUT_START).cast("timestamp_ntz")
    return examples.filter(is_train), examples.filter(~is_train)
