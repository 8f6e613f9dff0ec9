"""Forecasts pending file transfers using models fitted on earlier copy runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct

from tableferry.operators import models
from tableferry.operators.lookup import Lookup
from tableferry.operators.manifests import needs_copy


def plan_transfers(
    files: DataFrame, attempts: DataFrame, start_time: str, concurrency: int
) -> DataFrame:
    """Return the files that need copying, with the ``models.FEATURE_COLUMNS`` for their next run.

    ``files`` is the output of ``manifests.match_source_files``. Listings do not include a storage
    tier, so each file uses the tier of its pair's latest attempt.
    """
    latest = F.max(struct("started_at", "attempt_id", "tier"))
    tiers = Lookup(
        attempts.groupBy("pair_id").agg(latest["tier"].alias("tier")), "pair_id"
    )
    return tiers.join(files.filter(needs_copy()), "left").select(
        "pair_id",
        col("source_length").alias("length"),
        "tier",
        lit(concurrency).alias("concurrency"),
        lit(start_time).cast("timestamp_ntz").alias("started_at"),
    )


def forecast_waves(
    specs: DataFrame, transfers: DataFrame, model: models.CopyModel
) -> DataFrame:
    """Estimate the remaining work for each wave with pending files, using a duration model.

    ``transfer_seconds`` sums the predicted typical durations. ``window_seconds`` is the minimum
    wall-clock time for them: the total divided by the concurrency, or the duration of the slowest
    file if that is longer.
    """
    seconds = col("predicted_seconds")
    per_pair = (
        models.predict_durations(model, transfers)
        .groupBy("pair_id")
        .agg(
            count("*").alias("due_files"),
            F.sum("length").alias("due_bytes"),
            F.sum(seconds).alias("transfer_seconds"),
            F.sum(seconds / col("concurrency")).alias("shared_seconds"),
            F.max(seconds).alias("slowest_seconds"),
        )
    )
    return (
        specs.join(per_pair, "pair_id")
        .groupBy("wave_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("due_files", "due_bytes", "transfer_seconds")
            ],
            greatest(F.sum("shared_seconds"), F.max("slowest_seconds")).alias(
                "window_seconds"
            ),
        )
    )
