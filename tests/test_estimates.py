"""Approximate and implementation-dependent results stay within their documented bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, expr, when

from tableferry.operators import forecast, manifests, models, sketches
from tableferry.queries import duckdb_statement, files, rows, runs
from tableferry.sources.inventory import Inventory
from tableferry.sources.workspace import Folder
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    run_duckdb,
    to_sorted_tuples,
)

HOLDOUT_START = datetime.fromisoformat(runs.HOLDOUT_START)


def values_by_pair(data_dir: str, column: str) -> dict[int, tuple[list, list]]:
    values = defaultdict(lambda: ([], []))
    for index, side in enumerate(("source", "destination")):
        for row in read_rows(data_dir, f"{side}_rows"):
            values[row["pair_id"]][index].extend(
                [] if row[column] is None else [row[column]]
            )
    return values


def test_distinct_key_estimates(spark, data_dir):
    ids = values_by_pair(data_dir, "record_id")
    result = to_sorted_tuples(rows.approx_distinct_keys(spark, data_dir))
    within_tolerance = []
    assert sorted(row[0] for row in result) == sorted(ids)
    for pair, n_source, n_destination, *estimates in result:
        source, destination = ids[pair]
        assert (n_source, n_destination) == (len(source), len(destination))
        for estimate, keys in zip(
            estimates, (source, destination, source + destination)
        ):
            exact = len(set(keys))
            assert abs(estimate - exact) <= (max(3, 0.2 * exact) if exact else 0)
            within_tolerance.append(abs(estimate - exact) <= max(2, 0.05 * exact))
    assert mean(within_tolerance) >= 0.95


def test_quantiles_are_input_values_within_rank_error(spark, data_dir):
    amounts = {
        pair: sides
        for pair, sides in values_by_pair(data_dir, "amount").items()
        if any(sides)
    }
    result = to_sorted_tuples(rows.approx_amount_quantiles(spark, data_dir))
    assert Counter(row[0] for row in result) == dict.fromkeys(amounts, 5)
    for pair, percent, *stats in result:
        for values, n, quantile in zip(
            map(sorted, amounts[pair]), stats[:2], stats[2:]
        ):
            assert n == len(values)
            assert quantile in values if values else quantile is None
            assert not n or bisect_left(values, quantile) <= (percent + 1) / 100 * n
            assert not n or bisect_right(values, quantile) >= (percent - 1) / 100 * n


def test_sketches_stay_within_error_bounds_on_large_pair(spark):
    n = 400_000
    df = spark.range(n).selectExpr(
        "1 pair_id", "id record_id", "CAST(id AS DEC(18,2)) amount"
    )
    for _, percent, _, _, quantile, _ in to_sorted_tuples(
        sketches.estimate_quantiles(df, df)
    ):
        assert abs(quantile - percent * n // 100) <= 0.01 * n

    even_keys_df = df.filter("record_id % 2 = 0")
    estimates = sketches.estimate_distinct_keys(df, even_keys_df).first()[3:]
    assert estimates == pytest.approx((n, n / 2, n), rel=0.05)

    bloom_filter = sketches.build_key_bloom_filter(even_keys_df)
    missing_df = sketches.find_keys_not_in_bloom_filter(bloom_filter, df)
    assert bloom_filter.count() * 64 <= 2.5 * n / 2
    assert missing_df.filter("record_id % 2 = 0").isEmpty()
    assert missing_df.count() >= 0.995 * n / 2


def test_bloom_filter_reports_only_missing_keys_with_high_recall(spark, data_dir):
    missing = {
        (pair, record_id, n)
        for pair, (source, destination) in values_by_pair(data_dir, "record_id").items()
        for record_id, n in Counter(source).items()
        if record_id not in destination
    }
    reported = to_sorted_tuples(rows.approx_missing_keys(spark, data_dir))
    assert set(reported) <= missing
    assert 0 <= len(missing) - len(reported) <= max(5, 0.02 * len(missing))


def assert_efficient_bin_packing(
    packed: list[tuple], max_files: int, max_bytes: int
) -> None:
    batches = defaultdict(list)
    for _, path, length, phase, batch in packed:
        assert phase == (2 if path.startswith("_delta_log/") else 1)
        batches[batch].append((phase, length))
    phases = [{phase for phase, _ in batches[batch]} for batch in sorted(batches)]
    assert phases == [{1}] * phases.count({1}) + [{2}] * phases.count({2})
    for batch_files in batches.values():
        assert len(batch_files) <= max_files
        assert sum(sorted(length for _, length in batch_files)[:-1]) <= max_bytes
    for phase in (1, 2):
        lengths = [row[2] for row in packed if row[3] == phase]
        full_batches = len(lengths) / max_files + sum(lengths) / max_bytes
        assert phases.count({phase}) <= 4 + 2 * full_batches


def test_batches_contain_exactly_the_files_to_copy(spark, data_dir):
    packed = to_sorted_tuples(files.copy_batches(spark, data_dir))
    plan = to_sorted_tuples(run_duckdb(data_dir, duckdb_statement("sync_plan")))
    to_copy = [
        (pair, path, n)
        for pair, path, action, n, *_ in plan
        if action.startswith("copy")
    ]
    assert_same_rows([row[:3] for row in packed], to_copy)
    assert_efficient_bin_packing(packed, 4000, 2**30)


def test_batches_of_small_files_do_not_depend_on_partitioning(spark, request):
    files_df = spark.range(900).selectExpr(
        "id % 3 pair_id",
        "CAST(id AS STRING) rel_path",
        "IF(id % 50 = 0, id, 0) length",
        "0 mtime",
    )

    def pack() -> list[tuple]:
        return to_sorted_tuples(
            manifests.pack_batches(
                files_df, files_df.limit(0), max_files=7, max_bytes=500
            )
        )

    packed = pack()
    assert_efficient_bin_packing(packed, 7, 500)
    request.getfixturevalue("many_partitions")
    assert pack() == packed


def read_deduplicated_attempts(data_dir: str) -> list[dict]:
    return list(
        {
            row["attempt_id"]: row for row in read_rows(data_dir, "copy_attempts")
        }.values()
    )


def test_duration_model_beats_median_baseline_on_holdout(spark, sample_dir):
    training, holdout = [], []
    for row in read_deduplicated_attempts(sample_dir):
        start, end = row["started_at"], row["finished_at"]
        if row["status"] == "copied" and end and end > start:
            split = training if start < HOLDOUT_START else holdout
            split.append((row["attempt_id"], (end - start).total_seconds()))
    result = to_sorted_tuples(runs.copy_duration_model(spark, sample_dir))
    assert_same_rows([row[:2] for row in result], holdout)

    median_seconds = median(seconds for _, seconds in training)
    baseline_error = median(
        abs(math.log(median_seconds / actual)) for _, actual in holdout
    )
    assert (
        median(abs(math.log(predicted / actual)) for _, actual, predicted in result)
        <= 0.4 * baseline_error
    )


def test_failure_model_ranks_holdout_failures_above_successes(spark, sample_dir):
    holdout = [
        (row["attempt_id"], row["status"] == "failed")
        for row in read_deduplicated_attempts(sample_dir)
        if row["status"] in ("copied", "failed") and row["started_at"] >= HOLDOUT_START
    ]
    result = to_sorted_tuples(runs.copy_failure_model(spark, sample_dir))
    assert_same_rows([row[:2] for row in result], holdout)

    failed_scores, copied_scores = (
        [row[2] for row in result if row[1] == label] for label in (True, False)
    )
    assert (
        mean(
            (pos > neg) + (pos == neg) / 2
            for pos in failed_scores
            for neg in copied_scores
        )
        >= 0.65
    )
    assert mean(failed_scores + copied_scores) == pytest.approx(
        len(failed_scores) / len(result), abs=0.05
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    attempts = Inventory(spark, awkward_dir).table("copy_attempts")
    is_holdout_failure = expr(
        f"status = 'failed' AND started_at >= TIMESTAMP_NTZ '{HOLDOUT_START}'"
    )
    relabelled = when(is_holdout_failure, "copied").otherwise(col("status"))
    attempts.withColumn("status", relabelled).write.parquet(
        f"{tmp_path}/copy_attempts.parquet"
    )
    original, changed = (
        to_sorted_tuples(runs.copy_failure_model(spark, folder).drop("failed"))
        for folder in (awkward_dir, str(tmp_path))
    )
    assert original
    assert original == changed


@pytest.mark.parametrize("training", ["false", "tier = 'cold'", "attempt_id = 0"])
def test_saved_models_predict_in_valid_range_with_little_training_data(
    spark, tmp_path, training
):
    examples = spark.range(40).selectExpr(
        "id attempt_id",
        "IF(id = 39, 9223372036854775807, id * id) length",
        "array('cold', NULL, 'unseen')[id % 3] tier",
        "CAST(id - 1 AS INT) concurrency",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' started_at",
        "id + 0.5D actual_seconds",
        "id > 20 failed",
    )
    for name, fit, predict, upper_bound in (
        ("durations", models.fit_durations, models.predict_durations, math.inf),
        ("failures", models.fit_failures, models.predict_failures, 1),
    ):
        model, folder = fit(examples.filter(training)), Folder(
            spark, str(tmp_path / name)
        )
        model.save(folder)
        assert_same_rows(
            predict(models.CopyModel.load(folder), examples), predict(model, examples)
        )
        assert all(
            0 < row[-1] < upper_bound
            for row in to_sorted_tuples(predict(model, examples))
        )


def test_models_fit_separate_effects_for_many_tiers_and_rare_null_tier(spark):
    examples = spark.range(8020).selectExpr(
        "IF(id < 8000, string(id % 40), NULL) tier",
        "IF(id < 8000, id % 40 + 1, 100D) actual_seconds",
        "id >= 8000 OR id DIV 40 < 2 * (id % 40) failed",
        *(
            "1000 length",
            "8 concurrency",
            "TIMESTAMP_NTZ '2024-01-01 00:00:00' started_at",
        ),
    )
    tiers = examples.drop("failed").distinct()
    durations = models.predict_durations(models.fit_durations(examples), tiers)
    for actual, predicted in to_sorted_tuples(
        durations["actual_seconds", "predicted_seconds"]
    ):
        assert predicted == pytest.approx(actual, rel=0.1)
    failures = models.predict_failures(models.fit_failures(examples), tiers)
    probabilities = [
        prob
        for _, prob in sorted(
            to_sorted_tuples(failures["actual_seconds", "failure_chance"])
        )
    ]
    assert len(probabilities) == 41
    assert probabilities == sorted(set(probabilities))


def test_forecast_covers_exactly_the_files_to_copy_per_wave(spark, data_dir):
    expected_sql = f"""
        SELECT wave_id, count(*), sum(bytes_to_copy)::BIGINT
        FROM ({duckdb_statement("sync_plan")}) JOIN transfer_specs USING (pair_id)
        WHERE action LIKE 'copy%' GROUP BY wave_id
    """
    result = to_sorted_tuples(runs.transfer_time_forecast(spark, data_dir))
    assert_same_rows([row[:3] for row in result], run_duckdb(data_dir, expected_sql))
    assert all(0 < window <= total for *_, total, window in result)


def test_forecast_window_divides_by_concurrency_but_covers_slowest_transfer(spark):
    tier_effects = spark.createDataFrame(
        [("cold", math.log(50), 0.0)], "tier string, effect double, large_effect double"
    )
    model = models.CopyModel(math.log(2), {}, tier_effects)
    transfers = spark.range(200).selectExpr(
        "id % 2 pair_id",
        "1L length",
        "IF(id = 1, 'cold', NULL) tier",
        "10 concurrency",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' started_at",
    )
    specs = spark.range(2).selectExpr("id pair_id", "id wave_id")
    expected = [(0, 100, 100, 200.0, 20.0), (1, 100, 100, 298.0, 100.0)]
    assert_same_rows(forecast.forecast_waves(specs, transfers, model), expected)
