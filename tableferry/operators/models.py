"""Models of file copy duration and failure probability, trained on earlier runs.

Both models use only features known before a transfer starts: file length, tier, run concurrency
and start time. Attempts are first aggregated into a bounded set of feature bins, so the cost of the
fit itself is independent of the number of attempts. The residuals are then used to build a table
of smoothed per-tier effects, which supports any number of tiers, including null.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    zeroifnull,
)

from tableferry.functions.times import seconds_between
from tableferry.operators.attempts import deduplicate_attempts
from tableferry.operators.lookup import Lookup
from tableferry.sources.workspace import Folder, checkpoint, checkpoint_and_measure

FEATURE_COLUMNS = ("length", "tier", "concurrency", "started_at")

# Knots of the piecewise linear size effect, in log2 bytes: small files are dominated by fixed
# latency, large files by bandwidth.
_SIZE_KNOTS = (17, 20, 22, 24, 27)
_HOURS_PER_SHIFT = 3
_MAX_SCORE = 30.0

# All features except the tier, binned to bound their cardinality.
_FEATURE_BIN_EXPRS = (
    "rint(log2(greatest(length, 1)) * 2) / 2 AS size_class",
    "rint(log2(greatest(concurrency, 1))) AS load_class",
    f"hour(started_at) DIV {_HOURS_PER_SHIFT} AS shift",
    "weekday(started_at) >= 5 AS is_weekend",
)
_FEATURE_BIN_COLUMNS = ("size_class", "load_class", "shift", "is_weekend")
# Ramps from 0 at 1 MB to 1 at 256 MB, so each tier can have a separate effect for large files.
_SIZE_FACTOR_EXPR = "least(greatest(size_class - 20, 0) / 8, 1)"
_EFFECT_SCHEMA = "tier string, effect double, large_effect double"


@dataclass(frozen=True)
class CopyModel:
    """A linear model whose score is log seconds for durations or log odds for failures.

    ``tier_effects`` has the columns ``tier, effect, large_effect``. Unseen tiers have no effect.
    """

    intercept: float
    weights: dict[str, float]
    tier_effects: DataFrame

    def score(self, transfers: DataFrame) -> DataFrame:
        """Add a finite ``score`` column. The input must contain ``FEATURE_COLUMNS``."""
        tier_effect = expr(f"coalesce(effect + large_effect * {_SIZE_FACTOR_EXPR}, 0)")
        raw_score = _shared_score(self.intercept, self.weights) + tier_effect
        clamped_score = least(greatest(raw_score, lit(-_MAX_SCORE)), lit(_MAX_SCORE))
        effects = Lookup(self.tier_effects, "tier", match_nulls=True)
        with_effects = effects.join(
            transfers.selectExpr("*", *_FEATURE_BIN_EXPRS), "left"
        )
        return with_effects.select(*transfers.columns, clamped_score.alias("score"))

    def save(self, folder: Folder) -> None:
        """Save the model to a folder that does not already contain one."""
        folder.write_table("tier_effects", self.tier_effects)
        params = {"intercept": self.intercept, "weights": self.weights}
        folder.write_text("model.json", json.dumps(params, indent=2))

    @classmethod
    def load(cls, folder: Folder) -> CopyModel:
        """Load a saved model from the folder."""
        params = json.loads(folder.read_text("model.json"))
        return cls(
            **params, tier_effects=folder.read_table("tier_effects", _EFFECT_SCHEMA)
        )


def get_timed_copies(attempts: DataFrame) -> DataFrame:
    """Return successful attempts with a positive duration, given as ``actual_seconds``."""
    start = col("started_at")
    end = col("finished_at")
    copied = attempts.filter((col("status") == "copied") & (end > start))
    duration = seconds_between(start, end).alias("actual_seconds")
    return deduplicate_attempts(copied, *FEATURE_COLUMNS, duration)


def get_copied_or_failed_attempts(attempts: DataFrame) -> DataFrame:
    """Return attempts with status copied or failed, with a boolean ``failed`` label."""
    status = col("status")
    copied_or_failed = attempts.filter(status.isin("copied", "failed"))
    return deduplicate_attempts(
        copied_or_failed, *FEATURE_COLUMNS, (status == "failed").alias("failed")
    )


def fit_durations(timed: DataFrame) -> CopyModel:
    """Fit a ridge regression of log duration to the output of ``get_timed_copies``."""
    return _fit_copy_model(timed, log("actual_seconds"), "gaussian")


def fit_failures(decided: DataFrame) -> CopyModel:
    """Fit a logistic regression of failure to the output of ``get_copied_or_failed_attempts``."""
    return _fit_copy_model(decided, col("failed").cast("int"), "binomial")


def predict_durations(model: CopyModel, transfers: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, the typical duration given each row's features."""
    return (
        model.score(transfers)
        .withColumn("predicted_seconds", exp("score"))
        .drop("score")
    )


def predict_failures(model: CopyModel, transfers: DataFrame) -> DataFrame:
    """Add ``failure_chance``, the predicted probability of failure between 0 and 1."""
    probability = 1 / (1 + exp(-col("score")))
    return (
        model.score(transfers).withColumn("failure_chance", probability).drop("score")
    )


def _fit_copy_model(examples: DataFrame, label: Column, family: str) -> CopyModel:
    # Sum labels as decimals so the result is independent of row order.
    tier_bins = checkpoint(
        examples.selectExpr("*", *_FEATURE_BIN_EXPRS)
        .groupBy("tier", *_FEATURE_BIN_COLUMNS)
        .agg(count("*").alias("n"), F.sum(label.cast("decimal(8,4)")).alias("total"))
    )
    bins = tier_bins.groupBy(*_FEATURE_BIN_COLUMNS).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    intercept, weights = _fit_shared_weights(bins.sort(*_FEATURE_BIN_COLUMNS), family)
    scored = tier_bins.withColumn("score", _shared_score(intercept, weights))
    effects = (
        _fit_failure_effects(scored)
        if family == "binomial"
        else _fit_duration_effects(scored)
    )
    return CopyModel(intercept, weights, effects)


def _fit_shared_weights(bins: DataFrame, family: str) -> tuple[float, dict[str, float]]:
    """Fit the intercept and weights from each bin's label count (``n``) and sum (``total``)."""
    features = _feature_expressions(detailed=family == "gaussian")
    bins, stats = checkpoint_and_measure(
        bins.selectExpr(
            "n", "total", *[f"{sql} AS {name}" for name, sql in features.items()]
        ),
        n=zeroifnull(F.sum("n")),
        total=zeroifnull(F.sum("total")).cast("double"),
        **{name: expr(f"min({name}) < max({name})") for name in features},
    )
    nonconstant = [name for name in features if stats[name]]
    is_single_class = family == "binomial" and stats["total"] in (0, stats["n"])
    if is_single_class or not nonconstant:
        return _baseline_score(stats["total"], stats["n"], family), {}

    training_df = bins.select(
        array_to_vector(array(*nonconstant)).alias("features"),
        expr("double(total) / n AS label"),
        expr("double(n) AS weight"),
    )
    # Regularization has the weight of a few attempts, so it stabilizes small samples and becomes
    # negligible in large ones.
    reg_param = (50.0 if family == "binomial" else 1.0) / stats["n"] + 1e-6
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=reg_param, tol=1e-3
    ).fit(training_df)
    weights = {
        name: round(float(value), 6)
        for name, value in zip(nonconstant, model.coefficients)
    }
    return round(model.intercept, 6), weights


def _shared_score(intercept: float, weights: dict[str, float]) -> Column:
    features = _feature_expressions(detailed=True)
    terms = [f"{features[name]} * {weight}D" for name, weight in weights.items()]
    return expr(" + ".join([f"{intercept}D", *terms]))


def _sum_by_tier(bins: DataFrame, **terms: str) -> DataFrame:
    sums = [
        f"double(sum(CAST({sql} AS DECIMAL(28, 8)))) AS {name}"
        for name, sql in terms.items()
    ]
    return bins.groupBy("tier").agg(*map(expr, sums))


def _fit_duration_effects(bins: DataFrame) -> DataFrame:
    """Fit a per-tier ridge regression of the residual on the size factor.

    The penalty has the weight of one attempt.
    """
    x, y = _SIZE_FACTOR_EXPR, "(total - n * score)"
    sums = _sum_by_tier(
        bins, n="n", x=f"n * {x}", xx=f"n * pow({x}, 2)", y=y, xy=f"{x} * {y}"
    )
    determinant = "((n + 1) * (xx + 1) - x * x)"
    return sums.selectExpr(
        "tier",
        f"((xx + 1) * y - x * xy) / {determinant} AS effect",
        f"((n + 1) * xy - x * y) / {determinant} AS large_effect",
    )


def _fit_failure_effects(bins: DataFrame) -> DataFrame:
    """Compute each tier's observed-to-expected log odds ratio, with a pseudocount of 5 per class."""
    sums = _sum_by_tier(bins, n="n", seen="total", expected="n / (1 + exp(-score))")
    effect = "ln((seen + 5) / (n - seen + 5)) - ln((expected + 5) / (n - expected + 5))"
    return sums.selectExpr("tier", f"{effect} AS effect", "0D AS large_effect")


def _baseline_score(label_sum: float, n: int, family: str) -> float:
    """Return the intercept-only score, used when the training data cannot support a regression."""
    if family == "binomial":
        return math.log((label_sum + 0.5) / (n - label_sum + 0.5))
    return label_sum / n if n else 0.0


def _feature_expressions(detailed: bool) -> dict[str, str]:
    """Return the features as SQL expressions over the bin columns, scaled to roughly unit range.

    Durations are far more informative than binary labels, so only they support detailed features.
    """

    def size_hinge(knot: int) -> str:
        return f"greatest(size_class - {knot}, 0) / 8"

    features = {
        "load": "load_class / 8",
        "size": size_hinge(0),
        "size_above_20": size_hinge(20),
    }
    features |= {f"shift_{n}": f"shift = {n}" for n in range(24 // _HOURS_PER_SHIFT)}
    if detailed:
        features |= {"load_squared": "pow(load_class / 8, 2)", "weekend": "is_weekend"}
        features |= {f"size_above_{knot}": size_hinge(knot) for knot in _SIZE_KNOTS}
    return {name: f"double({sql})" for name, sql in features.items()}
