"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over a few transformed text statistics, with its covariance
shrunk toward the pooled covariance. The score is derived from the difference between the two
log-densities, whose Mahalanobis distances use precomputed Cholesky factors. Scoring needs no
shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tableferry.llm.batches import (
    VECTOR_PART_SCHEMA,
    flatten_bytes,
    to_binary_array,
    logistic,
    map_text_chunks,
    make_struct_array,
    sum_vectors,
    split_vector,
)
from tableferry.llm.columns import sanitize_text, with_struct_fields
from tableferry.llm.text_statistics import STATISTICS, compute_statistics

_N_FEATURES = len(STATISTICS)
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: mean, inverse Cholesky factor of the covariance, and log prior."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_distances = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.whitening)).sum()
            - squared_distances / 2
        )


@dataclass(frozen=True)
class Discriminant:
    """Binary classifier with one Gaussian each for label 0 (``poor``) and label 1 (``good``)."""

    poor: Gaussian
    good: Gaussian

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature row."""
        return logistic(
            self.good.log_density(features) - self.poor.log_density(features)
        )


def fit_discriminant(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.2, ridge: float = 0.1
) -> Discriminant:
    """Fit the classifier on all documents labelled 0 or 1 in ``labels`` (``doc_id, quality``).

    ``pooling`` is the shrinkage weight toward the pooled covariance, and ``ridge`` the weight
    toward its diagonal. Other labels and null ids are ignored, and a document with both labels
    counts in both classes. An empty class reuses the other class's Gaussian, so predictions then
    depend only on the priors.

    Only the features are joined to the labels, and only their moments are collected to the driver.
    """

    def serialize_features(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            compute_statistics(texts).tobytes(),
            8 * _N_FEATURES * np.arange(len(texts) + 1),
        )

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, _N_FEATURES + 1, _N_FEATURES + 1))
        for batch in batches:
            features = (
                flatten_bytes(batch["statistics"])[0]
                .view(np.float64)
                .reshape(-1, _N_FEATURES)
            )
            for label in (0, 1):
                design_matrix = np.insert(
                    features[batch["quality"].to_numpy() == label], 0, 1, axis=1
                )
                sums[label] += design_matrix.T @ design_matrix
        if sums.any():
            yield split_vector(sums.ravel())

    valid_labels = labels.filter("quality IN (0, 1)").select(
        "doc_id", col("quality").cast("int")
    )
    doc_features = docs.select(
        "doc_id",
        map_text_chunks(serialize_features, "binary", sanitize_text()).alias(
            "statistics"
        ),
    )
    labelled = doc_features.join(valid_labels.distinct(), "doc_id")
    moments = sum_vectors(
        labelled.mapInArrow(accumulate_moments, VECTOR_PART_SCHEMA),
        2 * (_N_FEATURES + 1) ** 2,
    )
    return _discriminant_from_moments(
        moments.reshape(2, _N_FEATURES + 1, -1), pooling, ridge
    )


def score_quality(
    docs: DataFrame, model: Discriminant, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Only ``text`` is read. Null text is scored as an empty string, and duplicate rows get the same
    score. Existing columns with these names are overwritten; all others are preserved.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = model.scores(compute_statistics(texts))
        return make_struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return with_struct_fields(
        docs,
        map_text_chunks(
            score_batch, "struct<score: double, predicted: int>", sanitize_text()
        ),
    )


def _discriminant_from_moments(
    moments: np.ndarray, pooling: float, ridge: float
) -> Discriminant:
    """Build the classifier from per-class sums of outer products of ``(1, features)`` rows."""
    log_priors = np.log(moments[:, 0, 0] + 1)
    moments = np.where(moments[:, :1, :1] > 0, moments, moments[::-1])
    class_counts = np.maximum(moments[:, :1, :1], 1)
    means = moments[:, :1, 1:] / class_counts
    covariances = moments[:, 1:, 1:] / class_counts - means.transpose(0, 2, 1) @ means
    pooled = (class_counts * covariances).sum(axis=0) / class_counts.sum()
    shrunk = (1 - ridge) * ((1 - pooling) * covariances + pooling * pooled)
    shrunk += np.diag(ridge * np.diag(pooled) + _MIN_VARIANCE)
    whitening = np.linalg.inv(np.linalg.cholesky(shrunk))
    return Discriminant(*map(Gaussian, means[:, 0], whitening, log_priors))
