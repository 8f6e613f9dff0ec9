"""Held-out accuracy and edge-case tests for the language and quality classifiers."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm.language_id import (
    codewords,
    fit_language_classifier,
    identify_language,
)
from tableferry.llm.quality_classifier import fit_discriminant, score_quality
from tableferry.llm.sampling import balanced_sample, bounded_sample
from tableferry.llm.text_statistics import compute_statistics
from tests.llm.texts import EDGE_CASE_TEXTS, collect_column, create_documents_df, prose
from tests.support.tables import to_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (7, 32), (30, 13)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, distance):
    assert (
        min((a != b).sum() for a, b in combinations(codewords(n_languages), 2))
        >= distance
    )


def test_identifies_ten_languages_and_flags_mixed_text_as_ambiguous(spark):
    rng = random.Random(1)
    syllables = [
        ["".join(rng.choices("aeioubdgklmnprstzéñ", k=2)) for _ in range(15)]
        for _ in range(10)
    ]
    rows = [(prose(rng, 60, syllables[i % 10]), f"l{i % 10}") for i in range(500)]
    classifier = fit_language_classifier(
        spark.createDataFrame(rows, "text string, lang string"), sample_size=300
    )
    texts = [prose(rng, 25, syllables[i % 10]) for i in range(100)]
    texts.append(f"{prose(rng, 500, syllables[0])} {prose(rng, 500, syllables[1])}")
    result = identify_language(create_documents_df(spark, texts), classifier)
    assert collect_column(result, "lang_pred")[:100] == [
        f"l{i % 10}" for i in range(100)
    ]
    assert collect_column(result, "ambiguous") == [False] * 100 + [True]


@pytest.mark.parametrize(
    ("training", "learned"),
    [("true", "de en"), ("lang = 'de'", "de"), ("false", "und")],
)
def test_predicts_trained_language_or_undetermined_for_edge_case_rows(
    odd_docs, odd_rows, training, learned
):
    result = identify_language(
        odd_docs, fit_language_classifier(odd_docs.filter(training))
    )
    rows = to_sorted_tuples(result.select("text", "lang_pred", "score"))
    assert len(rows) == len(odd_rows)
    assert len({(text, round(score, 5)) for text, _, score in rows}) == len(
        {row[0] for row in rows}
    )
    for text, language, score in rows:
        assert language in (
            learned.split() if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= score <= 1


def test_quality_scores_match_regularized_qda_and_classify_held_out_texts(spark):
    rng = random.Random(2)
    corruptions = (
        lambda text: text.replace(" ", "## "),
        str.upper,
        lambda text: text[:30] * 30,
    )
    texts = [prose(rng, rng.randrange(30, 300)) for _ in range(400)]
    texts = [
        text if i % 4 else corruptions[i % 3](text) for i, text in enumerate(texts)
    ]
    docs = create_documents_df(spark, texts)
    is_clean = np.arange(400) % 4 > 0
    labels = spark.createDataFrame(
        [(i, int(is_clean[i])) for i in [*range(300), 7, 7]], LABEL_SCHEMA
    )
    scored_df = score_quality(
        docs, fit_discriminant(docs, labels, pooling=0.2, ridge=0.1)
    )
    assert collect_column(scored_df, "predicted")[300:] == is_clean[300:].tolist()

    features = compute_statistics(pa.array(texts))
    class_samples = [features[:300][is_clean[:300] == label] for label in (0, 1)]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 300
    )
    log_densities = []
    for samples in class_samples:
        regularized_cov = 0.9 * (0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov)
        regularized_cov += np.diag(0.1 * np.diag(pooled_cov) + 1e-6)
        centered = features - samples.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(regularized_cov) * centered).sum(
            axis=1
        )
        log_densities.append(
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(regularized_cov)[1] + squared_distances) / 2
        )
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    assert collect_column(scored_df, "score") == pytest.approx(expected, abs=1e-6)


def test_statistics_are_independent_of_batching():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS * 2])
    unbatched = np.vstack(
        [compute_statistics(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert np.isfinite(unbatched).all() and np.array_equal(
        compute_statistics(texts), unbatched
    )


@pytest.mark.parametrize(
    "labels", [[], [(3, 1)], [(0, 0), (3, 1), (3, 0), (None, 1), (7, None), (100, 1)]]
)
def test_scores_edge_case_rows_with_missing_or_conflicting_labels(
    spark, odd_docs, odd_rows, labels
):
    model = fit_discriminant(odd_docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    rows = to_sorted_tuples(score_quality(odd_docs, model).select("score", "predicted"))
    assert len(rows) == len(odd_rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in rows
    )
    assert labels or set(rows) == {(0.5, 1)}


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr(
        "greatest(id, 3000) value", "nullif(id % 100 DIV 49, 1) label"
    )
    assert to_sorted_tuples(bounded_sample(df, 50)) == to_sorted_tuples(
        bounded_sample(df.repartition(5), 50)
    )
    assert bounded_sample(df, 50).distinct().count() == 50
    assert to_sorted_tuples(
        balanced_sample(df, "label", 60).groupBy("label").count()
    ) == [(0, 30), (2, 30)]
