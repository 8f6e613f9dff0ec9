"""Tests that the language model is normalized, learns word order and counts tokens exactly."""

import random

import numpy as np
import pytest

from tableferry.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from tableferry.llm.log_bilinear import LogBilinear
from tests.llm import plain
from tests.llm.texts import collect_column, create_documents_df
from tests.support.tables import assert_same_rows

SMALL_TRAINING_CONFIG = TrainingConfig(
    context_words=20, predicted_words=30, shapes=16, common_words=40, batch_size=128
)
BASE_SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def test_symbol_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(1)
    network = LogBilinear.untrained(6, rng.dirichlet(np.ones(1500)), dimensions=4)
    network.vectors[:, :-1] *= 15
    trigrams = np.indices((6, 6, 1500)).reshape(3, -1)
    probabilities = np.exp(
        network.log_probabilities(trigrams, network.log_normalisers())
    )
    assert probabilities.reshape(36, -1).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_held_out_texts_score_above_unigram_baseline_and_shuffled_texts_below(spark):
    rng = random.Random(2)
    random_walks = [np.cumsum(rng.choices((1, 2), k=200)) % 18 for _ in range(220)]
    texts = [
        [f"w{step}" for step in walk] + [f"rare{rng.randrange(300)}"]
        for walk in random_walks
    ]
    model = fit_language_model(
        create_documents_df(spark, map(" ".join, texts[:200])), SMALL_TRAINING_CONFIG
    )
    assert (
        model.masses.sum()
        == model.n_tokens + model.n_distinct + SMALL_TRAINING_CONFIG.shapes
    )

    held_out = texts[200:] + [rng.sample(words, len(words)) for words in texts[200:]]
    scored_df = score_documents(
        create_documents_df(spark, map(" ".join, held_out)), model
    )
    scores, base_scores = (
        np.array(collect_column(scored_df, name)) for name in ("score", "base_score")
    )
    assert (scores[:20] > 0.5 * base_scores[:20]).all()
    assert (scores[20:] < base_scores[20:]).all()


@pytest.mark.parametrize("training", ["lang = 'en'", "false"])
def test_unigram_scores_match_reference_for_edge_case_rows(
    odd_docs, odd_rows, training
):
    training_texts = [
        text for _, text, lang in odd_rows if lang == "en" and training != "false"
    ]
    scored_df = score_documents(
        odd_docs, fit_language_model(odd_docs.filter(training), SMALL_TRAINING_CONFIG)
    )
    expected = plain.unigram_scores(training_texts, [text for _, text, _ in odd_rows])
    assert_same_rows(
        scored_df.select(*BASE_SCORE_COLUMNS),
        [(row[0], *metrics) for row, metrics in zip(odd_rows, expected)],
    )
    assert scored_df.filter(
        "score < 0 AND score > -1e9 AND word = 'extra'"
    ).count() == len(odd_rows)
