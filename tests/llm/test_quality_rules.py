"""Test quality metrics against a Python reference and the likelihood ratio against its formula."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tableferry.llm.quality_rules import (
    QualityRules,
    drop_rejected,
    fit_log_ratios,
    evaluate_documents,
)
from tests.llm import plain
from tests.llm.texts import collect_column, create_documents_df, prose
from tests.support.tables import assert_same_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def fit(docs, trusted_condition: str, **options):
    flag_columns = {"is_trusted": expr(trusted_condition), "is_raw": lit(True)}
    return fit_log_ratios(docs.withColumns(flag_columns), **options)


def test_metrics_match_reference_for_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "ab ", "A\t", "é|\n", " \n"]
    texts = [
        "".join(rng.choices(fragments[: 2 + n % 5], k=rng.randrange(80)))
        for n in range(200)
    ]
    evaluated_df = evaluate_documents(create_documents_df(spark, texts), [0.0])
    expected = [(n, *plain.quality_rule_metrics(text)) for n, text in enumerate(texts)]
    assert_same_rows(evaluated_df.select("doc_id", *METRIC_COLUMNS), expected)


def test_metrics_match_reference_for_edge_case_rows(odd_docs, odd_rows):
    evaluated_df = evaluate_documents(odd_docs, fit(odd_docs, "lang = 'en'"))
    expected = [
        (doc_id, "extra", *plain.quality_rule_metrics(text))
        for doc_id, text, _ in odd_rows
    ]
    assert_same_rows(evaluated_df.select("doc_id", "`a.b`", *METRIC_COLUMNS), expected)


def test_log_ratio_matches_multinomial_formula(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    texts = ["the cat sat.", "the dog sat, the end", "BUY!! BUY!! the", ""]
    docs = create_documents_df(spark, texts)
    trusted_counts, raw_counts = (
        Counter(gram for text in corpus for gram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    ratios = [
        [
            math.log((trusted_counts[g] + 1) / (raw_counts[g] * scale + 1))
            for g in extract_ngrams(t)
        ]
        for t in texts
    ]
    evaluated_df = evaluate_documents(docs, fit(docs, "doc_id < 2", smoothing=1))
    expected = [sum(doc_ratios) / max(len(doc_ratios), 1) for doc_ratios in ratios]
    assert collect_column(evaluated_df, "log_ratio") == pytest.approx(
        expected, abs=1e-4
    )


def test_drops_low_quality_texts_and_keeps_unlabelled_prose(spark):
    rng = random.Random(2)
    noisy_texts = [
        prose(rng, 150).replace(" ", sep)
        for sep in ("### ", " | ", "!! ")
        for _ in range(5)
    ]
    docs = create_documents_df(
        spark, [prose(rng, 150) for _ in range(100)] + noisy_texts + ["too short", None]
    )
    filtered_df = drop_rejected(docs, fit(docs, "doc_id < 40"))
    assert_same_rows(filtered_df, docs.filter("doc_id < 100"))


def test_thresholds_are_inclusive(spark):
    repetitive_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    docs = create_documents_df(
        spark,
        [repetitive_text, repetitive_text.replace(" 39", ""), "1 2 3 4 5 6 7 8 9 10"],
    )
    assert collect_column(
        evaluate_documents(docs, [-0.5], QualityRules(min_log_ratio=-0.5)), "kept"
    ) == [True, False, True]


def test_log_ratios_are_zero_for_empty_trusted_set_or_corpus(odd_docs):
    assert set(fit(odd_docs, "false")) == set(fit(odd_docs.limit(0), "true")) == {0.0}
    assert evaluate_documents(odd_docs.limit(0), [0.0]).isEmpty()
