"""Test secret spans against reference regexes, and the Markov models on unseen tokens.

All credentials in this module are synthetic test data.
"""

import random
import string

import pytest

from tableferry.llm import secret_scan
from tests.llm import plain
from tests.llm.texts import collect_column, create_documents_df, prose
from tests.support.tables import assert_same_rows, to_sorted_tuples

IDENTIFIERS = (
    "getUserAccountSettings MAX_CONNECTION_POOL_SIZE AbstractSingletonProxyFactoryBean "
    "internationalization usr/local/share/documents 4111111111111111 release-notes-2024-11 "
    "Donaudampfschifffahrtsgesellschaft parseHttpResponseHeaders2 test_query_matches_statement"
).split()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    corpus = create_documents_df(spark, [prose(rng, 200) for _ in range(30)])
    return secret_scan.fit_randomness_model(
        secret_scan.generate_training_tokens(corpus)
    )


def filter_spans(spans: list[dict], *kinds: str) -> list[tuple]:
    return [tuple(span.values()) for span in spans if span["kind"] in kinds]


def test_pattern_spans_match_reference_for_random_texts(spark, model):
    rng = random.Random(2)
    fragments = [
        "ToKen",
        "api_key",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "0123ABCD",
        "abcdef012345",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        "token=token = abcdefgh",
        "secret=abcde",
        "secret=abcdef",
        "a" * 23,
        "ſecret=abcdef",
    ]
    actual = collect_column(
        secret_scan.find_secrets(create_documents_df(spark, texts), model), "secrets"
    )
    expected = list(map(plain.pattern_secrets, texts))
    assert [
        filter_spans(spans, "assign", "access", "hex") for spans in actual
    ] == expected
    assert {kind for spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_models_distinguish_bare_keys_from_identifiers(spark, model):
    rng, digits = random.Random(3), string.digits
    alphabets = (
        string.ascii_letters + digits + "+/",
        string.ascii_letters + digits,
        digits + "ABCDEF",
    )
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    docs = create_documents_df(
        spark, [f"é see {token} here" for token in keys + IDENTIFIERS]
    )
    actual = [
        filter_spans(spans, "random")
        for spans in collect_column(secret_scan.find_secrets(docs, model), "secrets")
    ]
    assert actual[: len(keys)].count([("random", 6, 38)]) >= 0.95 * len(keys)
    assert not any(actual[len(keys) :])


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark, model):
    key = "0123456789abcdef" * 2
    texts = [
        f'😀 token = "x{key}" and {key}',
        key,
        "clean",
        None,
        f"secret={key} " * 5000,
    ]
    redacted_df = secret_scan.redact_secrets(
        create_documents_df(spark, texts), model, mark="#"
    )
    assert collect_column(redacted_df, "text") == [
        '😀 token = "#" and #',
        "#",
        "clean",
        None,
        "secret=# " * 5000,
    ]
    assert not any(
        collect_column(secret_scan.find_secrets(redacted_df, model), "secrets")
    )


def test_untrained_model_finds_only_pattern_secrets_in_edge_case_rows(
    odd_docs, odd_rows
):
    untrained_model = secret_scan.fit_randomness_model(
        secret_scan.generate_training_tokens(odd_docs.limit(0))
    )
    actual = to_sorted_tuples(
        secret_scan.find_secrets(odd_docs, untrained_model).select("doc_id", "secrets")
    )
    assert_same_rows(
        [
            (doc_id, filter_spans(spans, *secret_scan.SECRET_KINDS))
            for doc_id, spans in actual
        ],
        [(doc_id, plain.pattern_secrets(text)) for doc_id, text, _ in odd_rows],
    )
