"""Tests for containment search against a brute-force comparison of all items and documents."""

import random

import pytest

from tableferry.llm.decontamination import drop_contaminated, flag_contaminated
from tableferry.operators import lookup
from tests.llm import plain
from tests.llm.texts import collect_column, create_documents_df, prose
from tests.support.tables import assert_same_rows

ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("doc_id", "contaminated", "item_ids", "containment")


def expected_contamination(rows, items) -> list[tuple]:
    scores_per_doc = plain.containment_scores([row[1] for row in rows], items)
    return [
        (
            row[0],
            bool(scores),
            sorted(scores.keys() - {None}),
            max(scores.values(), default=0.0),
        )
        for row, scores in zip(rows, scores_per_doc)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, lookup.BROADCAST_BYTES])
def test_matches_reference_for_exact_edited_and_partial_items(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    items = [
        (item_id, prose(rng, rng.choice((5, 8, 14, 30, 60, 300))))
        for item_id in range(40)
    ]
    texts = []
    for i in range(150):
        words = rng.choice(items)[1].split()
        position = rng.randrange(len(words))
        passage = rng.choice(
            (
                words,
                words[position:],
                [*words[:position], "changed", *words[position + 1 :]],
                [],
            )
        )
        passage = rng.choice((" ", "\n", "!! ")).join(passage).upper()
        texts.append(
            f"{prose(rng, 20_000 if i < 4 else 2 ** (i % 10) - 1)} {passage} {prose(rng, 3)}"
        )
    flagged_df = flag_contaminated(
        create_documents_df(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    expected = expected_contamination(list(enumerate(texts)), items)
    assert 50 < sum(row[1] for row in expected) < 120
    assert_same_rows(flagged_df.select(*RESULT_COLUMNS), expected)


def test_containment_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(14)]
    docs = create_documents_df(spark, [" ".join(words[:9]), " ".join(words[:8])])
    clean_df = drop_contaminated(
        docs, spark.createDataFrame([(1, " ".join(words))], ITEM_SCHEMA)
    )
    assert collect_column(clean_df, "text") == [" ".join(words[:8])]


def test_handles_edge_case_documents_and_items(spark, odd_docs, odd_rows):
    duplicate_text, long_text = (odd_rows[i][1] for i in (-6, -1))
    items = [
        (1, None),
        (2, "?!"),
        (3, "same line"),
        (4, duplicate_text),
        (4, duplicate_text),
        (None, long_text[-90:]),
    ]
    flagged_df = flag_contaminated(odd_docs, spark.createDataFrame(items, ITEM_SCHEMA))
    assert_same_rows(
        flagged_df.select(*RESULT_COLUMNS), expected_contamination(odd_rows, items)
    )


def test_handles_empty_inputs(spark, odd_docs):
    items = spark.createDataFrame([(1, "a b c d e")], ITEM_SCHEMA)
    assert_same_rows(drop_contaminated(odd_docs, items.limit(0)), odd_docs)
    assert flag_contaminated(odd_docs.limit(0), items).isEmpty()
