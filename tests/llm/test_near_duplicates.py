"""Tests for near-duplicate grouping against an all-pairs comparison of shingle sets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm import near_duplicates
from tableferry.llm.minhash import MinHash
from tableferry.llm.near_duplicates import drop_near_duplicates, label_near_duplicates
from tableferry.operators import graphs, lookup
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support.tables import assert_same_rows, to_sorted_tuples


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.random()}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str | None]:
    """Build a shuffled corpus of near-duplicate test cases.

    It contains a large, loosely connected cluster, a long chain of successive edits, texts that
    share a passage, pairs at and just below the similarity threshold, and short texts.
    """
    rng = random.Random(1)
    base_text = prose(rng, 120)
    shared_passage = prose(rng, 60)
    edit_chain = [prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(90)
    ] + edit_chain
    texts += [f"{shared_passage} {prose(rng, rng.randrange(5, 40))}" for _ in range(40)]
    for i in range(30):
        words = [f"{i}-{j}" for j in range(8 + 4 * i)]
        texts += [" ".join(words), " ".join(words[: 7 + 3 * i - i % 2])]
    texts += [
        "Two Words",
        "two\twords ",
        "É b",
        "é b",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("nothing_is_small", [False, True])
def test_groups_match_all_pairs_reference(spark, monkeypatch, nothing_is_small):
    if nothing_is_small:
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 3)
        monkeypatch.setattr(graphs, "EDGES_PER_TASK", 60)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    texts = make_near_duplicate_texts()
    labeled_df = label_near_duplicates(create_documents_df(spark, texts))
    assert_same_rows(labeled_df, plain.near_duplicate_groups(list(enumerate(texts))))


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize(
    ("n_words", "shift", "similarity"), [(7, 1, 0.5), (704, 100, 0.75), (9, 9, 0)]
)
def test_minhash_estimates_correct_for_random_collisions(
    bits, n_words, shift, similarity
):
    minhash = MinHash(bits=bits)
    texts = [
        " ".join(f"{pair}-{i}" for i in range(start, start + n_words))
        for start in (0, shift)
        for pair in range(100)
    ]
    packed_signatures = b"".join(
        minhash.sketch(pa.array(texts)).field("signature").to_pylist()
    )
    assert len(packed_signatures) == len(texts) * minhash.hashes * bits // 8
    estimates = minhash.estimates(
        *np.frombuffer(packed_signatures, np.uint64).reshape(2, 100, -1)
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.015)
    assert estimates.std() < 0.055


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark, odd_docs, odd_rows):
    null_id_duplicate = odd_docs.filter("doc_id = 7").replace(7, None, "doc_id")
    deduplicated_df = drop_near_duplicates(odd_docs.union(null_id_duplicate))
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text", "lang"), set(odd_rows))


def test_labels_every_row_with_null_and_duplicate_ids(spark):
    rows = [(None, "a"), (5, "a"), (5, "a"), (None, "b"), (None, None)]
    labeled_df = label_near_duplicates(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    assert to_sorted_tuples(labeled_df) == [
        *[(5, 1, 5, True)] * 2,
        *[(None, 0, None, True), (None, 1, 5, False), (None, 1, None, True)],
    ]
