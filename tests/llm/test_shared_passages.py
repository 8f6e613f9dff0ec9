"""Test that a passage shared by many synthetic texts adds no candidate pairs and hides no matches."""

import random

import pytest

from tableferry.llm import decontamination, near_duplicates
from tableferry.operators import lookup
from tests.llm import plain
from tests.llm.texts import collect_column, create_documents_df, prose
from tests.support.tables import assert_same_rows, to_sorted_tuples


def capture_first_args(monkeypatch, module, func_name: str) -> list:
    """Spy on a function and return a list that records the first argument of each call."""
    captured_args = []
    original_func = getattr(module, func_name)

    def spy(first_arg, *args):
        captured_args.append(first_arg)
        return original_func(first_arg, *args)

    monkeypatch.setattr(module, func_name, spy)
    return captured_args


def make_numbered_text(prefix: str, n_words: int) -> str:
    return " ".join(f"{prefix}x{n}" for n in range(n_words))


def test_shared_passage_alone_does_not_create_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 2)
    candidate_dfs = capture_first_args(monkeypatch, near_duplicates, "connect_similar")
    passage = make_numbered_text("passage", 64)
    template = make_numbered_text("form", 64)
    # Both have 60 shingles, so 20 unshared shingles in a pair give a Jaccard similarity of exactly 0.75.
    similar_texts = [passage, f"{passage} {make_numbered_text('a', 20)}"]
    similar_texts += [f"{template} {make_numbered_text(prefix, 10)}" for prefix in "bc"]
    dissimilar_texts = [
        f"{passage} {make_numbered_text(f'p{n}', 21 + n % 9)}" for n in range(200)
    ]
    dissimilar_texts += [
        f"{template} {make_numbered_text(f'f{n}', 11)}" for n in range(200)
    ]
    texts = [*similar_texts, *dissimilar_texts, dissimilar_texts[0], None, ""]

    labelled_df = near_duplicates.label_near_duplicates(
        create_documents_df(spark, texts)
    )

    assert_same_rows(labelled_df, plain.near_duplicate_groups(list(enumerate(texts))))
    assert collect_column(labelled_df, "component_id")[:5] == [0, 0, 2, 2, 4]
    assert len(set(to_sorted_tuples(candidate_dfs[0].select("node")))) == len(
        similar_texts
    )


def test_shared_template_does_not_pair_benchmark_items_with_every_document(
    spark, monkeypatch
):
    candidate_dfs = capture_first_args(monkeypatch, decontamination, "_verify")
    rng = random.Random(3)
    template = "which one of the following claims is true"
    items = [(n, f"{template} {make_numbered_text(f'q{n}', 6)}") for n in range(50)]
    # These items are mostly shared text, which alone meets the containment threshold for all of them.
    items += [(n, f"{make_numbered_text('form', 12)} {n}") for n in range(50, 60)]
    passages = [
        items[7][1],
        f"{template} q9x0",
        make_numbered_text("form", 12),
        *[template] * 100,
    ]
    texts = [f"{prose(rng, 500)} {passage} {prose(rng, 9)}" for passage in passages]

    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    flagged_df = decontamination.flag_contaminated(
        create_documents_df(spark, texts), benchmark_df
    )

    matched_item_ids = collect_column(flagged_df, "item_ids")
    assert matched_item_ids == list(map(sorted, plain.containment_scores(texts, items)))
    assert matched_item_ids == [[7], [9], list(range(50, 60)), *[[]] * 100]
    assert candidate_dfs[0].count() == 12


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_long_document_shingles_are_filtered_before_shuffle(
    spark, monkeypatch, broadcast_bytes
):
    shuffled_dfs = []
    original_func = decontamination._quoted_shingles

    def spy(*args):
        shuffled_dfs.append(original_func(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(decontamination, "_quoted_shingles", spy)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    item_text = make_numbered_text("item", 24)
    texts = [f"{make_numbered_text(f'd{n}', 1000)} {item_text}" for n in range(30)]

    benchmark_df = spark.createDataFrame(
        [(1, item_text)], "item_id bigint, text string"
    )
    flagged_df = decontamination.flag_contaminated(
        create_documents_df(spark, texts), benchmark_df
    )

    assert collect_column(flagged_df, "containment") == [1.0] * len(texts)
    assert 20 <= shuffled_dfs[0].count() / len(texts) < 50
