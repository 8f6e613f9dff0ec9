"""Tests that BPE encoding matches tiktoken on full texts and that decoding round-trips exactly."""

import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tableferry.llm.byte_pairs import Vocabulary, decode, encode
from tableferry.llm.pre_tokens import PRE_TOKEN_PATTERN, character_classes, pre_tokenize
from tests.llm import plain
from tests.llm.texts import create_documents_df, prose
from tests.support.tables import assert_same_rows, to_sorted_tuples

CLASSES = character_classes()
TEXT_FRAGMENTS = [*"'''strevmldS  \n\t\x1c\x85 　é中7²!😀́", "'ll", "'re", " '"]


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=5
    )
)
def test_pre_tokenize_matches_regex(texts):
    pre_tokens, token_counts = pre_tokenize(pa.array(["left out", *texts])[1:], CLASSES)
    expected = [regex.findall(PRE_TOKEN_PATTERN, text) for text in texts]
    assert pre_tokens.to_pylist() == [
        token.encode() for matches in expected for token in matches
    ]
    assert token_counts.tolist() == list(map(len, expected))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_tiktoken_with_small_blocks_and_random_unicode(
    spark, many_partitions, name
):
    rng = random.Random(1)
    tokenizer = plain.build_tokenizer(name)
    code_points = [*range(0xD800), *range(0xE000, 0x33000)]
    texts = [" a".join(map(chr, rng.choices(code_points, k=200))) for _ in range(60)]
    texts += [prose(rng, 50)] * 60 + [""] * 200
    encoded_df = encode(
        create_documents_df(spark, texts),
        Vocabulary.read(name),
        block_bytes=3000,
        buckets=5,
    )
    assert_same_rows(
        encoded_df,
        [
            (doc_id, tokenizer.encode_ordinary(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_encode_decode_round_trips_edge_case_rows(odd_docs, odd_rows):
    vocabulary = Vocabulary.read()
    tokenizer = plain.build_tokenizer()
    result = encode(odd_docs, vocabulary).withColumn(
        "bytes", decode(col("ids"), vocabulary)
    )
    texts = [(doc_id, text or "") for doc_id, text, _ in odd_rows]
    assert_same_rows(
        result,
        [
            (doc_id, tokenizer.encode_ordinary(text), text.encode())
            for doc_id, text in texts
        ],
    )


def test_decode_returns_null_for_invalid_token_ids(spark):
    token_id_lists = [[64, 65], [], None, [64, None], [-1], [50_256]]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "n int, ids array<bigint>"
    )
    decoded = to_sorted_tuples(df.select("n", decode(col("ids"), Vocabulary.read())))
    assert [value for _, value in decoded] == [b"ab", b"", None, None, None, None]
