"""Test column expressions against their pure Python equivalents."""

import itertools
from datetime import datetime
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tableferry.functions import paths, times
from tableferry.functions.fingerprints import multiset_digest, row_hash
from tableferry.functions.text import lower_name
from tests.support.tables import to_sorted_tuples

few_examples_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def evaluate_expressions(spark, values: list, *expressions) -> list[tuple]:
    df = spark.createDataFrame(pa.table({"x": values}))
    return to_sorted_tuples(
        df.select("x", *[expression(col("x")) for expression in expressions])
    )


def test_percent_decoding_of_all_short_escape_sequences(spark):
    tokens = (
        "%",
        "+",
        "é",
        "4",
        "%25",
        "%C3",
        "%a9",
        "%E2",
        "%ED",
        "%F0",
        "%9F",
        "%80",
        "%C0",
    )
    texts = ["".join(parts) for parts in itertools.product(tokens, repeat=4)]
    for text, decoded in evaluate_expressions(spark, texts, paths.percent_decode):
        assert decoded == unquote(text), text


def test_lower_name_matches_python_lower(spark):
    names = ["", "DATE", "Market_1 ", "ÉTAT", "MAR\N{KELVIN SIGN}ET", "QUANTİTY"]
    for name, lowercased in evaluate_expressions(spark, names, lower_name):
        assert lowercased == name.lower()


def test_ancestors_and_parents(spark):
    assert evaluate_expressions(
        spark, ["a/a//f", "f"], paths.ancestors, paths.parent_folder
    ) == [
        ("a/a//f", ["a", "a/a", "a/a/"], "a/a/"),
        ("f", [], ""),
    ]


@few_examples_settings
@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=50))
def test_timestamps_are_truncated_and_formatted_without_time_zone(spark, values):
    def with_ntz_cast(expression):
        return lambda text: expression(text.cast("timestamp_ntz"))

    texts = [
        time.isoformat(" ", "microseconds")
        for time in (*values, datetime(2024, 3, 10, 2, 7))
    ]
    floor_to_bucket = partial(times.floor_to_minutes, step=5)
    expressions = (times.format_micros, times.floor_to_second, floor_to_bucket)
    for text, formatted, second, bucket in evaluate_expressions(
        spark, texts, *map(with_ntz_cast, expressions)
    ):
        time = datetime.fromisoformat(text)
        assert formatted == text
        assert second == time.replace(microsecond=0)
        assert bucket == time.replace(
            minute=time.minute // 5 * 5, second=0, microsecond=0
        )


def test_multiset_digest_distinguishes_similar_multisets(spark):
    multisets = [
        *([("x", None)], [(None, "x")], [("x", "")], [("", "x")], [(None, None)]),
        *(
            [("ab", "c")],
            [("a", "bc")],
            [("a", "1"), ("b", "2")],
            [("a", "2"), ("b", "1")],
        ),
        *([("a", "1")] * 2, [("b", "2")] * 2, [("a", "1")] * 3),
    ]
    rows = [(n, *row) for n, multiset in enumerate(multisets) for row in multiset]
    df = spark.createDataFrame(rows, "bag int, a string, b string")
    hashed_df = df.select("bag", row_hash(["a", "b"]))
    digests = to_sorted_tuples(hashed_df.groupBy("bag").agg(multiset_digest(lit(True))))
    assert len({digest for _, digest in digests}) == len(multisets)
