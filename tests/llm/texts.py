"""Synthetic test documents and helpers. All credentials and personal data are fake."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import to_sorted_tuples

EDGE_CASE_TEXTS = (
    *(None, "", " \t\r\n\x0b\x0c", "one", "12345 !?", "\x00", "😀 é́ İß 中文   x"),
    *(
        "a b c d e " * 5,
        "x" * 50_000,
        "Same line\nSame line\n\n \nsame line\nSame line\r\n",
    ),
    *(
        "😀 token = 'abcdef12' mail ann@example.com",
        "'s 'll it's  \n  I'd've <|endoftext|>  ",
    ),
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ster tion ing".split()


def prose(rng: random.Random, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def create_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(3)


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect one column of a documents DataFrame as a list, ordered by ``doc_id``."""
    return [
        value for _, value in sorted(to_sorted_tuples(df.select("doc_id", column_name)))
    ]
