"""Small corpus fixtures. All texts, credentials and personal data are synthetic."""

import random

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, prose

# Names that collide with the operators' output or intermediate columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "kept",
        "count",
        "word",
        "words",
        "key",
        "node",
        "group",
        "row",
        "doc",
        "item",
    ),
    *(
        "n_words",
        "secrets",
        "pseudonyms",
        "contaminated",
        "quality",
        "is_trusted",
        "route",
        "a.b",
    ),
)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang)`` rows with nulls, duplicate IDs and rows, and a very long text."""
    rng = random.Random(0)
    duplicate_row = (100, prose(rng, 60), "en")
    return [
        *[
            (doc_id, text, (None, "en", "de")[doc_id % 3])
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ],
        *[
            duplicate_row,
            duplicate_row,
            (100, prose(rng, 30), "de"),
            (None, prose(rng, 40), None),
            (None, None, None),
        ],
        (-(2**63), prose(rng, 120_000), "en"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory):
    """Return ``odd_rows`` as a multi-file Parquet table with all ``CONFLICTING_COLUMN_NAMES``."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    rows = [
        (*row, None, None, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
        for row in odd_rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    schema += "".join(f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    spark.createDataFrame(rows, schema).coalesce(3).write.parquet(path)
    return spark.read.parquet(path)
