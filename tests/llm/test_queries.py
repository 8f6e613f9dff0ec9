"""Test the built-in queries and the corpus pipeline on the sample corpus and on empty tables."""

import hashlib
import re
import struct
import zlib
from statistics import mean

import pytest
from pyarrow import parquet

import corpus_pipeline
from tableferry.llm import queries, statements
from tableferry.session import run_concurrently
from tests.llm import plain
from tests.llm.texts import create_documents_df
from tests.support.tables import assert_same_rows, read_rows, run_duckdb

JVM_ONLY_QUERIES = (
    queries.pseudonymized_texts,
    queries.benchmark_contamination,
    queries.secret_spans,
    queries.quality_verdicts,
)
QUERIES = (
    corpus_pipeline.run,
    queries.main_texts,
    queries.language_model_scores,
    queries.languages,
    queries.token_round_trips,
    queries.near_duplicate_groups,
    queries.quality_scores,
    *JVM_ONLY_QUERIES,
)


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[dict]:
    return sorted(read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"])


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict:
    """Map each query to its result DataFrame and its collected rows, sorted by ID."""

    def run_query(query):
        df = query(spark, sample_dir)
        return df, sorted(df.collect())

    return dict(zip(QUERIES, run_concurrently(spark, run_query, QUERIES)))


def assign_fold(doc: dict, n_folds: int) -> int:
    return zlib.crc32(str(doc["doc_id"]).encode()) % n_folds


def sha256_hex(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_main_texts_match_reference_articles(results, sample_dir):
    pages = read_rows(sample_dir, "pages")
    expected = [
        (p["page_id"], p["url"], text := plain.extract_article(p["html"]), len(text))
        for p in pages
    ]
    assert_same_rows([row[:4] for row in results[queries.main_texts][1]], expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(results, docs):
    rows = results[queries.language_model_scores][1]
    train_docs = [d for d in docs if assign_fold(d, 7) != 2]
    baseline = plain.unigram_scores(
        [d["text"] for d in train_docs], [d["text"] for d in docs]
    )
    n_train_tokens = sum(len(plain.words(doc["text"])) + 1 for doc in train_docs)
    assert_same_rows(
        [row[:6] for row in rows],
        [
            (d["doc_id"], assign_fold(d, 7) == 2, *stats[:2], n_train_tokens, stats[2])
            for d, stats in zip(docs, baseline)
        ],
    )
    assert mean(row.score > row.base_score for row in rows if row.held_out) > 0.9


def test_language_and_quality_classifiers_are_accurate_on_held_out_texts(
    results, docs, sample_dir
):
    held_out = {doc["doc_id"]: doc for doc in docs if assign_fold(doc, 5) == 0}
    languages, scores = (
        {row.doc_id: row for row in results[query][1] if row.held_out}
        for query in (queries.languages, queries.quality_scores)
    )
    assert languages.keys() == scores.keys() == held_out.keys()
    assert (
        mean(
            languages[doc_id].lang_pred == doc["lang"]
            for doc_id, doc in held_out.items()
        )
        > 0.98
    )
    labels = [
        label
        for label in read_rows(sample_dir, "labels")
        if label["doc_id"] in held_out
    ]
    assert (
        mean(scores[label["doc_id"]].predicted == label["quality"] for label in labels)
        > 0.97
    )


def test_token_digests_match_reference_tokenizer(results, docs):
    encode = plain.build_tokenizer().encode_ordinary
    expected = []
    for doc in docs:
        token_ids = encode(doc["text"])
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append(
            (
                doc["doc_id"],
                len(token_ids),
                sha256_hex(packed),
                sha256_hex(doc["text"].encode()),
            )
        )
    assert results[queries.token_round_trips][1] == expected


def test_near_duplicate_groups_match_reference_sql(results, sample_dir):
    expected = run_duckdb(sample_dir, statements.NEAR_DUPLICATE_GROUPS_SQL)
    assert results[queries.near_duplicate_groups][0].columns == expected.column_names
    assert_same_rows(results[queries.near_duplicate_groups][1], expected)


def test_contamination_secret_detection_and_pseudonymization(results, docs, sample_dir):
    items = [tuple(item.values()) for item in read_rows(sample_dir, "benchmark")]
    expected_scores = plain.containment_scores([doc["text"] for doc in docs], items)
    matched_item_ids = [
        row.item_ids for row in results[queries.benchmark_contamination][1]
    ]
    assert matched_item_ids == list(map(sorted, expected_scores))
    for doc, row in zip(docs, results[queries.secret_spans][1], strict=True):
        spans_str = ",".join(
            ":".join(map(str, span)) for span in plain.pattern_secrets(doc["text"])
        )
        counts = [spans_str.count(kind) for kind in ("assign", "access", "hex")]
        assert row == (
            doc["doc_id"],
            *counts,
            sha256_hex(spans_str.encode()),
            spans_str,
        )
    for doc, row in zip(docs, results[queries.pseudonymized_texts][1], strict=True):
        assert (row.text == doc["text"]) == (row.n_replaced == 0)
        assert not any(
            value in row.text for value in re.findall(r"\S+@|555-\d{4}", doc["text"])
        )


def test_assignment_span_covers_key_and_value(spark, tmp_path):
    # These credentials are synthetic test data.
    cases = [
        ("😀 PassWord': 'abc.12' ok", (1, 0, 0), "assign:2:20"),
        ("password = abcde", (0, 0, 0), ""),
        ("token=token = abcdefgh", (0, 0, 0), ""),
        (f'my_token = "{"a" * 24}"', (1, 0, 1), "assign:3:36,hex:12:36"),
        (
            f"apikey:AKIA{'B' * 16} secret==12345",
            (2, 1, 0),
            "assign:0:27,access:7:27,assign:28:41",
        ),
        (f"{'0' * 23}api_key=abcdef", (1, 0, 1), "hex:0:24,assign:23:37"),
        (None, (0, 0, 0), ""),
    ]
    docs = create_documents_df(spark, [text for text, *_ in cases])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(queries.secret_spans(spark, str(tmp_path)).collect()) == [
        (n, *counts, sha256_hex(spans_str.encode()), spans_str)
        for n, (_, counts, spans_str) in enumerate(cases)
    ]


def test_quality_verdicts_match_labels(results, docs, sample_dir):
    rows_by_id = {row.doc_id: row for row in results[queries.quality_verdicts][1]}
    assert [row[1:7] for row in rows_by_id.values()] == [
        plain.quality_rule_metrics(doc["text"]) for doc in docs
    ]
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in read_rows(sample_dir, "labels")
    ]
    assert (
        mean(
            row.kept == quality for row, quality in labelled_rows if not row.base_failed
        )
        > 0.99
    )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_query_plan_has_no_python_operators(results, capsys, query):
    results[query][0].explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_pipeline_applies_every_stage(results, docs, sample_dir):
    verdicts = results[queries.quality_verdicts][1]
    texts = {doc["doc_id"]: doc["text"] for doc, row in zip(docs, verdicts) if row.kept}
    groups = plain.near_duplicate_groups(list(texts.items()))
    contaminated_ids = {
        row.doc_id
        for row in results[queries.benchmark_contamination][1]
        if row.contaminated
    }
    rows = results[corpus_pipeline.run][1]
    tokenizer = plain.build_tokenizer()
    n_redacted = 0
    assert [row.doc_id for row in rows] == [
        doc_id
        for doc_id, *_, is_canonical in groups
        if is_canonical and doc_id not in contaminated_ids
    ]
    for row in rows:
        text = tokenizer.decode(row.ids)
        assert row.decoded_sha256 == sha256_hex(text.encode())
        assert not plain.pattern_secrets(text)
        assert (text == texts[row.doc_id]) == (
            not plain.pattern_secrets(texts[row.doc_id])
        )
        n_redacted += "[SECRET]" in text
    assert n_redacted


def test_stages_handle_edge_case_rows_and_preserve_columns(
    spark, odd_docs, odd_rows, sample_dir
):
    def run_stage(stage) -> tuple:
        result_df = stage[1](spark, odd_docs, sample_dir)
        return result_df.dtypes == odd_docs.dtypes, len(result_df.collect())

    n_rows = len(odd_rows)
    assert run_concurrently(spark, run_stage, corpus_pipeline.STAGES) == [
        *[
            (True, 5),
            (True, n_rows - 1),
            (True, n_rows),
            (True, n_rows),
            (False, n_rows),
        ]
    ]


def test_empty_inputs_return_no_rows_with_same_schema(
    spark, results, sample_dir, tmp_path
):
    for name in ("documents", "pages", "labels", "benchmark"):
        schema = parquet.read_schema(f"{sample_dir}/{name}.parquet")
        parquet.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")

    def run_query(query) -> tuple:
        df = query(spark, str(tmp_path))
        return df.dtypes, df.collect()

    assert run_concurrently(spark, run_query, QUERIES) == [
        (results[query][0].dtypes, []) for query in QUERIES
    ]
