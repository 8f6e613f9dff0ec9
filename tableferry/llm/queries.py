"""Queries that run each operator with default settings on a full table in a ``corpus`` folder.

Every public function takes ``(spark, data_dir)`` and returns one row per input row.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tableferry.llm import byte_pairs
from tableferry.llm.corpus import read_table, with_corpus_flags
from tableferry.llm.decontamination import flag_contaminated
from tableferry.llm.html_extraction import extract_main_text, fit_block_classifier
from tableferry.llm.language_id import fit_language_classifier, identify_language
from tableferry.llm.language_model import fit_language_model, score_documents
from tableferry.llm.near_duplicates import label_near_duplicates
from tableferry.llm.pseudonyms import pseudonymize
from tableferry.llm.quality_classifier import fit_discriminant, score_quality
from tableferry.llm.quality_rules import fit_log_ratios, evaluate_documents
from tableferry.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    generate_training_tokens,
)

SECRET_CONF_KEY = "spark.tableferry.pseudonyms.secret"
# For demo use only: anyone can reverse pseudonyms generated with this key.
PUBLIC_KEY = "not a secret"


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_content_blocks",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a language model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(7, 2), "text"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each text's language with a classifier trained on 4/5 of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(5, 0), "text", "lang"
    )
    model = fit_language_classifier(docs.filter("NOT held_out"))
    return identify_language(docs, model).drop("text", "lang")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text, using the key configured in ``SECRET_CONF_KEY``."""
    docs = read_table(spark, data_dir, "documents")
    return pseudonymize(docs, spark.conf.get(SECRET_CONF_KEY, PUBLIC_KEY)).select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        "pseudonyms",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each text and return digests of its token ids and of the decoded bytes."""
    vocabulary = byte_pairs.Vocabulary.read()
    return byte_pairs.encode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        arrow_udf(_hash_token_ids, "string")("ids").alias("ids_sha256"),
        sha2(byte_pairs.decode(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return label_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality with a classifier trained on the labels of 4/5 of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(5, 0), "text"
    )
    model = fit_discriminant(
        docs.filter("NOT held_out"), read_table(spark, data_dir, "labels")
    )
    return score_quality(docs, model, threshold=0.3).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each text, with counts and a digest of the regex-matched spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(
        docs, fit_randomness_model(generate_training_tokens(docs))
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the quality rules and for similarity to those labelled good."""
    docs = read_table(spark, data_dir, "documents")
    log_ratios = fit_log_ratios(
        with_corpus_flags(docs, read_table(spark, data_dir, "labels"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_documents(docs, log_ratios)
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the document is in the fold excluded from training; false for a null id."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    packed = (ids.values.to_numpy().astype("<u4") for ids in lists)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string())
