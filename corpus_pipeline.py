"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and benchmark, and fits any models on its own input. All but the last stage preserve the
columns of ``docs``, including extra ones. All columns are nullable; empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2, size, when

from tableferry.llm import byte_pairs, quality_rules, secret_scan
from tableferry.llm.columns import temp_column_name
from tableferry.llm.corpus import read_table, with_corpus_flags
from tableferry.llm.decontamination import drop_contaminated
from tableferry.llm.near_duplicates import drop_near_duplicates
from tableferry.sources.workspace import run_folder, temporary_intermediates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    corpus = with_corpus_flags(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.drop_rejected(docs, quality_rules.fit_log_ratios(corpus))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text length changes. No rows are dropped."""
    model = secret_scan.fit_randomness_model(secret_scan.generate_training_tokens(docs))
    old_length_col = temp_column_name()
    redacted = secret_scan.redact_secrets(
        docs.withColumn(old_length_col, length("text")), model
    )
    if "n_chars" in docs.columns:
        new_length = when(length("text") != col(old_length_col), length("text"))
        redacted = redacted.withColumn("n_chars", coalesce(new_length, "n_chars"))
    return redacted.drop(old_length_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, ids, n_tokens`` and the SHA-256 of the decoded bytes for each row."""
    return byte_pairs.encode(
        docs, byte_pairs.Vocabulary.read(), with_decoded=True
    ).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_copy),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next to read."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_intermediates(spark):
            docs = folder.write_table(name, stage(spark, docs, sf_dir))
    return docs
