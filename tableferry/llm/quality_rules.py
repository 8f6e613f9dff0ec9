"""Filter documents by heuristic rules and by similarity to a trusted corpus.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams
(Xie et al., "Data selection for language models via importance resampling", 2023), divided by the
number of n-grams and compared with a threshold. Everything runs as DataFrame expressions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tableferry.llm.columns import (
    WORD_PATTERN,
    constant_array,
    let,
    find_matches,
    evaluate_once,
    temp_column_name,
    sanitize_text,
    sliding_windows,
    with_struct_fields,
    split_words,
)

# A token is a word or a run of symbols. Case is preserved because all-caps text signals low quality.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. ``min_log_ratio`` is in nats per n-gram."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.4

    def fails(self, metrics: Column) -> Column:
        """Return whether a document has too few words or too many repeated words."""
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )

    def keeps(self, metrics: Column) -> Column:
        """Return whether a document passes the heuristic rules and meets ``min_log_ratio``."""
        return ~self.fails(metrics) & (metrics["log_ratio"] >= self.min_log_ratio)


def fit_log_ratios(
    corpus: DataFrame, buckets: int = 1 << 14, smoothing: float = 4.0
) -> list[float]:
    """Estimate log P(bucket | trusted) - log P(bucket | raw) in a single pass over ``text``.

    ``is_trusted`` and ``is_raw`` assign a row to either corpus or both; null is treated as false.
    Each trusted bucket gets a pseudocount of ``smoothing`` and each raw bucket a proportionally
    scaled one, so an n-gram unseen in both corpora contributes 0. If either corpus has no n-grams,
    all ratios are 0. Each task shuffles at most one row per bucket.
    """
    flag_cols = ("is_trusted", "is_raw")
    tokens = col("token")
    token_pairs = arrays_zip(tokens, F.slice(tokens, 2, size(tokens)).alias("next"))
    bucket_counts = (
        corpus.select(
            *flag_cols,
            evaluate_once(find_matches(sanitize_text(), TOKEN_PATTERN)).alias("token"),
        )
        .select(*flag_cols, inline(token_pairs))
        .select(
            *flag_cols,
            explode(array(*_ngram_buckets(tokens, col("next"), buckets))).alias(
                "bucket"
            ),
        )
        .filter(isnotnull("bucket"))
        .groupBy("bucket")
        .agg(count_if("is_trusted").alias("trusted"), count_if("is_raw").alias("raw"))
        .collect()
    )
    n_trusted = sum(row.trusted for row in bucket_counts)
    n_raw = sum(row.raw for row in bucket_counts)
    log_ratios = [0.0] * buckets
    if n_trusted and n_raw:
        for row in bucket_counts:
            expected = row.raw * n_trusted / n_raw
            log_ratios[row.bucket] = math.log(
                (row.trusted + smoothing) / (expected + smoothing)
            )
    return log_ratios


def evaluate_documents(
    docs: DataFrame, log_ratios: list[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and
      ``SYMBOL_PATTERN`` matches.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by 5-grams that occur more than once in the text.
    - ``log_ratio``: mean log ratio of the document's n-grams, or 0 if it has none.
    - ``base_failed``: too few words or too many repeated words; null and empty texts fail.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at or above the threshold.

    Duplicate rows get the same result. Existing columns with these names are overwritten; all
    others are preserved.
    """
    with_metrics = with_struct_fields(
        docs, let(sanitize_text(), lambda text: _compute_metrics(text, log_ratios))
    )
    metrics = struct("n_words", "n_repeat_words", "log_ratio")
    return with_metrics.withColumns(
        {"base_failed": rules.fails(metrics), "kept": rules.keeps(metrics)}
    )


def drop_rejected(
    docs: DataFrame, log_ratios: list[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, unchanged."""
    metrics_col = temp_column_name()
    with_metrics = docs.withColumn(
        metrics_col,
        evaluate_once(
            let(sanitize_text(), lambda text: _compute_metrics(text, log_ratios))
        ),
    )
    return with_metrics.filter(rules.keeps(col(metrics_col))).drop(metrics_col)


def _compute_metrics(text: Column, log_ratios: list[float]) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            _mean_log_ratio(text, log_ratios).alias("log_ratio"),
        )

    return let(split_words(text), build_metrics)


def _ngram_buckets(
    token: Column, next_token: Column, buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram hash buckets. The bigram bucket is null for the last token."""
    bigram = when(next_token.isNotNull(), F.hash(token, next_token))
    return pmod(F.hash(token), lit(buckets)), pmod(bigram, lit(buckets))


def _mean_log_ratio(text: Column, log_ratios: list[float]) -> Column:
    lookup_table = constant_array(log_ratios)

    def score_ngrams(token: Column, next_token: Column) -> Column:
        unigram, bigram = _ngram_buckets(token, next_token, len(log_ratios))
        return lookup_table[unigram] + coalesce(lookup_table[bigram], lit(0.0))

    def compute_mean(tokens: Column) -> Column:
        scores = zip_with(tokens, F.slice(tokens, 2, size(tokens)), score_ngrams)
        total = aggregate(scores, lit(0.0), lambda acc, score: acc + score)
        return total / greatest(2.0 * size(tokens) - 1, lit(1))

    return let(find_matches(text, TOKEN_PATTERN), compute_mean)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash prefilter rules out most texts and n-grams. The few remaining candidates are compared as
    strings.
    """

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def find_adjacent_duplicates(sorted_items: Column) -> Column:
            return F.filter(
                sorted_items,
                lambda item, i: key(item).isin(
                    key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
                ),
            )

        return let(sort_array(items), find_adjacent_duplicates)

    def extract_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = array_join(F.slice(words, start + 1, REPEAT_NGRAM_SIZE), " ")
        return struct(ngram.alias("run"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        covered_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_NGRAM_SIZE)),
        )
        return aggregate(covered_lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        packed_keys = transform(
            hashes, lambda hash_, start: shiftleft(hash_, 32) + start
        )
        candidates = find_duplicates(packed_keys, lambda packed: shiftright(packed, 32))
        repeated = find_duplicates(
            transform(candidates, extract_ngram), lambda ngram: ngram["run"]
        )
        return when(
            _count_duplicates(hashes) > 0,
            let(sort_array(repeated["start"]), count_covered_words),
        )

    return coalesce(
        let(sliding_windows(words, REPEAT_NGRAM_SIZE, xxhash64), count_from_hashes),
        lit(0),
    )
