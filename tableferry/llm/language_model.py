"""Score texts with a log-bilinear language model trained on the full corpus.

Each text is tokenized into ASCII-lowercased words followed by one end token. All training tokens
are counted in a table that grows with the corpus. The network predicts over a bounded vocabulary
of *symbols*: a frequent word has its own symbol, and any other word maps to its *shape*, a hash
bucket of its first and last byte. A symbol's probability is split among its words by count:

    P(word | context) = P(symbol | context) * (count + 1) / mass of the symbol

A symbol's mass is the sum of count + 1 over its words. Each shape reserves one extra count for
out-of-vocabulary words, so the probabilities sum to one in every context.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tableferry.llm.batches import (
    VECTOR_PART_SCHEMA,
    SMALL_BATCH_CONF,
    flatten_bytes,
    sizes_to_offsets,
    map_text_chunks,
    make_struct_array,
    sum_vectors,
    text_chunks,
    split_vector,
    split_words,
)
from tableferry.llm.columns import temp_column_name, sanitize_text
from tableferry.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from tableferry.session import apply_default_settings
from tableferry.sources.workspace import materialize, materialize_and_measure

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""

_CHUNK_BYTES = 2 << 20
_COUNTS_PER_TASK = 1 << 20
_MAX_COMMON_WORD_LENGTH = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    Texts are hashed into ``rounds`` shards. In each round, every task trains on its partition of
    one shard and the task models are averaged (McDonald, Hall and Mann, 2010). Counts for the top
    ``common_words`` are sent to every task and the rest are joined; this does not affect scores.
    """

    context_words: int = 1024
    predicted_words: int = 4096
    shapes: int = 1024
    dimensions: int = 15
    noise_samples: int = 8
    learning_rate: float = 0.3
    batch_size: int = 4096
    rounds: int = 3
    common_words: int = 1 << 17


@dataclass(frozen=True)
class Lexicon:
    """Token-to-symbol vocabulary: the end token, then the top words by descending count."""

    words: pa.Array
    counts: np.ndarray
    training: TrainingConfig

    def read(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Tokenize texts and return symbol trigrams, ranks, text offsets and unranked words."""
        words, offsets = split_words(pc.ascii_lower(texts))
        ranks = pc.index_in(words, self.words)
        unranked_words = words.filter(ranks.is_null())
        ranks = np.insert(ranks.fill_null(-1).to_numpy(), offsets[1:], 0)
        shapes = np.insert(
            _hash_word_shapes(words, self.training.shapes), offsets[1:], 0
        )

        def to_symbols(n_words: int) -> np.ndarray:
            return np.where(
                (ranks >= 0) & (ranks < n_words), self.training.shapes + ranks, shapes
            )

        # Left-pad each text with end tokens so context never leaks from the previous text.
        prev1 = np.roll(to_symbols(self.training.context_words), 1)
        end_symbol = self.training.shapes
        prev2 = np.where(prev1 == end_symbol, end_symbol, np.roll(prev1, 1))
        trigrams = np.stack([prev2, prev1, to_symbols(self.training.predicted_words)])
        return trigrams, ranks, offsets + np.arange(len(offsets)), unranked_words


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its token count table (``word, shape, count``) and corpus totals."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    masses: np.ndarray
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on the ``text`` column. Duplicate rows all count, and the input may be empty."""
    apply_default_settings(docs.sparkSession, SMALL_BATCH_CONF)
    texts = docs.select(sanitize_text().alias("text"))
    counts, totals = materialize_and_measure(
        _count_tokens(texts, config.shapes),
        tokens=coalesce(F.sum("count"), lit(0)),
        distinct=count("*"),
        ends=coalesce(F.sum(when(col("word") == END_TOKEN, col("count"))), lit(0)),
    )
    lexicon = _build_lexicon(counts, totals["tokens"], totals["ends"], config)
    masses = _compute_symbol_masses(counts, lexicon)
    n_contexts = config.shapes + min(config.context_words, len(lexicon.words))
    network = LogBilinear.untrained(
        n_contexts, masses / masses.sum(), config.dimensions
    )
    for shard_id in range(config.rounds):
        shard = texts.filter(pmod(xxhash64("text"), lit(config.rounds)) == shard_id)
        network = _train_round(shard, lexicon, network, shard_id)
    return LanguageModel(
        counts, totals["tokens"], totals["distinct"], lexicon, masses, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, dropping ``text`` and adding or overwriting the following columns.

    - ``n_tokens``, ``n_known``: the number of tokens, and how many were seen in training.
    - ``score``: log10 probability of the text under the model.
    - ``base_score``: log10 probability under a unigram baseline with add-one smoothing.

    A null or empty text has only the end token. Rows are scored independently, regardless of id.
    Only uncommon words are shuffled; adaptive query execution handles any skew among them.
    """
    apply_default_settings(docs.sparkSession, SMALL_BATCH_CONF)
    lexicon = model.lexicon
    network = model.network
    log_masses = np.log(model.masses)
    log_normalisers = network.log_normalisers()

    def score_batch(texts: pa.Array) -> pa.Array:
        trigrams, ranks, offsets, unranked_words = lexicon.read(texts)
        counts = np.where(ranks >= 0, lexicon.counts[ranks], 0)
        log_prob_per_count = (
            network.log_probabilities(trigrams, log_normalisers)
            - log_masses[trigrams[2]]
        )
        return make_struct_array(
            n_tokens=np.diff(offsets),
            n_known=np.diff(sizes_to_offsets(counts > 0)[offsets]),
            log_counts=np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
            log_shares=np.add.reduceat(log_prob_per_count, offsets[:-1]) / math.log(10),
            uncommon=pa.ListArray.from_arrays(
                sizes_to_offsets(ranks < 0)[offsets], unranked_words
            ),
        )

    return_type = (
        "struct<n_tokens: bigint, n_known: bigint, log_counts: double, log_shares: double, "
        "uncommon: array<string>>"
    )
    row_id_col = temp_column_name()
    partial_col = temp_column_name()
    uncommon_col = temp_column_name()
    partial_scores = map_text_chunks(
        score_batch, return_type, sanitize_text(), max_bytes=_CHUNK_BYTES
    )
    scored = materialize(
        docs.withColumns(
            {partial_col: partial_scores, row_id_col: monotonically_increasing_id()}
        ).drop("text")
    )
    aggregates = struct(
        count("*").alias("n_known"), F.sum(log10(col("count") + 1)).alias("log_counts")
    )
    uncommon_stats = (
        scored.select(row_id_col, explode(col(partial_col)["uncommon"]).alias("word"))
        .join(model.counts, "word")
        .groupBy(row_id_col)
        .agg(aggregates.alias(uncommon_col))
    )

    def sum_field(name: str) -> Column:
        return col(partial_col)[name] + coalesce(col(uncommon_col)[name], lit(0))

    n_tokens = col(partial_col)["n_tokens"]
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    output_cols = {
        "n_tokens": n_tokens,
        "n_known": sum_field("n_known"),
        "base_score": sum_field("log_counts") - n_tokens * log_total,
        "score": sum_field("log_counts") + col(partial_col)["log_shares"],
    }
    return (
        scored.join(uncommon_stats, row_id_col, "left")
        .withColumns(output_cols)
        .drop(row_id_col, partial_col, uncommon_col)
    )


def _hash_word_shapes(words: pa.Array, n_shapes: int) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    boundary_bytes = data[offsets[:-1]].astype(np.uint32) << 8 | data[offsets[1:] - 1]
    return ((boundary_bytes * np.uint32(2654435761) >> 16) % n_shapes).astype(np.int32)


def _count_tokens(texts: DataFrame, n_shapes: int) -> DataFrame:
    """Count tokens, pre-aggregating in each task with bounded memory before the shuffle."""

    def merge_counts(partial_counts: list[pa.StructArray]) -> pa.RecordBatch:
        table = pa.Table.from_struct_array(pa.concat_arrays(partial_counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        words = sums["values"].combine_chunks()
        counts = sums["counts_sum"].combine_chunks()
        return pa.record_batch(
            {
                "word": words,
                "shape": _hash_word_shapes(words, n_shapes),
                "count": counts,
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts, n_texts = [], 0
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            n_texts += len(chunk)
            partial_counts.append(
                split_words(pc.ascii_lower(chunk["text"]))[0].value_counts()
            )
            if sum(map(len, partial_counts)) > _COUNTS_PER_TASK:
                yield merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield merge_counts(partial_counts)
        if n_texts:
            yield pa.record_batch(
                {"word": [END_TOKEN], "shape": np.int32([-1]), "count": [n_texts]}
            )

    return (
        texts.mapInArrow(count_partition, "word string, shape int, count bigint")
        .groupBy("word")
        .agg(F.max("shape").alias("shape"), F.sum("count").alias("count"))
    )


def _build_lexicon(
    counts: DataFrame, n_tokens: int, n_end_tokens: int, config: TrainingConfig
) -> Lexicon:
    """Collect the most frequent words. A minimum count bounds the sort for any vocabulary size."""
    limit = max(config.common_words, config.predicted_words, config.context_words)
    top_words = (
        counts.filter(col("count") * 64 * limit >= n_tokens)
        .filter(octet_length("word").between(1, _MAX_COMMON_WORD_LENGTH))
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )
    words = pa.concat_arrays(
        [pa.array([END_TOKEN]), *top_words["word"].cast(pa.string()).chunks]
    )
    return Lexicon(
        words, np.append(n_end_tokens, top_words["count"].to_numpy()), config
    )


def _compute_symbol_masses(counts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    n_shapes = lexicon.training.shapes
    n_words = lexicon.training.predicted_words
    word_masses = lexicon.counts[:n_words] + 1
    shape_masses = np.ones(n_shapes, np.int64)
    shape_totals = (
        counts.filter("shape >= 0").groupBy("shape").agg(F.sum(col("count") + 1))
    )
    for shape, mass in shape_totals.collect():
        shape_masses[shape] += mass
    np.subtract.at(
        shape_masses,
        _hash_word_shapes(lexicon.words[1:n_words], n_shapes),
        word_masses[1:],
    )
    return np.concatenate([shape_masses, word_masses])


def _train_round(
    texts: DataFrame, lexicon: Lexicon, network: LogBilinear, shard_id: int
) -> LogBilinear:
    """Train one model per partition and return their average, weighted by token count."""
    config = lexicon.training

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed = TaskContext.get().partitionId() * config.rounds + shard_id
        n_tokens = 0
        trainer = NoiseContrastiveTrainer(
            network, config.noise_samples, config.learning_rate, seed
        )
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            trigrams = lexicon.read(chunk["text"])[0]
            trainer.learn(trigrams, config.batch_size)
            n_tokens += trigrams.shape[1]
        if n_tokens:
            yield split_vector(np.append(trainer.model.vectors, 1.0) * n_tokens)

    weighted_sums = sum_vectors(
        texts.mapInArrow(train_partition, VECTOR_PART_SCHEMA), network.vectors.size + 1
    )
    if not weighted_sums[-1]:
        return network
    vectors = (weighted_sums[:-1] / weighted_sums[-1]).reshape(network.vectors.shape)
    return LogBilinear(vectors.astype(np.float32), network.noise)
