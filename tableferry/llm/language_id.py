"""Identify languages using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a binary codeword, and each bit is predicted by a logistic classifier over hashed
byte n-grams. A text is assigned the language whose codeword has the lowest loss, with each bit
weighted by its accuracy on that language (Escalera, Pujol and Radeva, 2010). Prediction requires no
shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, length, substring, xxhash64

from tableferry.llm.batches import (
    flatten_bytes,
    to_binary_array,
    logistic,
    map_text_chunks,
    offsets_to_parent_indices,
    make_struct_array,
)
from tableferry.llm.columns import sanitize_text, with_struct_fields
from tableferry.llm.sampling import balanced_sample

UNDETERMINED_LANGUAGE = "und"

_LETTER_PATTERN = r"\p{L}"
_BUCKET_BITS = 12
_MAX_NGRAM_LENGTH = 3
_TEXTS_PER_CHUNK = 256
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 7
# Each training text is augmented with an excerpt of this length so the model handles short texts.
_EXCERPT_CHARS = 40


@dataclass(frozen=True)
class LanguageClassifier:
    """A +1/-1 codeword per language, the per-bit classifiers, and the decoding weights."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray

    def losses(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each text against each codeword."""
        margins = features @ self.classifiers
        pos_weights, neg_weights = (
            self.bit_weights * (self.codewords == bit) for bit in (1, -1)
        )
        return (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )


def codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix: exhaustive for a few languages, else the best-separated random code."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, max(2 ** (n_languages - 1), 2))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    shape = (n_languages, int(10 * np.log2(n_languages)))
    candidate_codes = (rng.choice([-1, 1], shape) for _ in range(200))
    return min(
        candidate_codes, key=lambda code: np.triu(code @ code.T + shape[1], 1).max()
    )


def fit_language_classifier(
    docs: DataFrame, sample_size: int = 2000
) -> LanguageClassifier:
    """Train on ``text`` and ``lang`` from at most ``sample_size`` rows, balanced across languages.

    Rows with no language or no letters are ignored, and duplicates count once. Allow a few hundred
    rows per language; each row uses about 50 KB of memory during training.
    """
    labelled = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    excerpt = substring("text", (length("text") / 2).cast("int"), _EXCERPT_CHARS)
    sample = (
        balanced_sample(
            labelled.filter(col("text").rlike(_LETTER_PATTERN)), "lang", sample_size
        )
        .select("lang", explode(array("text", excerpt)).alias("text"))
        .select("lang", xxhash64("text").alias("order"), _packed_features(col("text")))
        .toArrow()
        .sort_by([("order", "ascending"), ("lang", "ascending")])
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    packed = flatten_bytes(sample["features"].combine_chunks())[0]
    features = packed.view(np.float16).reshape(-1, 1 << _BUCKET_BITS)
    code_matrix = codewords(len(languages))
    classifiers = _fit_bit_classifiers(features, code_matrix[labels] > 0)

    is_correct = np.sign(features @ classifiers) == code_matrix[labels]
    correct_counts = np.ones(code_matrix.shape)
    np.add.at(correct_counts, labels, is_correct)
    return LanguageClassifier(
        tuple(languages),
        code_matrix,
        classifiers,
        correct_counts / correct_counts.sum(1, keepdims=True),
    )


def identify_language(
    docs: DataFrame, classifier: LanguageClassifier, min_margin: float = 0.25
) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and an ``ambiguous`` flag.

    Only ``text`` is read. A prediction is ambiguous if the two lowest losses differ by less than
    ``min_margin``; ties are broken by language name. If the text is null or has no letters, or the
    classifier has no languages, the result is ``und`` and ambiguous with a score of 0. Duplicate rows
    get the same result. Existing output columns are overwritten and other columns are preserved.
    """
    language_names = pa.array([*classifier.languages, UNDETERMINED_LANGUAGE])

    def predict(texts: pa.Array) -> pa.Array:
        is_classifiable = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            False
        ) & bool(classifier.languages)
        # Pad with two very large losses so a second-best entry exists even with only one language.
        losses = np.pad(
            classifier.losses(_extract_features(texts)),
            ((0, 0), (0, 2)),
            constant_values=1e3,
        )
        loss_gaps = np.sort(losses) - losses.min(axis=1, keepdims=True)
        return make_struct_array(
            lang_pred=language_names.take(
                np.where(
                    is_classifiable, losses.argmin(axis=1), len(classifier.languages)
                )
            ),
            # Codewords differ in about half of their bits, so doubling a loss gap gives log-odds.
            score=is_classifiable / np.exp(-2 * loss_gaps).sum(axis=1),
            ambiguous=~is_classifiable | (loss_gaps[:, 1] < min_margin),
        )

    return_type = "struct<lang_pred: string, score: double, ambiguous: boolean>"
    return with_struct_fields(
        docs,
        map_text_chunks(
            predict, return_type, sanitize_text(), max_rows=_TEXTS_PER_CHUNK
        ),
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), " ", " ")
    data, offsets = flatten_bytes(padded)
    row_offsets = offsets_to_parent_indices(offsets) << _BUCKET_BITS
    total_buckets = len(texts) << _BUCKET_BITS
    ngrams = np.zeros(len(data), np.uint32)
    counts = np.zeros(total_buckets, np.float32)
    for lag in range(_MAX_NGRAM_LENGTH):
        # Texts are space-padded on both sides, so n-grams never include an adjacent text's letters.
        ngrams = ngrams << 8 | np.roll(data, lag)
        counts += np.bincount(
            row_offsets + (ngrams * np.uint32(2654435761) >> 32 - _BUCKET_BITS),
            None,
            total_buckets,
        )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _packed_features(text: Column) -> Column:
    def pack(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts).astype(np.float16)
        return to_binary_array(
            features.tobytes(), np.arange(len(texts) + 1) * features[0].nbytes
        )

    return map_text_chunks(pack, "binary", text, max_rows=_TEXTS_PER_CHUNK).alias(
        "features"
    )


def _fit_bit_classifiers(
    features: np.ndarray, target_bits: np.ndarray, steps: int = 1000
) -> np.ndarray:
    """Fit one logistic regression per bit using mini-batch gradient descent with a fixed seed."""
    weights = np.zeros((features.shape[1], target_bits.shape[1]), np.float32)
    rng = np.random.default_rng(0)
    for step in range(steps if len(features) else 0):
        batch_indices = rng.integers(len(features), size=32)
        inputs = features[batch_indices].astype(np.float32)
        learning_rate = 0.5 * (1 - step / steps)
        weights += learning_rate * (
            inputs.T @ (target_bits[batch_indices] - logistic(inputs @ weights))
        )
    return weights
