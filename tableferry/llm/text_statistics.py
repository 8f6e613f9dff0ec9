"""Language-agnostic document statistics for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from tableferry.llm.batches import flatten_bytes, offsets_to_parent_indices, split_words

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*<>\\^_`{|}~",
}
STATISTICS = (
    "words",
    "word_length",
    *_BYTE_CLASSES,
    "short_words",
    "repeated_words",
    "doubled_words",
    "repeated_pairs",
)

_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _number, _characters in enumerate(_BYTE_CLASSES.values(), start=1):
    _BYTE_TO_CLASS[list(_characters.encode())] = _number


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, transformed to be approximately Gaussian.

    Counts and lengths are log-transformed. Proportions use the variance-stabilising arcsine square
    root transform, with pseudocounts in the denominator to reduce noise on very short texts.
    """
    n_texts = len(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    data, byte_offsets = flatten_bytes(texts)
    bin_indices = (
        offsets_to_parent_indices(byte_offsets) * n_classes + _BYTE_TO_CLASS[data]
    )
    class_counts = np.bincount(bin_indices, None, n_texts * n_classes).reshape(
        n_texts, -1
    )[:, 1:]

    words, offsets = split_words(texts)
    text_indices = offsets_to_parent_indices(offsets)
    n_words = np.diff(offsets)
    lengths = np.diff(flatten_bytes(words)[1])
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    # Re-encode by (text, word) so that codes match only for the same word in the same text.
    codes, is_repeat = _factorize(text_indices << 32 | codes)
    has_previous = np.diff(text_indices, prepend=-1) == 0
    _, is_repeated_bigram = _factorize(
        np.where(has_previous, np.roll(codes, 1), -1) << 32 | codes
    )
    is_consecutive_repeat = has_previous & (codes == np.roll(codes, 1))
    flags = (lengths <= 3, is_repeat, is_consecutive_repeat, is_repeated_bigram)
    flag_counts = np.column_stack(
        [np.bincount(text_indices[flag], None, n_texts) for flag in flags]
    )

    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((np.bincount(text_indices, lengths, n_texts) + 25) / (n_words + 5)),
            np.arcsin(np.sqrt(class_counts / (np.diff(byte_offsets)[:, None] + 25))),
            np.arcsin(np.sqrt(flag_counts / (n_words[:, None] + 5))),
        ]
    )


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes in order of first appearance, and a mask of previously seen keys."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
