"""b-bit MinHash sketches of sets of word shingles (Li and König, 2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tableferry.llm.batches import make_struct_array, split_words

SKETCH_SCHEMA = "struct<n_shingles: bigint, fingerprint: binary, signature: binary, bands: array<bigint>>"

_SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash sketching and comparison for a given similarity threshold.

    Documents match if their shingle sets have a Jaccard similarity of at least ``min_percent``.
    A match is missed if the pair shares no LSH band or is underestimated by ``margin`` standard
    errors. With the defaults, this false negative rate is below 3e-6 at the threshold, and 1e-8
    at 80 percent similarity.
    """

    shingle_words: int = 5
    min_percent: int = 75
    hashes: int = 512
    bits: int = 2
    bands: int = 48
    band_rows: int = 5
    margin: float = 5.0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature a multiple of 64 bits"
            )
        if self.bands * self.band_rows > self.hashes:
            raise ValueError("the bands need more hashes than there are")

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the shingle set. Words too few to fill a shingle form a single shorter one."""
        words = text.lower().split()
        starts = range(max(len(words) - self.shingle_words + 1, bool(words)))
        return {
            b" ".join(words[start : start + self.shingle_words]) for start in starts
        }

    def are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the exact Jaccard similarity meets the threshold."""
        n_shared = len(left & right)
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct for each text.

        Identical shingle sets have the same fingerprint; an empty set has a null fingerprint.
        """
        shingle_sets = self._shingle_hashes(texts)
        multipliers = (
            _mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minima = np.full(
            (len(shingle_sets), self.hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for doc_minima, hashes in zip(minima, shingle_sets):
            for start in range(0, len(hashes), _SHINGLES_PER_STEP):
                chunk = hashes[start : start + _SHINGLES_PER_STEP, None].astype(
                    np.uint32
                )
                np.minimum(
                    doc_minima, (chunk * multipliers).min(axis=0), out=doc_minima
                )
        # Mix the minima first, because a product's low bits depend only weakly on its multiplier.
        minima = _mix64(minima.astype(np.uint64))

        low_bits = (minima & (1 << self.bits) - 1).reshape(
            len(shingle_sets), -1, 64 // self.bits
        )
        signatures = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )
        band_keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            band_keys = _mix64(
                band_keys + minima[:, row * self.bands : (row + 1) * self.bands]
            )
        fingerprints = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in shingle_sets
        ]
        return make_struct_array(
            n_shingles=[len(hashes) for hashes in shingle_sets],
            fingerprint=pa.array(fingerprints, pa.binary()),
            signature=[signature.tobytes() for signature in signatures],
            bands=pa.array(list(band_keys.view(np.int64))),
        )

    def hashed_shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's full shingle set as a list of 64-bit hashes."""
        shingle_sets = [hashes.view(np.int64) for hashes in self._shingle_hashes(texts)]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    def estimates(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between a packed signature and each of ``others``.

        Counts the differing b-bit fields, then corrects for chance collisions in the low bits.
        """
        diff_bits = signature ^ others
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1 - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1) / self.hashes
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity that qualifies a pair for exact comparison."""
        threshold = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_rate = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_rate * (1 - match_rate) / self.hashes) / (
            1 - collision_prob
        )
        return threshold - self.margin * std_error

    def _shingle_hashes(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's shingles."""
        words, offsets = split_words(pc.ascii_lower(texts))
        encoded = words.cast(pa.binary()).dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        # Right-pad each text with zeros so that a short text still fills one shingle.
        width = self.shingle_words
        padded = np.insert(
            word_hashes[encoded.indices.to_numpy()], np.repeat(offsets[1:], width), 0
        )
        hashes = padded
        for step in range(1, width):
            hashes = _mix64(hashes[:-1]) + padded[step:]
        hashes, n_words = _mix64(hashes), np.diff(offsets)
        starts = offsets[:-1] + width * np.arange(len(texts))
        stops = starts + np.maximum(n_words - width + 1, n_words > 0)
        return [
            _sorted_distinct(hashes[start:stop]) for start, stop in zip(starts, stops)
        ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
