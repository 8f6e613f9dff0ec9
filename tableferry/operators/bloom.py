"""Blocked Bloom filters stored as DataFrames, with one row per 512-bit block.

A key sets one bit in each of the eight words of one block (Putze, Sanders and Singler, "Cache-,
hash- and space-efficient Bloom filters", 2007). A filter is therefore built with an aggregation
and probed with a join, and can be of any size. The false positive rate is about 0.1% at 16 bits
per key and about one in three at 4 bits per key.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

BLOCK_COLUMN = "bloom_block"
BLOCK_BITS = 512

_HASH_COLUMN = "bloom_hash"
# Each word uses a different six bits of the hash to select the key's bit position.
_WORD_MASK_EXPRS = {
    f"bloom_word_{n}": f"shiftleft(1L, int(shiftright({_HASH_COLUMN}, {6 * n}) & 63))"
    for n in range(BLOCK_BITS // 64)
}


def required_blocks(n_keys: int, bits_per_key: int = 16) -> int:
    """Return the number of blocks needed to allocate ``bits_per_key`` bits to each key."""
    return n_keys * bits_per_key // BLOCK_BITS + 1


@dataclass(frozen=True)
class BloomLayout:
    """Maps keys to a filter's ``n_blocks`` blocks. ``key_hash`` is a 64-bit hash of the key."""

    key_hash: Column
    n_blocks: int

    def place(self, df: DataFrame) -> DataFrame:
        """Add each row's key hash and block index (``BLOCK_COLUMN``)."""
        block = pmod(xxhash64(_HASH_COLUMN), lit(self.n_blocks))
        return df.withColumn(_HASH_COLUMN, self.key_hash).withColumn(
            BLOCK_COLUMN, block
        )

    def build(self, df: DataFrame) -> DataFrame:
        """Build a filter from the keys in ``df``, with one row of words per non-empty block."""
        words = [
            expr(f"bit_or({mask}) AS {word}") for word, mask in _WORD_MASK_EXPRS.items()
        ]
        return self.place(df).groupBy(BLOCK_COLUMN).agg(*words)


def might_contain() -> Column:
    """Return a predicate that is false if the key is definitely absent from the filter.

    Expects the output of ``BloomLayout.place``, left-joined to a filter on ``BLOCK_COLUMN``.
    """
    checks = [
        f"(coalesce({word}, 0) & {mask}) != 0"
        for word, mask in _WORD_MASK_EXPRS.items()
    ]
    return expr(" AND ".join(checks))
