"""Hash fingerprints for rows and multisets of rows.

Comparisons can shuffle 8 bytes per row, or one digest per group, instead of full rows. Only
fingerprints with the same key are compared, so the probability of missing a difference is about
2^-63 regardless of table size. They do not protect against adversarial collisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    isnull,
    md5,
    shiftright,
    when,
    xxhash64,
)

ROW_HASH = "row_hash"

# Hashes are summed in segments of this width, so a bigint can sum four trillion without overflow.
_HASH_SEGMENT_BITS = 21


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns, aliased as ``ROW_HASH``.

    ``xxhash64`` skips nulls, so each value is preceded by a null flag.
    """
    hash_inputs = [part for name in columns for part in (isnull(name), name)]
    return xxhash64(*hash_inputs).alias(ROW_HASH)


def multiset_digest(condition: Column) -> Column:
    """Aggregate the ``row_hash`` of matching rows into 32 hex digits, or null if none match.

    Hashes are summed, so the digest is order-independent and duplicate rows do not cancel out.
    """
    hashes = when(condition, col(ROW_HASH))
    mask = (1 << _HASH_SEGMENT_BITS) - 1
    sums = [
        F.sum(shiftright(hashes, n * _HASH_SEGMENT_BITS).bitwiseAND(mask))
        for n in range(3)
    ]
    row_count = count_if(condition)
    return when(row_count > 0, md5(concat_ws(":", row_count, *sums)))
