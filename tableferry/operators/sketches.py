"""Approximate comparisons that shuffle compact sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bool_or,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    when,
    xxhash64,
)

from tableferry.operators import bloom
from tableferry.operators.lookup import Lookup
from tableferry.operators.records import RECORD_KEY, filter_keyed_rows
from tableferry.operators.sides import SIDES, is_from_side, union_sides


def estimate_distinct_keys(
    source: DataFrame, destination: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Count each pair's keyed rows exactly and estimate its distinct ids, per side and combined.

    The estimates come from HyperLogLog sketches; 13 bits give a standard error of about 1.2%.
    """
    ids = {side: when(is_from_side(side), col("record_id")) for side in SIDES}
    sketches = {side: hll_sketch_agg(ids[side], precision_bits) for side in SIDES}
    return (
        union_sides(source, destination)
        .groupBy("pair_id")
        .agg(
            *[count(ids[side]).alias(f"{side}_count") for side in SIDES],
            *[
                hll_sketch_estimate(sketches[side]).alias(f"{side}_keys")
                for side in SIDES
            ],
            hll_sketch_estimate(hll_union(*sketches.values())).alias("union_keys"),
        )
    )


def estimate_quantiles(
    source: DataFrame,
    destination: DataFrame,
    column: str = "amount",
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    sketch_size: int = 1024,
) -> DataFrame:
    """Estimate percentiles of a decimal column (precision up to 18) on both sides of each pair.

    KLL sketches of the default size have a rank error of at most about 0.3%. Decimals are stored as
    unscaled integers, so every result is an actual input value, which doubles cannot guarantee.
    """
    decimal_type = source.schema[column].dataType
    scale_factor = 10**decimal_type.scale
    unscaled = (col(column) * scale_factor).cast("bigint")
    ranks = array(*[lit(percentile / 100) for percentile in percentiles])

    def aggregate_quantiles(side: str) -> Column:
        sketch = kll_sketch_agg_bigint(when(is_from_side(side), unscaled), sketch_size)
        return when(
            bool_or(is_from_side(side)), kll_sketch_get_quantile_bigint(sketch, ranks)
        )

    def extract_quantile(side: str) -> Column:
        return (get(side, "index").cast("decimal(19,0)") / scale_factor).cast(
            decimal_type
        )

    return (
        union_sides(source, destination)
        .filter(isnotnull(column))
        .groupBy("pair_id")
        .agg(
            *[count_if(is_from_side(side)).alias(f"{side}_n") for side in SIDES],
            *[aggregate_quantiles(side).alias(side) for side in SIDES],
        )
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .select(
            "pair_id",
            "percent",
            "source_n",
            "destination_n",
            *[extract_quantile(side).alias(f"{side}_{column}") for side in SIDES],
        )
    )


def build_key_bloom_filter(df: DataFrame, bits_per_key: int = 16) -> DataFrame:
    """Build a Bloom filter of the record keys as a DataFrame, with its size in ``n_blocks``."""
    keyed_rows = filter_keyed_rows(df)
    (n_keys,) = keyed_rows.agg(approx_count_distinct(xxhash64(*RECORD_KEY))).first()
    n_blocks = bloom.required_blocks(n_keys, bits_per_key)
    return (
        _layout(n_blocks)
        .build(keyed_rows)
        .withColumn("n_blocks", lit(n_blocks).cast("bigint"))
    )


def find_keys_not_in_bloom_filter(
    bloom_filter: DataFrame, source: DataFrame
) -> DataFrame:
    """Count rows per source key definitely absent from a ``build_key_bloom_filter`` result."""
    first_block = bloom_filter.select("n_blocks").first()
    layout = _layout(first_block.n_blocks if first_block else 1)
    return (
        Lookup(bloom_filter.drop("n_blocks"), bloom.BLOCK_COLUMN)
        .join(layout.place(filter_keyed_rows(source)), "left")
        .filter(~bloom.might_contain())
        .groupBy(*RECORD_KEY)
        .agg(count("*").alias("source_count"))
    )


def _layout(n_blocks: int) -> bloom.BloomLayout:
    return bloom.BloomLayout(xxhash64(*RECORD_KEY), n_blocks)
