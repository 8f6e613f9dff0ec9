"""Row-level reconciliation of source and destination tables.

A *record* is the set of rows sharing a ``(pair_id, record_id)``. Key uniqueness is not enforced,
so a record may have any number of rows. Rows with a null ``record_id`` belong to no record. The
other columns may have any type that Spark can group by.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tableferry.functions.aggregates import sum_if
from tableferry.functions.fingerprints import ROW_HASH, multiset_digest, row_hash
from tableferry.operators.lookup import Lookup
from tableferry.operators.running import with_running_aggregates
from tableferry.operators.sides import (
    SIDES,
    count_sides,
    counts_differ,
    join_sides,
    is_from_side,
    side_counts,
    side_sums,
    union_sides,
)

RECORD_KEY = ("pair_id", "record_id")

_ID_BLOCK_BITS = 16
_SAMPLE_SLOTS = 1_000_000


def filter_keyed_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``record_id``."""
    return df.filter(col("record_id").isNotNull())


def filter_keyless_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a null ``record_id``."""
    return df.filter(col("record_id").isNull())


def value_columns(df: DataFrame) -> list[str]:
    """Return the names of all non-key columns."""
    return [name for name in df.columns if name not in RECORD_KEY]


def diff_rows(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return each distinct row whose source and destination counts differ, with both counts."""
    return count_sides(source, destination, source.columns).filter(counts_differ())


def diff_records(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return each mismatched record with its ``kind``: missing, extra, repeats or changed."""
    hash_counts = (
        _hash_sides(
            filter_keyed_rows(source), filter_keyed_rows(destination), *RECORD_KEY
        )
        .groupBy(*RECORD_KEY, ROW_HASH)
        .agg(*side_counts())
    )
    on_both_sides = least("source_count", "destination_count") > 0
    kind = (
        _when_missing_or_extra()
        .when(col("same_variants"), "repeats")
        .otherwise("changed")
    )
    return (
        hash_counts.groupBy(*RECORD_KEY)
        .agg(
            *side_sums(),
            bool_or(counts_differ()).alias("differs"),
            bool_and(on_both_sides).alias("same_variants"),
        )
        .filter("differs")
        .select(*RECORD_KEY, kind.alias("kind"), "source_count", "destination_count")
    )


def find_changed_records(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return changed records that have exactly one row per side, in the ``join_sides`` schema.

    Changes are detected by hash, and only the affected rows are then read in full.
    """
    changed = (
        _hash_sides(
            filter_keyed_rows(source), filter_keyed_rows(destination), *RECORD_KEY
        )
        .groupBy(*RECORD_KEY)
        .agg(*side_counts(), bit_xor(ROW_HASH).alias("unequal_bits"))
        .filter("source_count = 1 AND destination_count = 1 AND unequal_bits != 0")
    )
    changed_keys = Lookup(changed.select(*RECORD_KEY), *RECORD_KEY)
    changed_dfs = [changed_keys.join(df, "left_semi") for df in (source, destination)]
    return join_sides(*changed_dfs, RECORD_KEY, "inner")


def compare_group_digests(
    source: DataFrame, destination: DataFrame, group_by: str = "date"
) -> DataFrame:
    """Compare the row count and content digest of each group between source and destination.

    Only one row per group and task is shuffled, so this costs little more than scanning the tables.
    """
    verdict = (
        when(counts_differ(), "count_differs")
        .when(_digests_match(), "equal")
        .otherwise("content_differs")
    )
    return _aggregate_digests(source, destination, "pair_id", group_by).select(
        "pair_id",
        group_by,
        "source_count",
        "destination_count",
        verdict.alias("verdict"),
        "source_digest",
        "destination_digest",
    )


def compare_sampled_records(
    source: DataFrame, destination: DataFrame, fraction: float = 0.05
) -> DataFrame:
    """Compare a fraction of records in full, sampled by key hash so both sides use the same keys."""
    bucket = pmod(xxhash64(lit("sample"), *RECORD_KEY), lit(_SAMPLE_SLOTS))
    source, destination = (
        filter_keyed_rows(df).filter(bucket < fraction * _SAMPLE_SLOTS)
        for df in (source, destination)
    )
    verdict = (
        _when_missing_or_extra().when(_digests_match(), "equal").otherwise("different")
    )
    return _aggregate_digests(source, destination, *RECORD_KEY).select(
        *RECORD_KEY, "source_count", "destination_count", verdict.alias("verdict")
    )


def audit_duplicates(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Count each destination's duplicates by key, as inherited from the source or introduced."""
    has_id = col("record_id").isNotNull()
    actual_count = col("destination_count")
    allowed_count = greatest("source_count", lit(1))
    excess_count = when(
        has_id & (actual_count > allowed_count), actual_count - allowed_count
    )
    # Rank by most excess rows, then lowest id, encoded as one number because a struct would make
    # Spark sort all the keys.
    severity = excess_count.cast("decimal(16,0)") * lit(Decimal(2**64)) - col(
        "record_id"
    )
    return (
        count_sides(filter_keyed_rows(source), destination, RECORD_KEY)
        .filter(actual_count > 0)
        .groupBy("pair_id")
        .agg(
            count("record_id").alias("n_keys"),
            count_if(has_id & (actual_count > 1)).alias("repeated_keys"),
            sum_if(has_id, excess_count).alias("introduced_rows"),
            sum_if(has_id, least(actual_count, allowed_count) - 1).alias(
                "inherited_rows"
            ),
            sum_if(~has_id, actual_count).alias("keyless_rows"),
            max_by("record_id", severity).alias("worst_record_id"),
        )
    )


def missing_key_ranges(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Collapse source ids missing from the destination into ranges that contain no copied id.

    This gaps-and-islands problem is first solved within small blocks of the id space. Only the
    resulting islands go through the ordered pass that merges them across blocks.
    """
    ids = (
        count_sides(
            filter_keyed_rows(source), filter_keyed_rows(destination), RECORD_KEY
        )
        .filter(col("source_count") > 0)
        .select(
            "pair_id",
            col("record_id").alias("first_record_id"),
            col("record_id").alias("last_record_id"),
            lit(1).alias("n_keys"),
            col("source_count").alias("n_rows"),
            (col("destination_count") > 0).alias("copied"),
            shiftright("record_id", _ID_BLOCK_BITS).alias("block"),
        )
    )
    range_aggs = [
        F.min("first_record_id").alias("first_record_id"),
        F.max("last_record_id").alias("last_record_id"),
        F.sum("n_keys").alias("n_keys"),
        F.sum("n_rows").alias("n_rows"),
    ]
    is_copied = col("copied")
    block_window = Window.partitionBy("pair_id", "block").orderBy("first_record_id")
    island_id = when(is_copied, count_if(~is_copied).over(block_window)).otherwise(
        count_if(is_copied).over(block_window)
    )
    islands = (
        ids.withColumn("stretch", island_id)
        .groupBy("pair_id", "block", "copied", "stretch")
        .agg(*range_aggs)
        .drop("block", "stretch")
    )
    with_run_ids = with_running_aggregates(
        islands, ["pair_id"], ["first_record_id"], sums={"run": is_copied.cast("int")}
    )
    return (
        with_run_ids.filter(~is_copied)
        .groupBy("pair_id", "run")
        .agg(*range_aggs)
        .drop("run")
    )


def _hash_sides(source: DataFrame, destination: DataFrame, *keys: str) -> DataFrame:
    return union_sides(source, destination).select(
        *keys, "is_source", row_hash(source.columns)
    )


def _aggregate_digests(
    source: DataFrame, destination: DataFrame, *keys: str
) -> DataFrame:
    digests = [
        multiset_digest(is_from_side(side)).alias(f"{side}_digest") for side in SIDES
    ]
    return (
        _hash_sides(source, destination, *keys)
        .groupBy(*keys)
        .agg(*side_counts(), *digests)
    )


def _digests_match() -> Column:
    return col("source_digest") == col("destination_digest")


def _when_missing_or_extra() -> Column:
    """Start a ``when`` chain that labels records present on only one side."""
    is_missing = col("destination_count") == 0
    is_extra = col("source_count") == 0
    return when(is_missing, "missing").when(is_extra, "extra")
