"""Change detection: the rows a load must insert, update or delete in a table of records.

Changes are first detected from keys, timestamps or hashes alone. Only the affected rows are then
read in full, so a load with few changes shuffles almost none of the payload.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    bool_or,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from tableferry.functions.aggregates import max_if
from tableferry.functions.fingerprints import ROW_HASH, row_hash
from tableferry.operators.lookup import Lookup
from tableferry.operators.records import RECORD_KEY, filter_keyed_rows, value_columns
from tableferry.operators.sides import SIDES, count_sides, is_from_side, union_sides

UPDATE_TIME_COLUMN = "updated_at"

_COPIES_PER_CHUNK = 10_000


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest row per record key, breaking ties by greatest values. Nulls sort lowest."""
    tiebreakers = [name for name in value_columns(df) if name != UPDATE_TIME_COLUMN]
    return (
        filter_keyed_rows(df)
        .groupBy(*RECORD_KEY)
        .agg(F.max(struct(UPDATE_TIME_COLUMN, *tiebreakers)).alias("newest"))
        .select(
            *[name if name in RECORD_KEY else f"newest.{name}" for name in df.columns]
        )
    )


def find_missing_keys(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return the source keys that are missing from the destination."""
    return (
        union_sides(filter_keyed_rows(source), filter_keyed_rows(destination))
        .groupBy(*RECORD_KEY)
        .agg(bool_and(is_from_side("source")).alias("absent"))
        .filter("absent")
        .drop("absent")
    )


def find_missing_keys_and_pairs(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return the result of ``find_missing_keys`` plus every source pair, in a single scan.

    A pair's remaining source rows collapse to one key with a null ``record_id``, which never
    matches in a join.
    """
    is_source = is_from_side("source")
    return (
        union_sides(source, filter_keyed_rows(destination))
        .groupBy(*RECORD_KEY)
        .agg(bool_and(is_source).alias("absent"), bool_or(is_source).alias("offered"))
        .filter("offered")
        .selectExpr("pair_id", "IF(absent, record_id, NULL) AS record_id")
        .distinct()
    )


def find_new_or_updated_keys(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return the keys to upsert: missing from the destination or updated later in the source.

    A null update time is treated as the earliest.
    """
    source_time, destination_time = (
        max_if(is_from_side(side), UPDATE_TIME_COLUMN) for side in SIDES
    )
    is_newer = (source_time > destination_time) | (
        source_time.isNotNull() & destination_time.isNull()
    )
    return (
        union_sides(filter_keyed_rows(source), filter_keyed_rows(destination))
        .groupBy(*RECORD_KEY)
        .agg((bool_and(is_from_side("source")) | is_newer).alias("due"))
        .filter("due")
        .drop("due")
    )


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add a hash of the whole row that is independent of column order."""
    return df.select("*", row_hash(sorted(df.columns)))


def find_excess_duplicates(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Find duplicate rows that occur more often in the destination than in the source.

    Each is returned once, with the number of copies to keep (``n_kept``) and remove
    (``n_surplus``). Hashes only select the candidates, which are then counted by their values.
    """
    hash_counts = with_row_hash(destination).groupBy(ROW_HASH).count()
    duplicates = Lookup(hash_counts.filter("count > 1").select(ROW_HASH), ROW_HASH)
    candidates = [
        duplicates.join(with_row_hash(df), "left_semi") for df in (source, destination)
    ]
    keep_count = greatest("source_count", lit(1))
    excess_count = col("destination_count") - keep_count
    return (
        count_sides(*candidates, destination.columns)
        .filter(excess_count > 0)
        .select(
            *destination.columns,
            keep_count.alias("n_kept"),
            excess_count.alias("n_surplus"),
        )
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column.

    Rows with very high counts are first split into chunks and repartitioned to avoid skew.
    """
    count = col(count_column)
    chunk_start = explode(sequence(lit(0), count - 1, lit(_COPIES_PER_CHUNK)))
    chunks = (
        df.filter(count > _COPIES_PER_CHUNK)
        .withColumn("_start", chunk_start)
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_start", *df.columns
        )
        .withColumn(count_column, least(count - col("_start"), lit(_COPIES_PER_CHUNK)))
        .drop("_start")
    )
    return (
        df.filter(count.between(1, _COPIES_PER_CHUNK))
        .unionByName(chunks)
        .withColumn(count_column, explode(array_repeat(lit(0), count.cast("int"))))
        .drop(count_column)
    )
