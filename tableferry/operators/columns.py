"""Column-level checks between source and destination."""

import operator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    pandas_udf,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tableferry.functions.ordinals import from_ordinal, has_ordinal, to_ordinal
from tableferry.functions.times import floor_to_second, format_micros
from tableferry.operators.records import RECORD_KEY, find_changed_records, value_columns
from tableferry.operators.sides import SIDES, side_counts, union_sides

_PROFILE_METRICS = ("nulls", "distinct", "min", "max")


def count_mismatch_causes(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Count mismatched cells by pair, column and likely cause.

    Only records with exactly one row on each side are compared. The first matching cause is used:
    null_at_source, null_at_destination, spaces, unicode_form, case, precision or other.
    """
    names = value_columns(source)
    mismatches = array_compact(
        array(*[_cell_mismatch(source.schema[name]) for name in names])
    )
    text_cause = pandas_udf(_classify_text_mismatch, StringType())(
        "source_text", "destination_text"
    )
    return (
        find_changed_records(source, destination)
        .select(*RECORD_KEY, inline(mismatches))
        .withColumn("cause", coalesce("cause", text_cause, lit("other")))
        .groupBy("pair_id", "column_name", "cause")
        .agg(
            F.count("*").alias("n_records"), F.min("record_id").alias("first_record_id")
        )
    )


def _cell_mismatch(field: StructField) -> Column:
    """Return a struct describing the mismatch, or null if the values are equal.

    The struct holds the cause if known, or the two strings for ``_classify_text_mismatch``.
    """
    before, after = (col(f"{side}_{field.name}") for side in SIDES)
    is_text = isinstance(field.dataType, StringType)
    cause = when(before.isNull(), "null_at_source").when(
        after.isNull(), "null_at_destination"
    )
    if is_text:
        cause = cause.when(trim(before) == trim(after), "spaces")
    if _is_timestamp_type(field.dataType):
        cause = cause.when(
            floor_to_second(before) == floor_to_second(after), "precision"
        )
    needs_text_check = lit(is_text) & cause.isNull()
    mismatch = struct(
        lit(field.name).alias("column_name"),
        cause.alias("cause"),
        when(needs_text_check, before.cast("string")).alias("source_text"),
        when(needs_text_check, after.cast("string")).alias("destination_text"),
    )
    return when(~before.eqNullSafe(after), mismatch)


def _classify_text_mismatch(before: pd.Series, after: pd.Series) -> pd.Series:
    """Detect case and Unicode form mismatches in pandas, as Spark lacks Unicode normalization."""
    cause = pd.Series(None, index=before.index, dtype=object)
    cause[before.notna() & (before.str.lower() == after.str.lower())] = "case"
    same_in_nfc = before.str.normalize("NFC") == after.str.normalize("NFC")
    cause[before.notna() & same_in_nfc] = "unicode_form"
    return cause


def compare_profiles(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Compare each column's null count, exact distinct count, min and max between the two sides.

    Each side is scanned once, regardless of its number of columns. A task holds one row per
    distinct column value, and null slots in that row also use memory. Exact numerics, dates and
    times therefore share one slot, encoded as ordinals. Other values use one slot per data type.
    Both representations preserve sort order.
    """
    combined = union_sides(source, destination)
    fields = [combined.schema[name] for name in source.columns if name != "pair_id"]
    slot_types = dict.fromkeys(map(_slot_type, fields))
    slots = {data_type: f"slot_{n}" for n, data_type in enumerate(slot_types)}
    cells = array(
        *[_slotted_cell(index, field, slots) for index, field in enumerate(fields)]
    )
    metrics = {
        f"{side}_{name}": _profile_metric(name, side, fields, slots)
        for name in _PROFILE_METRICS
        for side in SIDES
    }
    column_name = lit([field.name for field in fields])[col("place")].alias(
        "column_name"
    )
    match_sql = " AND ".join(
        f"source_{name} <=> destination_{name}" for name in _PROFILE_METRICS
    )
    return (
        combined.select("pair_id", "is_source", inline(cells))
        .groupBy("pair_id", "place", *slots.values())
        .agg(*side_counts())
        .groupBy("pair_id", "place")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select("pair_id", column_name, *metrics, expr(match_sql).alias("is_match"))
    )


def _slot_type(field: StructField) -> DataType:
    return LongType() if has_ordinal(field.dataType) else field.dataType


def _slotted_cell(index: int, field: StructField, slots: dict[DataType, str]) -> Column:
    value = col(field.name)
    if has_ordinal(field.dataType):
        value = to_ordinal(value, field.dataType)
    values = [
        (value if data_type == _slot_type(field) else lit(None).cast(data_type)).alias(
            slot
        )
        for data_type, slot in slots.items()
    ]
    return struct(lit(index).alias("place"), *values)


def _profile_metric(
    name: str, side: str, fields: list[StructField], slots: dict[DataType, str]
) -> Column:
    """Build the aggregate for one metric from a column's value counts on the given side."""
    count = col(f"{side}_count")
    is_null = reduce(operator.and_, map(isnull, slots.values()))
    if name == "nulls":
        return F.sum(when(is_null, count).otherwise(0))
    if name == "distinct":
        return count_if((count > 0) & ~is_null)
    agg_func = F.min if name == "min" else F.max

    def aggregate_as_string(field: StructField) -> Column:
        value = agg_func(when(count > 0, col(slots[_slot_type(field)])))
        if has_ordinal(field.dataType):
            value = from_ordinal(value, field.dataType)
        return _format_value(value, field.dataType)

    return coalesce(
        *[
            when(col("place") == i, aggregate_as_string(field))
            for i, field in enumerate(fields)
        ]
    )


def _format_value(value: Column, data_type: DataType) -> Column:
    return (
        format_micros(value) if _is_timestamp_type(data_type) else value.cast("string")
    )


def _is_timestamp_type(data_type: DataType) -> bool:
    return isinstance(data_type, (TimestampNTZType, TimestampType))
