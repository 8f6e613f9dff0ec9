"""Reversible, order-preserving bigint encoding for exact numerics, dates and timestamps."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, lit, unix_date
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

_BIGINT_DIGITS = 18
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def has_ordinal(data_type: DataType) -> bool:
    """Return whether ``to_ordinal`` can map every value of the type to a distinct bigint."""
    if isinstance(data_type, DecimalType):
        return data_type.precision <= _BIGINT_DIGITS
    return isinstance(data_type, (IntegralType, DateType, TimestampNTZType))


def to_ordinal(value: Column, data_type: DataType) -> Column:
    """Encode a value in its type's smallest unit, e.g. cents, epoch days or epoch microseconds."""
    if isinstance(data_type, DecimalType):
        value = value * lit(Decimal(10) ** data_type.scale)
    elif isinstance(data_type, DateType):
        value = unix_date(value)
    elif isinstance(data_type, TimestampNTZType):
        # unix_micros uses the session time zone, so timestamps around a DST change would collide.
        value = (value - expr(_EPOCH)).cast("decimal(19,6)") * 1_000_000
    return value.cast("bigint")


def from_ordinal(ordinal: Column, data_type: DataType) -> Column:
    """Decode an ordinal back to ``data_type``. Inverse of ``to_ordinal``."""
    if isinstance(data_type, DecimalType):
        unit = lit(Decimal(1).scaleb(-data_type.scale))
        return (ordinal.cast(DecimalType(_BIGINT_DIGITS)) * unit).cast(data_type)
    if isinstance(data_type, DateType):
        return date_from_unix_date(ordinal.cast("int"))
    if isinstance(data_type, TimestampNTZType):
        return expr(_EPOCH) + expr(_MICROSECOND) * ordinal
    return ordinal.cast(data_type)
