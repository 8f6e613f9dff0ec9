"""Conditional aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sum_if(condition: Column, value: Column | str) -> Column:
    """Return the sum of ``value`` over rows matching ``condition``, or 0 if none match."""
    return coalesce(F.sum(when(condition, _to_column(value))), lit(0))


def min_if(condition: Column, value: Column | str) -> Column:
    """Return the minimum ``value`` over rows matching ``condition``, or null if none match."""
    return F.min(when(condition, _to_column(value)))


def max_if(condition: Column, value: Column | str) -> Column:
    """Return the maximum ``value`` over rows matching ``condition``, or null if none match."""
    return F.max(when(condition, _to_column(value)))
