"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert via the session time zone and shift
timestamps that fall in a daylight-saving gap. These expressions use intervals instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    extract,
    hour,
    lit,
    make_dt_interval,
    minute,
    rpad,
    split_part,
    substring_index,
)


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return make_dt_interval(mins=lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def floor_to_minutes(time: Column, step: int) -> Column:
    """Round a timestamp down to its ``step``-minute bucket. Buckets are aligned to midnight."""
    minute_of_day = hour(time) * 60 + minute(time)
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + minutes(minute_of_day - minute_of_day % step)


def floor_to_second(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return time - make_dt_interval(secs=extract(lit("SECOND"), time) % 1)


def format_micros(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = time.cast("string")
    fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
    return concat(substring_index(text, ".", 1), lit("."), fraction)
