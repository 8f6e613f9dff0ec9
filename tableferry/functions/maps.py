"""Represent maps as arrays of entries, since Spark cannot compare or group by maps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    map_entries,
    sort_array,
    transform,
)


def sorted_entries(mapping: Column | str) -> Column:
    """Return ``(key, value)`` entries sorted by key in code point order, or null for a null map."""
    return sort_array(map_entries(mapping))


def render_entries(entries: Column | str) -> Column:
    """Format entries as comma-separated ``key=value`` pairs for display.

    A null value renders as the key alone. Nothing is escaped, so compare entries, not this string.
    """
    rendered = transform(
        entries, lambda entry: concat_ws("=", entry["key"], entry["value"])
    )
    return array_join(rendered, ",")
