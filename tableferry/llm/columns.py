"""Column expressions shared by the operators. All of them run in the JVM."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to valid UTF-8: nulls become empty strings and invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def row_key(id_column: str = "doc_id") -> Column:
    """Build a compact, non-null join key that only duplicate rows share."""
    return F.struct(
        col(id_column).cast("long").alias("id"), xxhash64(sanitize_text()).alias("hash")
    )


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return (
        f"_{uuid.uuid4().hex.translate(str.maketrans('0123456789', 'ghijklmnop'))[:12]}"
    )


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive ``select`` expression once per row, even if it is reused downstream."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` within an expression so it is evaluated once, even if ``body`` reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and expand it into columns, replacing any of the same name."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, evaluate_once(struct))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def find_matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of a Java regex."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Split text into the words matching ``WORD_PATTERN``, several times faster than the regex."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` items. Shorter arrays give an empty result."""
    first_items = F.slice(items, 1, greatest(size(items) - (width - 1), lit(0)))
    return transform(
        first_items,
        lambda first, i: combine(first, *[items[i + step] for step in range(1, width)]),
    )


def phrase(*words: Column) -> Column:
    """Join words with single spaces."""
    return concat_ws(" ", *words)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan with an associative operation, in O(n log n)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        max_level = floor(log2(size(items) + 0.5)).cast("int")
        return aggregate(
            sequence(lit(0), greatest(max_level, lit(0))), items, scan_step
        )

    return let(values, scan)


def constant_array(values: Iterable[float]) -> Column:
    """Embed a bounded numeric lookup table in the query plan as one constant to avoid a join."""
    return split(lit(",".join(f"{value:.5g}" for value in values)), ",").cast(
        "array<double>"
    )
