"""Strict parsing of JSON text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    map_filter,
    regexp_replace,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON numbers that a parser would reformat: those with a fraction or an exponent, and -0.
_LOSSY_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,}])"
)
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Resumes at the end of the previous match and consumes whole strings, so it never starts inside one.
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*+{_LOSSY_NUMBER_PATTERN}))*+:\s*+)({_LOSSY_NUMBER_PATTERN})'


def quote_decimals(text: Column) -> Column:
    """Quote JSON field values such as 1.10 and 1e3 so that parsing preserves their formatting.

    Malformed JSON stays malformed.
    """
    return regexp_replace(text, _NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"')


def parse_object(text: Column, fields: str) -> Column:
    """Parse text into a struct of the given DDL fields; null unless it is exactly one JSON object.

    ``from_json`` alone returns partial results for truncated objects and ignores trailing content.
    To detect both, the text is wrapped in an array and followed by a sentinel, which is only
    parsed as the second element if the text is well formed.
    """
    wrapped = concat(lit("["), text, lit(',{"_end":true}]'))
    parsed = from_json(
        wrapped, f"array<struct<{fields}, _end: boolean>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(elements: Column) -> Column:
        is_valid = (size(elements) == 2) & get(elements, 1)["_end"]
        return when(is_valid, get(elements, 0).dropFields("_end"))

    # Bind the array to a lambda variable so the text is parsed only once.
    return transform(array(parsed), unwrap_if_valid)[0]


def canonicalize_object(text: Column, without: str) -> Column:
    """Normalize the whitespace and key order of a JSON object string.

    Drops null fields and the field named ``without``. Non-object input is returned unchanged.
    """
    fields = try_variant_get(try_parse_json(text), "$", "map<string, variant>")
    filtered = map_filter(
        fields, lambda key, value: (key != without) & ~is_variant_null(value)
    )
    return coalesce(to_json(filtered), text)
