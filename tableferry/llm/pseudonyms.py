"""Replace PII with keyed, format-preserving pseudonyms.

Each validated value is parsed into a list of *cells*, each an integer in a bounded range. A Feistel
network encrypts the list with the key, so the mapping is deterministic across documents,
collision-free, and reversible by anyone who has the key. Everything runs as DataFrame expressions,
without a shuffle.
"""

import hashlib
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    pmod,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tableferry.llm.columns import (
    let,
    find_matches,
    prefix_scan,
    sanitize_text,
    with_struct_fields,
)
from tableferry.llm.personal_formats import PII_FORMATS, PiiFormat

FEISTEL_ROUNDS = 10


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Pseudonymize every valid match of ``formats`` in ``text`` and add a ``pseudonyms`` column.

    ``pseudonyms`` holds ``kind, start, end`` spans in the output text, as zero-based code point
    offsets with an exclusive end. Values that fail validation are left unchanged. If several
    formats match, the first one listed takes precedence. Null text stays null and has no spans, and
    duplicate rows produce identical output.

    Query plans expose a digest that is as sensitive as the key itself, so restrict access to
    Spark's event logs.
    """
    return _transform_pii(docs, key, formats, direction=1)


def depseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key and formats."""
    return _transform_pii(docs, key, formats, direction=-1)


def _transform_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], direction: int
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    pattern = "|".join(f"{fmt.before}(?:{fmt.pattern}){fmt.after}" for fmt in formats)

    def replace_match(value: Column) -> Column:
        return let(
            _find_format_index(value, formats),
            lambda format_index: permute_value(value, format_index),
        )

    def permute_value(value: Column, format_index: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *[
                    when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                ]
            )

        kind = dispatch_by_format(lambda fmt: lit(fmt.kind))
        numbers = let(
            dispatch_by_format(lambda fmt: fmt.read(value)),
            lambda cells: _apply_feistel(
                cells, concat(lit(key_digest), kind), direction
            ),
        )
        replacement = let(
            numbers,
            lambda numbers: dispatch_by_format(lambda fmt: fmt.write(value, numbers)),
        )
        return struct(kind.alias("kind"), coalesce(replacement, value).alias("value"))

    def rewrite_text(text: Column) -> Column:
        replacements = transform(find_matches(text, pattern), replace_match)
        pieces = zip_with(
            split(text, pattern),
            replacements,
            lambda prefix, replacement: struct(
                concat_ws("", prefix, replacement["value"]).alias("text"),
                replacement["kind"].alias("kind"),
                length(replacement["value"]).alias("length"),
            ),
        )
        return when(text.rlike("[0-9@]"), let(pieces, _assemble_text_and_spans))

    unchanged = struct(
        col("text").cast("string").alias("text"), array().alias("pseudonyms")
    )
    return with_struct_fields(
        docs, coalesce(let(sanitize_text(), rewrite_text), unchanged)
    )


def _find_format_index(value: Column, formats: Sequence[PiiFormat]) -> Column:
    """Return the index of the first format the value is valid for, or null if there is none."""
    return coalesce(
        *[
            when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), i))
            for i, fmt in enumerate(formats)
        ]
    )


def _apply_feistel(cells: Column, secret: Column, direction: int) -> Column:
    """Encrypt or decrypt the cells. Each round shifts alternate cells by a keyed hash of the rest."""

    def apply_round(digits: Column, round_index: Column) -> Column:
        def is_active(i: Column) -> Column:
            return (i + round_index) % 2 == 0

        def shift_digits(fixed_half: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                digest = sha2(
                    concat_ws(":", secret, size(cells), round_index, i, fixed_half), 256
                )
                offset = conv(substring(digest, 1, 15), 16, 10).cast("long")
                shifted = pmod(digit + direction * offset, cells[i]["count"])
                return when(is_active(i), shifted.cast("int")).otherwise(digit)

            return transform(digits, shift_digit)

        return let(
            F.filter(digits, lambda _, i: ~is_active(i)).cast("string"), shift_digits
        )

    digits = transform(cells, lambda cell: cell["number"] - cell["least"])
    digits = aggregate(
        lit(list(range(FEISTEL_ROUNDS))[::direction]), digits, apply_round
    )
    return zip_with(digits, cells, lambda digit, cell: digit + cell["least"])


def _assemble_text_and_spans(pieces: Column) -> Column:
    end_offsets = prefix_scan(
        transform(pieces, lambda piece: length(piece["text"])), operator.add
    )
    spans = zip_with(
        pieces,
        end_offsets,
        lambda piece, end: struct(
            piece["kind"].alias("kind"),
            (end - piece["length"]).alias("start"),
            end.alias("end"),
        ),
    )
    return struct(
        array_join(pieces["text"], "").alias("text"),
        F.filter(spans, lambda span: span["kind"].isNotNull()).alias("pseudonyms"),
    )
