"""PII formats: how each is detected, validated, parsed into cells and formatted again.

A cell is an integer with an allowed range. Any in-range numbers produce a valid value of the same
format.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    floor,
    format_string,
    greatest,
    left,
    lit,
    overlay,
    pmod,
    regexp_count,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    try_to_date,
    when,
    zip_with,
)

from tableferry.llm.columns import let, find_matches

# The 73,049 days from 1900 to 2099 factor into 17 * 4,297, so two cells cover them exactly.
_FIRST_DAY = date(1900, 1, 1)
_DAY_CELLS = (17, 4297)
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Characters stay within their code point range, and octets keep their number of digits.
_ALPHABET_RANGES = [
    (ord(first), ord(last))
    for first, last in ("09", "AZ", "az", "ÀÖ", "ØÞ", "ßö", "øÿ")
]
_OCTET_RANGES = [(0, 9), (10, 99), (100, 255)]
_OCTET_PATTERN = r"(?:[1-9]\d\d|[1-9]?\d)"
_PHONE_SUFFIX_DIGITS = 9
_DATE_BEFORE = r"(?=[\dA-S])(?<![A-Za-z\d]|\d[./-])"
_DATE_AFTER = r"(?![./-]?\d)"
# European country codes keyed by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII. Formats of the same kind share a permutation.

    ``read`` parses a valid value into an array of cells (see ``make_cell``). ``write`` builds the
    replacement from the original value and a new number for each cell. ``before`` and ``after``
    are lookarounds that prevent ``pattern`` from matching inside a longer token.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    before: str = r"(?=[\d(+])(?<![A-Za-z\d]|\d[./-])"
    after: str = r"(?![A-Za-z\d]|[./-]\d)"


def make_cell(number: Column, *ranges: tuple[int, int]) -> Column:
    """Pair a number with the inclusive range that contains it and bounds its replacement."""
    number = number.cast("int")

    def cell_for_range(lower: int, upper: int) -> Column:
        fields = {
            "number": number,
            "least": lit(lower),
            "count": lit(upper - lower + 1),
        }
        return when(
            number <= upper, struct(*[v.alias(name) for name, v in fields.items()])
        )

    return coalesce(*[cell_for_range(*bounds) for bounds in ranges])


def _extract_numbers(value: Column, pattern: str) -> Column:
    return find_matches(value, pattern).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = zip_with(
        split(value, pattern),
        replacements,
        lambda prefix, repl: concat_ws("", prefix, repl),
    )
    return array_join(segments, "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(reverse(digits), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def _credit_card_format() -> PiiFormat:
    """Build the card format, which keeps the first (network) digit and recomputes the checksum."""

    def read(value: Column) -> Column:
        digits = _extract_numbers(value, r"\d")
        return transform(
            F.slice(digits, 2, size(digits) - 2), lambda n: make_cell(n, (0, 9))
        )

    def write(value: Column, numbers: Column) -> Column:
        payload = concat(F.slice(_extract_numbers(value, r"\d"), 1, 1), numbers)
        check_digit = pmod(-_luhn_sum(concat(payload, array(lit(0)))), lit(10))
        return _replace_matches(value, r"\d", concat(payload, array(check_digit)))

    def is_valid(value: Column) -> Column:
        return _luhn_sum(_extract_numbers(value, r"\d")) % 10 == 0

    major_networks = r"[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})"
    any_network = r"\d{4}(?:\d{12}|(?:[ -]\d{4}){3})"
    return PiiFormat("card", f"{any_network}|{major_networks}", is_valid, read, write)


def _iban_format() -> PiiFormat:
    """Build the IBAN format, which keeps the country and letters and recomputes check digits."""

    def mod97(value: Column) -> Column:
        def accumulate(acc: Column, char: Column) -> Column:
            number = conv(char, 36, 10).cast("int")
            return (acc * when(number < 10, 10).otherwise(100) + number) % 97

        rotated = concat(substr(value, lit(5)), left(value, lit(4)))
        return aggregate(find_matches(rotated, r"[A-Z\d]"), lit(0), accumulate)

    def read(value: Column) -> Column:
        return transform(
            _extract_numbers(substr(value, lit(5)), r"\d"),
            lambda n: make_cell(n, (0, 9)),
        )

    def write(value: Column, numbers: Column) -> Column:
        def set_check_digits(iban: Column) -> Column:
            return overlay(iban, format_string("%02d", 98 - mod97(iban)), 3)

        return let(
            _replace_matches(value, r"\d", concat(lit([0, 0]), numbers)),
            set_check_digits,
        )

    def is_valid(value: Column) -> Column:
        return (mod97(value) == 1) & ~value.rlike("^..(?:00|01|99)")

    pattern = "|".join(
        rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    before = r"(?=[A-Z]{2}\d)(?<![A-Za-z\d])"
    after = r"(?![A-Za-z\d])"
    return PiiFormat("iban", pattern, is_valid, read, write, before, after)


def _ssn_format() -> PiiFormat:
    """Build the SSN format. Area numbers are 001-899 excluding 666, and no part is all zeros."""

    def read(value: Column) -> Column:
        area, group, serial = (
            _extract_numbers(value, r"\d+")[index] for index in range(3)
        )
        area = area - (area > 666).cast("int")
        return array(
            make_cell(area, (1, 898)),
            make_cell(serial, (1, 9999)),
            make_cell(group, (1, 99)),
        )

    def write(_: Column, numbers: Column) -> Column:
        area = numbers[0] + (numbers[0] >= 666).cast("int")
        return format_string("%03d-%02d-%04d", area, numbers[2], numbers[1])

    def is_valid(value: Column) -> Column:
        return ~value.rlike("^(?:000|666|9)|-00-|-0000")

    return PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", is_valid, read, write)


def _phone_number_format() -> PiiFormat:
    """Build the phone number format.

    Only the last nine digits change, so a number maps consistently with or without a country code.
    """

    def prefix_length(digits: Column) -> Column:
        return greatest(size(digits) - _PHONE_SUFFIX_DIGITS, lit(1))

    def read(value: Column) -> Column:
        def to_cells(digits: Column) -> Column:
            # A North American exchange code (seventh digit from the end) cannot start with 0 or 1.
            def digit_to_cell(digit: Column, index: Column) -> Column:
                exchange_cell = when(
                    index == size(digits) - 7, make_cell(digit, (0, 1), (2, 9))
                )
                return exchange_cell.otherwise(make_cell(digit, (0, 9)))

            return F.slice(
                transform(digits, digit_to_cell),
                prefix_length(digits) + 1,
                _PHONE_SUFFIX_DIGITS,
            )

        return let(_extract_numbers(value, r"\d"), to_cells)

    def write(value: Column, numbers: Column) -> Column:
        digits = _extract_numbers(value, r"\d")
        return _replace_matches(
            value, r"\d", concat(F.slice(digits, 1, prefix_length(digits)), numbers)
        )

    def is_valid(value: Column) -> Column:
        return regexp_count(value, lit(r"\d")).between(8, 15)

    north_american = r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}"
    international = r"\+[1-9](?:[ .()-]{0,2}\d){7,14}"
    return PiiFormat(
        "phone", f"{north_american}|{international}", is_valid, read, write
    )


def _ip_address_format() -> PiiFormat:
    return PiiFormat(
        "ip",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
        is_valid=lambda value: array_max(_extract_numbers(value, r"\d+")) <= 255,
        read=lambda value: transform(
            _extract_numbers(value, r"\d+"), lambda n: make_cell(n, *_OCTET_RANGES)
        ),
        write=lambda value, numbers: _replace_matches(value, r"\d+", numbers),
        before=r"(?=\d)(?<![A-Za-z\d]|\d\.)",
        after=r"(?![A-Za-z\d]|\.\d)",
    )


def _email_address_format() -> PiiFormat:
    """Build the email format, which replaces Latin letters and digits in the local part only."""
    local_char = r"[\p{L}\d._%+-]"
    replaceable_char = r"[0-9A-Za-zÀ-ÖØ-öø-ÿ](?=[^@]*@)"

    def read(value: Column) -> Column:
        return transform(
            find_matches(value, replaceable_char),
            lambda c: make_cell(F.ascii(c), *_ALPHABET_RANGES),
        )

    def write(value: Column, numbers: Column) -> Column:
        return _replace_matches(
            value, replaceable_char, transform(numbers, lambda code: F.char(code))
        )

    return PiiFormat(
        "email",
        rf"{local_char}{{1,64}}+@(?:[\p{{L}}\d-]{{1,63}}\.){{1,8}}\p{{L}}{{2,63}}",
        lambda value: value.rlike(replaceable_char),
        read,
        write,
        before=f"(?<!{local_char})",
        after="",
    )


def date_format(pattern: str, spark_format: str) -> PiiFormat:
    """Build a format for dates in 1900-2099 that match ``pattern`` and use ``spark_format``."""
    high_radix, low_radix = _DAY_CELLS

    def day_offset(value: Column) -> Column:
        return datediff(try_to_date(value, spark_format), lit(_FIRST_DAY))

    def read(value: Column) -> Column:
        high = floor(day_offset(value) / low_radix)
        low = day_offset(value) % low_radix
        return array(
            make_cell(high, (0, high_radix - 1)), make_cell(low, (0, low_radix - 1))
        )

    def write(_: Column, numbers: Column) -> Column:
        new_date = date_add(lit(_FIRST_DAY), numbers[0] * low_radix + numbers[1])
        return F.date_format(new_date, spark_format)

    def is_valid(value: Column) -> Column:
        return day_offset(value).between(0, high_radix * low_radix - 1)

    return PiiFormat("date", pattern, is_valid, read, write, _DATE_BEFORE, _DATE_AFTER)


def _day_first_date_format() -> PiiFormat:
    """Build the format for unambiguous day-first dates such as 25/12/2024.

    These dates are permuted among themselves so their pseudonyms stay unambiguous. As a result,
    they do not map consistently with the same date in other formats. Leap days map to leap days.
    """
    days = (date(2001, 1, 1) + timedelta(n) for n in range(365))
    day_months = [*[f"{day:%d/%m}" for day in days if day.day > 12], "29/02"]
    leap_day_index = len(day_months)

    def day_month_array() -> Column:
        return split(lit(" ".join(day_months)), " ")

    def read(value: Column) -> Column:
        index = array_position(day_month_array(), left(value, lit(5)))
        year = _extract_numbers(value, r"\d+")[2]
        leap_year_cell = when(
            index == leap_day_index, make_cell(year / 4, (1904 // 4, 2096 // 4))
        )
        return array(
            make_cell(index, (1, leap_day_index - 1), (leap_day_index, leap_day_index)),
            leap_year_cell.otherwise(make_cell(year, (1900, 2099))),
        )

    def write(_: Column, numbers: Column) -> Column:
        year = numbers[1] * when(numbers[0] == leap_day_index, 4).otherwise(1)
        return concat_ws("/", element_at(day_month_array(), numbers[0]), year)

    def is_valid(value: Column) -> Column:
        return F.year(try_to_date(value, "dd/MM/yyyy")).between(1900, 2099)

    pattern = r"(?:1[3-9]|[23]\d)/\d\d/\d{4}"
    return PiiFormat("date", pattern, is_valid, read, write, _DATE_BEFORE, _DATE_AFTER)


PII_FORMATS = (
    _email_address_format(),
    _credit_card_format(),
    _iban_format(),
    _ssn_format(),
    _ip_address_format(),
    _phone_number_format(),
    date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    date_format(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    _day_first_date_format(),
    date_format(rf"{_MONTH_PATTERN} [1-9]\d?, \d{{4}}", "MMMM d, yyyy"),
    date_format(rf"[1-9]\d? {_MONTH_PATTERN} \d{{4}}", "d MMMM yyyy"),
)
