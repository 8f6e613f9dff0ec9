"""Tests that pseudonymization is format-preserving, consistent and reversible. All PII is synthetic."""

import re
from datetime import date, timedelta

import pytest

from tableferry.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.texts import collect_column, create_documents_df
from tests.support.tables import assert_same_rows

KEY = "key of the tests"
VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "9792000000000003",
    ],
    "iban": [
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "GB82WEST12345698765432",
    ],
    "ssn": ["123-45-6789", "667-01-0001"],
    "phone": ["+1 (755) 555-3798", "755-555-3798", "+49 30 1234567"],
    "ip": ["192.168.0.17", "8.8.8.8"],
    "email": ["Zoë.O+x42@mail.example.com"],
    "date": [
        "2024-02-29",
        "29.02.2024",
        "02/29/2024",
        "1900/01/01",
        "25/12/2024",
        "29/02/2024",
    ],
}
INVALID_PII = (
    "4111111111111112 666-45-6789 123-00-6789 256.1.1.1 1.2.3.4.5 2023-02-29 1899-12-31 4.0 "
    "x4111111111111111 155-555-3798 @example.com ann@localhost DE88370400440532013000 31/04/2024"
)


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c
        for c in text
    )


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_replaces_valid_pii_consistently_and_preserves_format(spark):
    pii_cases = [
        (kind, value) for kind, values in VALID_PII.items() for value in values
    ]
    docs = create_documents_df(
        spark, [f"😀 {value}, {INVALID_PII} ({value})." for _, value in pii_cases]
    )
    result, pseudonyms = pseudonymize(docs, KEY), {}
    for (kind, value), text, spans in zip(
        pii_cases, collect_column(result, "text"), collect_column(result, "pseudonyms")
    ):
        pseudonyms[value] = text[2 : 2 + len(value)]
        assert text == f"😀 {pseudonyms[value]}, {INVALID_PII} ({pseudonyms[value]})."
        assert pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)
        assert [(s["kind"], text[s["start"] : s["end"]]) for s in spans] == [
            (kind, pseudonyms[value])
        ] * 2

    assert all(passes_luhn(pseudonyms[card]) for card in VALID_PII["card"])
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    for iban in (pseudonyms[value].replace(" ", "") for value in VALID_PII["iban"]):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert (
        pseudonyms["DE89 3704 0044 0532 0130 00"].replace(" ", "")
        == pseudonyms["DE89370400440532013000"]
    )
    assert pseudonyms["+1 (755) 555-3798"][-8:] == pseudonyms["755-555-3798"][-8:]
    assert (
        f"{date.fromisoformat(pseudonyms['2024-02-29']):%d.%m.%Y}"
        == pseudonyms["29.02.2024"]
    )
    assert not set(collect_column(pseudonymize(docs, "another key"), "text")) & set(
        collect_column(result, "text")
    )


def test_pseudonyms_are_unique_and_reversible(spark):
    dates = [date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73_049, 17)]
    addresses = [
        f"{a}.{b}.{c}.7"
        for a in range(10)
        for b in range(10)
        for c in (0, 99, 100, 255)
    ]
    texts = [
        "\n".join(map(str, dates)),
        "\n".join(addresses),
        "March 5, 1980 or 5 March 1980",
    ]
    docs = create_documents_df(
        spark, texts + [" or ".join(values) for values in VALID_PII.values()]
    )
    result = pseudonymize(docs, KEY)
    date_pseudonyms, address_pseudonyms, long_date_pseudonyms, *_ = collect_column(
        result, "text"
    )
    assert len(set(map(date.fromisoformat, date_pseudonyms.split()))) == len(dates)
    assert len(set(address_pseudonyms.split())) == len(addresses)
    assert "March 5, 1980" not in long_date_pseudonyms
    assert_same_rows(depseudonymize(result, KEY).select("doc_id", "text"), docs)


def test_slash_dates_with_ambiguous_day_month_order_do_not_collide(spark):
    dates = [date(2023, 1, 1) + timedelta(offset) for offset in range(731)]
    docs = create_documents_df(spark, [" ".join(f"{day:%d/%m/%Y}" for day in dates)])
    result = pseudonymize(docs, KEY)
    date_pseudonyms = collect_column(result, "text")[0].split()
    assert len(set(date_pseudonyms)) == len(dates)
    assert sum(pseudonym[-4:] in ("2023", "2024") for pseudonym in date_pseudonyms) < 30
    assert_same_rows(depseudonymize(result, KEY).select("doc_id", "text"), docs)


def test_preserves_rows_without_pii_and_rejects_empty_key(odd_docs):
    def exclude_pii(df):
        return df.filter("doc_id IS DISTINCT FROM 10").drop("pseudonyms")

    assert_same_rows(exclude_pii(pseudonymize(odd_docs, KEY)), exclude_pii(odd_docs))
    with pytest.raises(ValueError, match="key"):
        pseudonymize(odd_docs, "")
