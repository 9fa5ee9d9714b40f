"""Test that pseudonyms are format-preserving, consistent and reversible. All PII is synthetic."""

import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskfunnel.llm import corpus, queries
from deskfunnel.llm import settings as query_settings
from deskfunnel.llm.dates import FIRST_DAY, LAST_DAY, DATE_FORMATS, permute_date
from deskfunnel.llm.feistel import FeistelCipher
from deskfunnel.llm.identifiers import PII_TYPES
from deskfunnel.llm.pseudonyms import pseudonymise, reidentify
from tests.llm.texts import collect_sorted_by_id, make_documents, check_edge_case_rows

KEY = b"a key made up for the tests"
PII_SAMPLES = {
    "Ann.Lée+7@mail.example.com": "email",
    "ёлка@example.org": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "1984-02-29": "date",
    "25/12/1990": "date",
    "1975/11/03": "date",
    "3/7/1962": "date",
    "March 5, 1958": "date",
    "12 September 2001": "date",
    "09-May-1999": "date",
}


def shape(text: str) -> list:
    return [
        (char.isdigit(), char.isupper()) if char.isalnum() else char for char in text
    ]


def passes_luhn(number: str) -> bool:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits)) % 10 == 0
    )


@pytest.mark.parametrize("size", [1, 2, 10, 97, 256, 1000])
def test_cipher_is_invertible_permutation_of_range(size):
    encrypted = [
        FeistelCipher(KEY).number(value, size, "tweak") for value in range(size)
    ]
    assert sorted(encrypted) == list(range(size))
    decrypted = [
        FeistelCipher(KEY, inverse=True).number(value, size, "tweak")
        for value in encrypted
    ]
    assert decrypted == list(range(size))


@pytest.mark.parametrize(
    "identifier", PII_TYPES, ids=lambda identifier: identifier.kind
)
@settings(deadline=None, derandomize=True, max_examples=25)
@given(st.binary(min_size=16))
def test_pseudonym_is_valid_and_reversible_for_any_key(identifier, key):
    for value in (
        value for value, kind in PII_SAMPLES.items() if kind == identifier.kind
    ):
        pseudonym = identifier.permute(value, FeistelCipher(key))
        assert shape(pseudonym) == shape(value) and identifier.pattern.fullmatch(
            pseudonym
        )
        assert identifier.permute(pseudonym, FeistelCipher(key, inverse=True)) == value


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.dates(FIRST_DAY, LAST_DAY), st.sampled_from(DATE_FORMATS), st.booleans())
def test_date_pseudonym_preserves_format_and_is_reversible(day, date_format, padded):
    value = (
        day.strftime(date_format)
        if padded
        else re.sub(r"\b0", "", day.strftime(date_format))
    )
    pseudonym = permute_date(value, FeistelCipher(KEY))
    assert shape(pseudonym) == shape(value)
    assert permute_date(pseudonym, FeistelCipher(KEY, inverse=True)) == value


def test_date_pseudonym_is_consistent_across_numeric_and_named_months():
    day = date.fromisoformat(permute_date("1984-03-05", FeistelCipher(KEY)))
    assert permute_date("05 Mar 1984", FeistelCipher(KEY)) == day.strftime("%d %b %Y")


@pytest.mark.parametrize(
    "value", ["30 February 1984", "Volume 5, 1984", "1/2-1984", "1.2.1884"]
)
def test_invalid_or_out_of_range_date_has_no_pseudonym(value):
    assert permute_date(value, FeistelCipher(KEY)) is None


def test_replaces_adjacent_values_preserving_each_format(spark):
    text = "é " + " ".join(PII_SAMPLES) + "."
    docs = make_documents(spark, [text])
    row = pseudonymise(docs, KEY).first()
    pseudonyms = {text[start:end]: row.text[start:end] for _, start, end in row.pii}

    assert {text[start:end]: kind for kind, start, end in row.pii} == PII_SAMPLES
    assert shape(row.text) == shape(text) and not any(
        value in row.text for value in PII_SAMPLES
    )
    assert all(
        passes_luhn(pseudonyms[value])
        for value in PII_SAMPLES
        if PII_SAMPLES[value] == "card"
    )
    assert ip_address(pseudonyms["192.0.2.17"]) and date.fromisoformat(
        pseudonyms["1984-02-29"]
    )
    assert reidentify(pseudonymise(docs, KEY), KEY).first().text == text
    assert pseudonymise(docs, KEY + b"2").first().text != row.text


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    equivalent_pairs = [
        ("4111111111111111", "4111 1111 1111 1111"),
        ("+1 (202) 555-0143", "202.555.0143"),
        ("ann@example.com", "ANN@Example.com"),
        ("1984-02-29T10:00", "29.02.1984"),
    ]
    docs = make_documents(
        spark, [text for pair in equivalent_pairs for text in pair]
    ).repartition(3)
    (
        card,
        spaced_card,
        phone,
        local_phone,
        email,
        mixed_case_email,
        iso_date,
        dotted_date,
    ) = collect_sorted_by_id(pseudonymise(docs, KEY), "text")

    assert card == spaced_card.replace(" ", "") and email == mixed_case_email.lower()
    assert re.sub(r"\D", "", phone) == "1" + local_phone.replace(".", "")
    assert (
        datetime.fromisoformat(iso_date).strftime("%d.%m.%Y")
        == dotted_date
        != "29.02.1984"
    )


def test_skips_invalid_values_without_missing_valid_ones(spark):
    invalid = "4111111111111112 999.1.1.1 1.2.3.4.5 01.2.3.4 2023-02-29 666-45-6789 v2.0 a@b 3.1415"
    docs = make_documents(
        spark, [invalid, "GB83WEST12345698765432", "in 2021 4111 1111 1111 1111"]
    )
    card_span = {"kind": "card", "start": 8, "end": 27}
    assert collect_sorted_by_id(pseudonymise(docs, KEY), "pii") == [[], [], [card_span]]


def test_detects_card_when_preceding_year_forms_false_luhn_match(spark):
    assert passes_luhn("2010 4111 1111 1111")
    row = pseudonymise(
        make_documents(spark, ["01/02/2010 4111 1111 1111 1111"]), KEY
    ).first()
    assert list(map(tuple, row.pii)) == [("date", 0, 10), ("card", 11, 30)]


def test_handles_edge_case_rows_and_pii_at_end_of_long_text(spark):
    long_text = "a" * 600_000 + "@" + "1" * 600_000 + " 192.0.2.17"
    actual = check_edge_case_rows(
        spark, lambda docs: pseudonymise(docs, KEY), "pii", long_text
    )
    ip_span = {"kind": "ip", "start": 1_200_002, "end": 1_200_012}

    assert actual == {"null": [], "empty": [], "long": [ip_span]}
    assert collect_sorted_by_id(
        pseudonymise(make_documents(spark, [None, ""]), KEY), "text"
    ) == [None, ""]


def test_rejects_short_key():
    with pytest.raises(ValueError, match="16 bytes"):
        FeistelCipher(b"short")


def test_query_uses_session_key_and_leaves_clean_documents_unchanged(spark, sample_dir):
    spark.conf.set(query_settings.PSEUDONYM_KEY_CONF, KEY.decode())
    pseudonymised_df = queries.pseudonymised_texts(spark, sample_dir)
    spark.conf.unset(query_settings.PSEUDONYM_KEY_CONF)
    texts = collect_sorted_by_id(corpus.read_documents(spark, sample_dir), "text")

    pii_pattern = r"[\w.]+@[\w.]+\w|\+1 \(\d+\) [\d-]+|\d+(?:\.\d+){3}"
    for text, row in zip(texts, sorted(pseudonymised_df.collect()), strict=True):
        values = [
            *re.findall(pii_pattern, text),
            *filter(passes_luhn, re.findall(r"\b\d{16}\b", text)),
        ]
        assert row.n_replaced == len(values) and not any(
            value in row.text for value in values
        )
        assert values or row.text == text
    assert collect_sorted_by_id(reidentify(pseudonymised_df, KEY), "text") == texts
