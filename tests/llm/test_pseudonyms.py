import re
from collections import Counter
from datetime import date
from ipaddress import ip_address
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.feistel import Feistel
from tallyhouse.llm.pseudonyms import pseudonymize, restore
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import values

# The key and all PII in this file are synthetic test data.
KEY = b"a key made up for the tests"
VALID_IDENTIFIERS = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "BE68 5390 0754 7034": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "+1 (013) 555-9871": "phone",
    "(013) 555-9871": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "Jo.Doe42@mail8.example.com": "email",
    "jo.doe42@mail8.example.com": "email",
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-05-1120",
    "192.0.2.256",
    "1.2.3.4.5",
    "2023-02-29",
]


def format_mask(text):
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


def extract_digits(text):
    return "".join(filter(str.isdigit, text))


@pytest.fixture(scope="module")
def replaced(spark):
    rows = [
        (doc_id, f"\N{WRENCH} see {value}, or {value}.")
        for doc_id, value in enumerate(VALID_IDENTIFIERS)
    ]
    result = pseudonymize(documents(spark, rows), KEY).orderBy("doc_id").collect()
    pseudonyms_per_doc = [
        {(span.kind, row.text[span.start : span.end]) for span in row.pii_spans}
        for row in result
    ]
    assert [len(row.pii_spans) for row in result] == [2] * len(VALID_IDENTIFIERS)
    assert [[kind for kind, _ in pseudonyms] for pseudonyms in pseudonyms_per_doc] == [
        [kind] for kind in VALID_IDENTIFIERS.values()
    ]
    return {
        value: pseudonyms.pop()[1]
        for value, pseudonyms in zip(VALID_IDENTIFIERS, pseudonyms_per_doc)
    }


@settings(deadline=None, max_examples=25)
@given(st.integers(1, 300))
def test_feistel_is_an_invertible_permutation_for_any_domain_size(domain_size):
    permuted = [
        Feistel(KEY).permute(value, domain_size, "test") for value in range(domain_size)
    ]
    assert sorted(permuted) == [
        Feistel(KEY, inverse=True).permute(value, domain_size, "test")
        for value in permuted
    ]


def test_feistel_depends_on_key_and_tweak_and_rejects_short_keys():
    key_tweak_pairs = [(KEY, "a"), (KEY, "b"), (KEY + b"!", "a")]
    assert (
        len({Feistel(key).permute(7, 10**12, tweak) for key, tweak in key_tweak_pairs})
        == 3
    )
    with pytest.raises(ValueError, match="16 bytes"):
        Feistel(b"short")


def test_pseudonyms_differ_but_preserve_format_and_validity(replaced):
    for value, pseudonym in replaced.items():
        assert pseudonym != value and format_mask(pseudonym) == format_mask(value)
        if VALID_IDENTIFIERS[value] == "card":
            luhn_digits = "".join(
                str(int(digit) * (1 + i % 2))
                for i, digit in enumerate(extract_digits(pseudonym)[::-1])
            )
            assert sum(map(int, luhn_digits)) % 10 == 0
        if VALID_IDENTIFIERS[value] == "iban":
            rotated = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
    assert ip_address(replaced["192.0.2.17"])


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert (
        extract_digits(replaced["4111 1111 1111 1111"]) == replaced["4111111111111111"]
    )
    assert replaced["+1 (013) 555-9871"] == "+1 " + replaced["(013) 555-9871"]
    assert (
        replaced["Jo.Doe42@mail8.example.com"].lower()
        == replaced["jo.doe42@mail8.example.com"]
    )
    day = date.fromisoformat(replaced["2024-02-29"])
    assert (replaced["29.02.2024"], replaced["02/29/2024"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_detects_adjacent_identifiers(spark):
    rows = list(
        enumerate(
            f"{left} {right}"
            for left in VALID_IDENTIFIERS
            for right in VALID_IDENTIFIERS
        )
    )
    result = (
        pseudonymize(documents(spark, rows), KEY)
        .orderBy("doc_id")
        .select("pii_spans.kind")
    )
    assert [tuple(row.kind) for row in result.collect()] == list(
        product(VALID_IDENTIFIERS.values(), repeat=2)
    )


def test_detects_email_in_cjk_text_without_spaces(spark, replaced):
    email = "jo.doe42@mail8.example.com"
    prefix = "漢" * 100
    assert (
        pseudonymize(documents(spark, [(1, prefix + email)]), KEY).first().text
        == prefix + replaced[email]
    )


def test_pseudonymization_round_trips_and_leaves_pii_free_text_unchanged(
    spark, sample_rows
):
    pii_free_rows = [*enumerate(INVALID_IDENTIFIERS, start=700), *EDGE_CASE_ROWS]
    rows = [*sample_rows, (600, "; ".join(VALID_IDENTIFIERS)), *pii_free_rows]
    result = pseudonymize(documents(spark, rows, "pii_spans", "replaced", "row"), KEY)
    assert result.columns == ["doc_id", "text", "replaced", "row", "pii_spans"]
    assert values(result.filter("size(pii_spans) = 0"), "doc_id", "text") >= Counter(
        pii_free_rows
    )
    assert values(restore(result, KEY), "doc_id", "text") == Counter(rows)
    assert pseudonymize(documents(spark, []), KEY).isEmpty()
