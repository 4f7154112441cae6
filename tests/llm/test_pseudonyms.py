"""Test keyed pseudonymisation. All keys, numbers and addresses are synthetic test data."""

import re

import pytest

from rollbook.llm import queries
from rollbook.llm.feistel import FeistelCipher
from rollbook.llm.pseudonyms import pseudonym_report, pseudonymise, depseudonymise
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_ids_and_texts,
)
from tests.support.tables import to_multiset, read_rows

KEY = b"made-up test key"
VALID_PII = [
    ("card", "4111 1111 1111 1111"),
    ("card", "4111111111111111"),
    ("card", "3782-822463-10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "219-09-9999"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("ipv4", "192.0.2.17"),
    ("date", "2000-02-29"),
    ("date", "29/02/2000"),
    ("date", "12/25/1990"),
    ("email", "Jo.Doe+7@mail.example.org"),
]
INVALID_PII = [
    "3782-822463-10006",
    "GB83 WEST 1234 5698 7654 32",
    "666-09-9999",
    "192.0.2.256",
    "1.2.3.4.5",
    "2001-02-29",
    "1850-01-01",
    "13/13/2000",
    "a4111111111111111",
    "version 2.0, 12 345 pages @ 3.50",
]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


def collect_pseudonym_report(spark, texts, key=KEY):
    return sorted(
        pseudonym_report(
            create_documents_df(spark, list(enumerate(texts))), key
        ).collect()
    )


@pytest.mark.parametrize("bound", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation_of_any_range(bound):
    encrypted = [FeistelCipher(KEY).number(n, bound, "tweak") for n in range(bound)]
    assert sorted(encrypted) == list(range(bound))
    inverse = FeistelCipher(KEY, backwards=True)
    assert [inverse.number(n, bound, "tweak") for n in encrypted] == sorted(encrypted)
    assert bound < 10 or encrypted != [
        FeistelCipher(KEY).number(n, bound, "other") for n in range(bound)
    ]


def test_pseudonyms_preserve_format_and_validity(spark):
    texts = [f"é😀 {value}, and again ({value})." for _, value in VALID_PII]
    first_pass = collect_pseudonym_report(spark, texts)
    second_pass = collect_pseudonym_report(spark, [row.text for row in first_pass])
    for (pii_type, value), text, row, second_row in zip(
        VALID_PII, texts, first_pass, second_pass, strict=True
    ):
        pseudonym = row.text[3 : 3 + len(value)]
        assert pseudonym != value and shape(pseudonym) == shape(value)
        assert row.text == text.replace(value, pseudonym)
        assert (
            row.spans[0] == (pii_type, 3, len(value)) and row.spans == second_row.spans
        )


def test_pseudonyms_are_consistent_across_formats_and_differ_across_keys(spark):
    values = [value for _, value in VALID_PII]
    texts = [row.text for row in collect_pseudonym_report(spark, values)]
    digits = [re.sub(r"\D", "", text) for text in texts]
    assert digits[0] == digits[1] and digits[6] == "1" + digits[7]
    assert texts[10].split("-") == texts[11].split("/")[::-1]
    assert not set(texts) & {
        row.text
        for row in collect_pseudonym_report(spark, values, b"another made-up key")
    }


def test_invalid_values_are_unchanged(spark):
    actual = [
        (row.text, row.n_replaced)
        for row in collect_pseudonym_report(spark, INVALID_PII)
    ]
    assert actual == [(text, 0) for text in INVALID_PII]


def test_mistyped_card_is_pseudonymised_and_preserves_check_digit_offset(spark):
    valid, mistyped = (
        row.text
        for row in collect_pseudonym_report(
            spark, ["4111111111111111", "4111111111111112"]
        )
    )
    assert mistyped[:-1] == valid[:-1] != "411111111111111"
    assert int(mistyped[-1]) == (int(valid[-1]) + 1) % 10


def test_accented_email_characters_are_replaced_and_restored(spark):
    docs_df = create_documents_df(spark, [(1, "Ñúñé.Weiß@example.org")])
    pseudonymised_df = pseudonymise(docs_df, KEY)
    assert re.fullmatch(
        r"(?!Ñúñé)[À-Þ][à-þ]{3}\.[A-Z][a-z]{2}ß@[a-z]{7}\.org",
        pseudonymised_df.first().text,
    )
    assert depseudonymise(pseudonymised_df, KEY).collect() == docs_df.collect()


def test_edge_cases_round_trip_through_pseudonymisation(spark):
    pii_text = " ; ".join(value for _, value in VALID_PII)
    rows = [
        *EDGE_CASE_ROWS,
        (30, f"{LONG_TEXT} {pii_text}"),
        (None, pii_text),
        (31, "12 " * 50_000),
    ]
    docs_df = create_documents_df(spark, rows)
    pseudonymised_df = pseudonymise(docs_df, KEY)
    assert to_multiset(rows) - to_multiset(
        collect_ids_and_texts(pseudonymised_df, docs_df)
    ) == to_multiset(rows[-3:-1])
    assert to_multiset(
        collect_ids_and_texts(depseudonymise(pseudonymised_df, KEY), docs_df)
    ) == to_multiset(rows)
    assert pseudonymise(create_documents_df(spark, []), KEY).collect() == []


def test_job_warns_about_default_key_and_replaces_emails_phones_ips_and_cards(
    spark, medium_data
):
    with pytest.warns(UserWarning, match=queries.SECRET_CONFIG_KEY):
        texts = dict(
            row[:2] for row in queries.pseudonymised_texts(spark, medium_data).collect()
        )
    pii_pattern = r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    pii_values = [
        (row["doc_id"], value)
        for row in read_rows(medium_data, "documents")
        for value in re.findall(pii_pattern, row["text"])
    ]
    assert pii_values and not any(
        value in texts[doc_id] for doc_id, value in pii_values
    )
