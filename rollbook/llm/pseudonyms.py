"""Pseudonymise PII (personal numbers, dates and addresses) with format-preserving encryption.

Each value is validated first, and its pseudonym has the same length and validity. The mapping is
one-to-one for a given key, so equal values stay linked across documents and runs without a lookup
table or a shuffle. Anyone with the key can reverse it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from rollbook.llm.corpus import select_id_and_text, map_text_batches
from rollbook.llm.feistel import FeistelCipher

_RESULT_FIELDS = (
    "text string, spans array<struct<kind: string, start: int, length: int>>"
)
# Each symbol is replaced within its own alphabet. The last alphabet is the Latin-1 accented letters.
_ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
_ALPHABET_BY_SYMBOL = {
    symbol: alphabet for alphabet in _ALPHABETS for symbol in alphabet
}
_ALPHANUMERIC = re.compile("[0-9A-Za-zÀ-ÖØ-Þà-öø-þ]")
_STANDARD_CARD_LENGTH = 16
_MONTHS_PER_YEAR = 12
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US social security numbers.
_SSN_FIELD_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10000),
)


def _extract_alphanumerics(value: str) -> str:
    return "".join(_ALPHANUMERIC.findall(value)).lower()


def _apply_original_format(value: str, symbols: Iterable[str]) -> str:
    """Replace the letters and digits of `value` with `symbols`, preserving separators and case."""
    replacements = iter(symbols)
    return _ALPHANUMERIC.sub(
        lambda m: next(replacements).upper() if m[0].isupper() else next(replacements),
        value,
    )


def _permute_symbols(symbols: str, cipher: FeistelCipher, tweak: str) -> str:
    return "".join(
        cipher.fields(
            symbols, [_ALPHABET_BY_SYMBOL[symbol] for symbol in symbols], tweak
        )
    )


def _luhn_check_digit(digits: str) -> int:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return -sum(sum(divmod(product, 10)) for product in weighted) % 10


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card number, preserving any Luhn checksum error.

    Invalid 16-digit numbers are replaced too, because a mistyped number can leak the real one.
    """
    digits = _extract_alphanumerics(value)
    checksum_error = int(digits[-1]) - _luhn_check_digit(digits[:-1])
    if checksum_error and len(digits) != _STANDARD_CARD_LENGTH:
        return None
    payload = digits[0] + _permute_symbols(digits[1:-1], cipher, f"card {digits[0]}")
    return _apply_original_format(
        value, f"{payload}{(_luhn_check_digit(payload) + checksum_error) % 10}"
    )


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str | None:
    symbols = _extract_alphanumerics(value)
    country = symbols[:2]
    check_digits = symbols[2:4]
    account = symbols[4:]
    if len(symbols) < 15 or _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_symbols(account, cipher, f"iban {country}")
    return _apply_original_format(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if not all(
        field in valid_range for field, valid_range in zip(fields, _SSN_FIELD_RANGES)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.fields(fields, _SSN_FIELD_RANGES, "ssn"))


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Replace at most the last ten digits, so a number matches with or without its country code."""
    digits = _extract_alphanumerics(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = max(len(digits) - 10, int(value.startswith("+")))
    return _apply_original_format(
        value,
        digits[:prefix_len] + _permute_symbols(digits[prefix_len:], cipher, "phone"),
    )


def _pseudonymise_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    octets = value.split(".")
    octet_ranges = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    if not all(
        int(octet) in valid_range for octet, valid_range in zip(octets, octet_ranges)
    ):
        return None
    return ".".join(
        map(str, cipher.fields(list(map(int, octets)), octet_ranges, "ipv4"))
    )


def _pseudonymise_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a date, preserving its field order.

    A date is parsed as month-first only if its second field exceeds 12, so its pseudonym must
    meet the same condition.
    """
    fields = re.split("[-./]", value)
    field_order = (
        "Ymd"
        if len(fields[0]) == 4
        else "mdY" if int(fields[1]) > _MONTHS_PER_YEAR else "dmY"
    )
    try:
        date_value = date(*(int(fields[field_order.index(part)]) for part in "Ymd"))
    except ValueError:
        return None
    if date_value.toordinal() not in _DATE_ORDINALS:
        return None
    while True:
        date_value = date.fromordinal(
            *cipher.fields([date_value.toordinal()], [_DATE_ORDINALS], "date")
        )
        if field_order != "mdY" or date_value.day > _MONTHS_PER_YEAR:
            return _apply_original_format(
                value, date_value.strftime("%" + "%".join(field_order))
            )


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str | None:
    address, _, tld = value.rpartition(".")
    return f"{_apply_original_format(address, _permute_symbols(_extract_alphanumerics(address), cipher, 'email'))}.{tld}"


# Maps each PII type to its regex and the function that validates and pseudonymises a match.
_PII_TYPES = {
    "email": (
        r"[\wÀ-ÿ.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymise_iban,
    ),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})|\d{16}",
        _pseudonymise_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymise_ipv4),
    "date": (r"\d{4}[-./]\d\d[-./]\d\d|\d\d[-./]\d\d[-./]\d{4}", _pseudonymise_date),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}",
        _pseudonymise_phone,
    ),
}
_PII_CANDIDATE_PATTERN = re.compile(
    r"(?<![0-9A-Za-z])(?:"
    + "|".join(
        f"(?P<{pii_type}>{pattern})" for pii_type, (pattern, _) in _PII_TYPES.items()
    )
    + r")(?:(?![0-9A-Za-z])|(?=T\d\d:))",
    re.ASCII,
)
# Every PII type contains an "@" or two nearby digits, so texts with neither skip the slow regex.
_PII_PREFILTER_PATTERN = r"@|\d[ .-]?\d"


def _replace_pii(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, last_end, position = [], [], 0, 0
    while match := _PII_CANDIDATE_PATTERN.search(text, position):
        pseudonym = _PII_TYPES[match.lastgroup][1](match[0], cipher)
        if pseudonym is None:
            position = match.start() + 1
            continue
        parts += text[last_end : match.start()], pseudonym
        spans.append((match.lastgroup, match.start(), len(pseudonym)))
        last_end = position = match.end()
    return "".join(parts) + text[last_end:], spans


def _replace_pii_batch(texts: pa.Array, cipher: FeistelCipher) -> dict[str, list]:
    output_texts = texts.to_pylist()
    spans = [[]] * len(texts)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN).fill_null(False)
    ):
        output_texts[row], spans[row] = _replace_pii(output_texts[row], cipher)
    return {"text": output_texts, "spans": spans}


def _replace_pii_column(cipher: FeistelCipher) -> Column:
    return map_text_batches(partial(_replace_pii_batch, cipher=cipher), _RESULT_FIELDS)


def pseudonym_report(docs: DataFrame, key: bytes) -> DataFrame:
    """Return `doc_id`, pseudonymised `text`, replaced `spans` (in code points) and `n_replaced`.

    Replaces payment card numbers (Luhn-validated, unless 16 digits long), IBANs (mod-97 validated),
    social security numbers, phone numbers, IPv4 addresses, email addresses, and valid eight-digit
    dates from 1900 to 2099 in year-first, day-first or, failing that, month-first order.

    Texts are scanned in full regardless of length, and null text becomes an empty string. Rows are
    processed independently, so duplicate rows and null ids are preserved, and empty input produces
    empty output. Other columns are ignored.
    """
    replaced_df = select_id_and_text(docs).select(
        "doc_id", _replace_pii_column(FeistelCipher(key)).alias("new")
    )
    return replaced_df.selectExpr("doc_id", "new.*", "size(new.spans) AS n_replaced")


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise `text` as in `pseudonym_report`, preserving nulls and all rows and columns."""
    return docs.withColumn("text", _replace_pii_column(FeistelCipher(key))["text"])


def depseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymise` using the same key."""
    return docs.withColumn(
        "text", _replace_pii_column(FeistelCipher(key, backwards=True))["text"]
    )
