"""Column expressions that normalize stored text for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collate,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    translate,
    when,
)


def lower_case(text: Column | str) -> Column:
    """Lowercase with Unicode's default rules; plain `lower` depends on each executor's JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def normalize_header_name(header: Column | str) -> Column:
    """Convert a header to a column name by lowercasing it and replacing spaces with underscores."""
    return translate(lower_case(header), " ", "_")


def start_year(name: str = "annee_universitaire") -> Column:
    """Extract the start year of an academic year, or null unless it begins with four digits."""
    return when(col(name).rlike("^[0-9]{4}"), substring(name, 1, 4).try_cast("int"))


def card_number(name: str = "cin") -> Column:
    """Strip non-digit characters from an identity card number; return null if no digits remain."""
    return nullif(regexp_replace(name, "[^0-9]+", ""), lit(""))


def normalize_email(name: str = "mail") -> Column:
    """Lowercase an email address; return null if the value does not contain "@"."""
    return when(col(name).contains("@"), lower_case(name))
