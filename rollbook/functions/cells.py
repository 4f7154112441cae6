"""Clean and parse raw cells: missing-value markers, whitespace, integers and day-first dates.

Every function takes a column name and returns a built-in Spark expression. None of them raises on
bad input or depends on the session's time zone, locale or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, FractionalType

from rollbook.functions.sql import identifier, literal, literals
from rollbook.model import DATE, INTEGER

# Strings that spreadsheets and data tools use to represent a missing value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All Unicode whitespace characters; the ideographic space U+3000 is the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Dates outside the range of a nanosecond timestamp are treated as typos.
EARLIEST_DAY = "1677-09-22"
LATEST_DAY = "2262-04-11"

_INTEGER = r"^([+-]?\d+)(?:\.\d*)?\z"

# Capture groups 1-3, 4-7 and 8-10. Month-first applies only if the second number cannot be a month.
_DAY_LAYOUTS = (
    r"(\d\d?)/(1[3-9]|[23]\d)/(\d{4}|\d\d)",
    r"(\d\d?)([/.-])(\d\d?)\5(\d{4}|\d\d)",
    r"(\d{4})-(\d\d?)-(\d\d?)",
)
_YEAR_MONTH_DAY = "$3$7$8-$1$6$9-$2$4$10"
_TIME = r"[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?"


def _nullify_markers_sql(expr: str, markers: Sequence[str]) -> str:
    return f"if({expr} IN ({literals(markers)}), NULL, {expr})" if markers else expr


def _trim_sql(expr: str) -> str:
    return f"btrim({expr}, {literal(WHITE_SPACE)})"


def _clean_cell_sql(name: str) -> str:
    return _trim_sql(_nullify_markers_sql(identifier(name), MISSING_MARKERS))


def _parse_integer_sql(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, r'{_INTEGER}', 1) AS int)"


def null_if_missing(name: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace exact matches of a missing-value marker with null; padded markers are kept as text."""
    return F.expr(_nullify_markers_sql(identifier(name), markers))


def clean_text(name: str) -> Column:
    """Trim leading and trailing whitespace, preserving case, accents and inner spaces."""
    return F.expr(_trim_sql(identifier(name)))


def clean_cell(name: str) -> Column:
    """Apply `null_if_missing`, then `clean_text`.

    Not idempotent: a whitespace-only cell becomes the empty string, which a second pass would
    treat as a missing-value marker.
    """
    return F.expr(_clean_cell_sql(name))


def _cast_to_string_sql(expr: str, data_type: DataType) -> str:
    if not isinstance(data_type, FractionalType):
        return f"cast({expr} AS string)"
    as_integer = f"try_cast({expr} AS decimal(38, 0))"
    return (
        f"CASE WHEN isnan({expr}) THEN NULL WHEN {expr} = {as_integer} THEN cast({as_integer} AS string) "
        f"ELSE cast({expr} AS string) END"
    )


def cast_cell_to_string(name: str, data_type: DataType) -> Column:
    """Cast a typed value to a string; NaN becomes null, and 12.0 becomes "12" rather than "12.0"."""
    return F.expr(_cast_to_string_sql(identifier(name), data_type))


def clean_key(name: str, data_type: DataType) -> Column:
    """Cast a key of any type to a trimmed string, so that numeric and string keys can be compared."""
    return F.expr(_trim_sql(_cast_to_string_sql(identifier(name), data_type)))


def to_nullable_int(name: str) -> Column:
    """Parse a cleaned cell as a 32-bit integer, truncating any fraction; return null if invalid."""
    return F.expr(_parse_integer_sql(identifier(name)))


def is_bad_integer(name: str) -> Column:
    """Check whether a raw cell, once cleaned, has a value that `to_nullable_int` cannot parse."""
    cell = _nullify_markers_sql(identifier(name), MISSING_MARKERS)
    return F.expr(
        f"{cell} IS NOT NULL AND {_parse_integer_sql(_trim_sql(identifier(name)))} IS NULL"
    )


def is_too_long(name: str, max_length: int) -> Column:
    """Check whether a raw cell, once cleaned, exceeds `max_length` characters; null if missing.

    The byte length is known without scanning the value, so only the rare oversized cell is cleaned.
    """
    byte_length = f"octet_length({identifier(name)})"
    char_length = f"char_length({_clean_cell_sql(name)})"
    return F.expr(f"{byte_length} > {max_length} AND {char_length} > {max_length}")


def parse_date_dayfirst(name: str) -> Column:
    """Parse a cleaned cell as a date, ignoring any time component; return null if invalid.

    The format is detected per value. Supports d/m/y, d-m-y, d.m.y and y-m-d, and falls back to
    m/d/y only where d/m/y is not a valid date. Two-digit years from 69 map to the 1900s and the
    rest to the 2000s.
    """
    date_pattern = rf"(?s)^(?:(?:{'|'.join(_DAY_LAYOUTS)})(?:{_TIME})?\z|.*)"
    normalized = (
        f"regexp_replace({identifier(name)}, r'{date_pattern}', '{_YEAR_MONTH_DAY}')"
    )
    for century, year_pattern in (("19", r"69|[7-9]\d"), ("20", r"\d\d")):
        normalized = (
            f"regexp_replace({normalized}, r'^({year_pattern})-', '{century}$0')"
        )
    parsed_date = f"try_cast({normalized} AS date)"
    in_range = f"{parsed_date} >= DATE '{EARLIEST_DAY}' AND {parsed_date} <= DATE '{LATEST_DAY}'"
    return F.expr(f"if({in_range}, {parsed_date}, NULL)")


def convert_cell(name: str, column_type: str) -> Column:
    """Convert a cleaned cell to the type of its target column."""
    parsers = {DATE: parse_date_dayfirst, INTEGER: to_nullable_int}
    return parsers.get(column_type, col)(name)
