"""Tests for cell cleaning and parsing. All malformed values are synthetic."""

import sys
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType

from rollbook.functions import cells, text
from rollbook.functions.sql import literal
from tests.support import row_by_row
from tests.support import spark as session


def apply_to_values(spark, function, values):
    df = spark.createDataFrame(pa.table({"cell": pa.array(list(values), pa.string())}))
    return dict(df.select("cell", function("cell")).collect())


EXAMPLES = {
    cells.clean_cell: {
        "\té a ": "é a",
        "   ": "",
        " NA ": "NA",
        "na": "na",
        " 007 ": "007",
        "\u200bx": "\u200bx",
        **dict.fromkeys([None, "", "NA", "#N/A N/A", "None", "-1.#QNAN"]),
    },
    cells.to_nullable_int: {
        **dict.fromkeys(["2019", "2019.9", "+2019.", "0000000000002019"], 2019),
        "-1.9": -1,
        "-2147483648.9": -(2**31),
        **dict.fromkeys(
            [None, "", "inconnu", "2019D", "2147483648", "1e3", ".5", "٢٠١٩", "1 2"]
        ),
    },
    cells.is_bad_integer: {
        None: False,
        "N/A": False,
        " 12.0 ": False,
        " ": True,
        " NA": True,
    },
    cells.parse_date_dayfirst: {
        **dict.fromkeys(
            ["03/04/2001", "3-4-2001", "3.4.01", "2001-4-3"], date(2001, 4, 3)
        ),
        **dict.fromkeys(
            ["03/04/2001 9:00", "2001-04-03T10:00:00.25"], date(2001, 4, 3)
        ),
        "04/25/2001": date(2001, 4, 25),
        "1/1/69": date(1969, 1, 1),
        "1/1/68": date(2068, 1, 1),
        "29/02/00": date(2000, 2, 29),
        "22/09/1677": date(1677, 9, 22),
        "11/04/2262": date(2262, 4, 11),
        **dict.fromkeys(
            ["21/09/1677", "12/04/2262", "29/02/1900", "31/02/2001", "02/30/2001"]
        ),
        **dict.fromkeys(
            ["04-25-2001", "2001/04/03", "3/4-2001", "3/4/201", "3/4/0098", "2001"]
        ),
        **dict.fromkeys(
            [None, "", "vers 1998", "03/04/2001 9h", "3/4/2001\n3/4/2001", "epoch"]
        ),
    },
    text.start_year: {
        "2016/2017": 2016,
        "0012": 12,
        "201": None,
        " 2016": None,
        "+201": None,
    },
    text.card_number: {"901 001-9": "9010019", "NÉANT": None, None: None},
    text.lower_case: {"ÉLI": "éli", "ΟΔΟΣ": "οδος", "İ": "i\u0307"},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function, ansi):
    with session.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            apply_to_values(spark, function, EXAMPLES[function]) == EXAMPLES[function]
        )


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(cells.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_length_counts_code_points_after_cleaning(spark):
    expected = {"😀😀😀": False, "  abc\t": False, "abcd": True, "abe\u0301": True}
    assert (
        apply_to_values(spark, lambda name: cells.is_too_long(name, 3), expected)
        == expected
    )


def test_clean_key_normalizes_numeric_and_text_keys_to_strings(spark):
    numbers_df = spark.sql(
        "VALUES 12.0D, 341234567.0D, 2.5D, double('NaN'), NULL"
    ).toDF("key")
    keys_df = numbers_df.select(
        cells.clean_key("key", numbers_df.schema["key"].dataType)
    )
    assert [key for (key,) in keys_df.collect()] == [
        "12",
        "341234567",
        "2.5",
        None,
        None,
    ]
    text_keys = apply_to_values(
        spark, lambda name: cells.clean_key(name, StringType()), [" 07"]
    )
    assert text_keys == {" 07": "07"}


def test_sql_literal_round_trips_special_characters(spark):
    value = 'l\'eau \\n \\ "x" % _ \n 😀'
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


_number = st.integers(0, 33).flatmap(lambda n: st.sampled_from([str(n), f"{n:02}"]))
_year_strategy = st.integers(0, 99).map("{:02}".format) | st.integers(1600, 2300).map(
    str
)
_time_strategy = st.sampled_from(["", "", " 7:05", "T23:59:59.5", " 7", "  7:05"])
_date_strategy = st.builds(
    lambda parts, separator, time: separator.join(parts) + time,
    st.tuples(_number, _number, _year_strategy)
    | st.tuples(_year_strategy, _number, _number),
    st.sampled_from("//-. "),
    _time_strategy,
)


@pytest.mark.parametrize(
    ("function", "model", "values"),
    [
        (cells.clean_text, str.strip, st.text(cells.WHITE_SPACE + "aà€😀\u200b\u0080")),
        (
            cells.to_nullable_int,
            row_by_row.integer,
            st.text("0012789.+-e", max_size=12),
        ),
        (cells.parse_date_dayfirst, row_by_row.day, _date_strategy),
    ],
    ids=["text", "integers", "dates"],
)
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_matches_python_reference_implementation(spark, function, model, values, data):
    samples = data.draw(st.lists(values, min_size=60, max_size=60))
    assert apply_to_values(spark, function, samples) == {
        value: model(value) for value in samples
    }
