"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rollbook.queries import quality, quality_sql
from tests.support.tables import run_sql


@pytest.fixture(scope="module", params=["tangled_data", "large_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def value_counts(folder):
    counts = defaultdict(Counter)
    for column, value, n_rows in run_sql(folder, quality_sql.EXACT_VALUE_COUNTS)[1]:
        counts[column][value] = n_rows
    return counts


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_headcounts_within_error_bounds(spark, folder):
    _, exact = run_sql(folder, quality_sql.EXACT_HEADCOUNTS)
    actual = {
        row[:2]: row[2:] for row in quality.approx_headcounts(spark, folder).collect()
    }
    assert actual == {
        (year, level): (n, approx_estimate(n_students))
        for year, level, n, n_students in exact
    }


def test_approx_sheet_profile_within_error_bounds(spark, folder, value_counts):
    profile = quality.approx_sheet_profile(spark, folder).collect()
    assert len(profile) == 22
    for column, n_values, n_distinct, *lengths in profile:
        counts = value_counts[column]
        assert (n_values, n_distinct) == (counts.total(), approx_estimate(len(counts)))
        for quantile, length in zip((0.5, 0.95, 0.99), lengths):
            assert length in (set(map(len, counts)) or {None})
            n_below = sum(n for value, n in counts.items() if len(value) < length)
            n_at_or_below = sum(
                n for value, n in counts.items() if len(value) <= length
            )
            assert n_below <= (quantile + 0.001) * n_values
            assert n_at_or_below >= (quantile - 0.001) * n_values


def test_approx_hot_keys_within_error_bounds(spark, folder, value_counts):
    total = pq.read_metadata(f"{folder}/raw_enrolments.parquet").num_rows
    estimates = {
        row[:2]: row.n_rows for row in quality.approx_hot_keys(spark, folder).collect()
    }
    for (column, value), estimate in estimates.items():
        assert value_counts[column][value] >= total / 2000
        assert abs(estimate - value_counts[column][value]) <= total / 2000
    for column in (
        "code_inscription",
        "code_etudiant",
        "id_parcours_caractere",
        "cin",
        "mail",
    ):
        frequent_values = [
            value for value, n in value_counts[column].items() if n >= total / 1000
        ]
        assert all((column, value) in estimates for value in frequent_values)
