"""Tests that paginated listings contain the same records as unpaginated listings."""

from itertools import batched

import pytest

from rollbook.queries.reports_sql import STRUCTURE_CHILDREN, STUDENT_DOSSIERS
from rollbook.reports.listings import (
    paginate_structure_children,
    paginate_student_profiles,
)
from rollbook.sources.dataset import Dataset
from tests.support.tables import to_multiset, run_sql


@pytest.mark.parametrize("page_size", [2, 1000])
def test_combined_pages_match_unpaginated_student_profiles(
    spark, tangled_data, page_size
):
    pages = paginate_student_profiles(Dataset(spark, tangled_data), page_size).collect()
    enrolments_by_student = {}
    for page in pages:
        enrolments_by_student.setdefault(page[:3], []).extend(page.enrolments)

    _, expected = run_sql(tangled_data, STUDENT_DOSSIERS)
    assert to_multiset(
        (*student, sorted(enrolments))
        for student, enrolments in enrolments_by_student.items()
    ) == to_multiset(expected)
    assert all(
        page.n_enrolments == len(enrolments_by_student[page[:3]]) for page in pages
    )
    assert (len(pages) > len(expected)) == (page_size == 2)


def test_structure_children_are_paginated_in_order(spark, medium_data):
    expected = [
        (table, key, page_number, page, n_children)
        for table, key, children, n_children in run_sql(
            medium_data, STRUCTURE_CHILDREN
        )[1]
        for page_number, page in enumerate(list(batched(children, 3)) or [()], start=1)
    ]
    assert to_multiset(
        paginate_structure_children(Dataset(spark, medium_data), page_size=3)
    ) == to_multiset(expected)
