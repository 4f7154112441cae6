"""Tests for the tables produced by merging duplicate students. All records are synthetic."""

from rollbook.model import ENROLMENTS
from rollbook.plans.merges import (
    DISCARDED_ENROLMENTS,
    MERGED_STUDENT_CODES,
    merge_students,
)
from rollbook.sources.dataset import Dataset
from tests.support.tables import to_multiset, make_rows


def test_merges_transitive_student_matches_and_deduplicates_enrolments(
    spark, make_data
):
    year_and_track = ("2024-2025", "P")
    data_dir = make_data(
        etudiants=make_rows(
            "code_etudiant nom adresse cin mail",
            ("B", "Second", "", "1-2", "b@test.example"),
            ("A", None, None, "12", None),
            ("C", "Third", "Rue 3", None, "B@test.example"),
            ("D", "Alone", None, None, None),
        ),
        inscriptions=make_rows(
            " ".join(ENROLMENTS.names[:5]),
            ("I1", "C", *year_and_track, "L1"),
            ("I2", "A", *year_and_track, "L1"),
            ("I3", "B", *year_and_track, None),
            ("I4", "C", *year_and_track, None),
            ("I5", "unknown", *year_and_track, "L1"),
        ),
    )
    target = Dataset(spark, data_dir).trial_warehouse()
    merge_students(target)
    students_df = target["etudiants"].select("code_etudiant", "nom", "adresse")
    assert to_multiset(students_df) == to_multiset(
        [("A", "Second", ""), ("D", "Alone", None)]
    )
    assert dict(target[MERGED_STUDENT_CODES].collect()) == {
        "A": "A",
        "B": "A",
        "C": "A",
        "D": "D",
    }
    student_by_enrolment = dict(
        target["inscriptions"].select("code_inscription", "code_etudiant").collect()
    )
    assert student_by_enrolment == {"I1": "A", "I3": "A", "I4": "A", "I5": "unknown"}
    assert target[DISCARDED_ENROLMENTS].collect() == [
        ("I2", "A", *year_and_track, "L1", None, "A", "I1")
    ]
