"""Tests that diffing large table snapshots uses little disk space. All records are synthetic."""

import os
from urllib.parse import urlparse

from rollbook.plans import drills
from rollbook.queries import imports, imports_sql
from rollbook.sources.dataset import Dataset
from rollbook.sources.scratch import materialize
from tests.support.bulk import in_bulk
from tests.support.tables import to_multiset, make_rows, run_sql, make_enrolment_dataset


def test_large_snapshots_are_compared_without_shuffle(spark, make_data):
    def make_student_dataset(*values):
        return Dataset(
            spark, make_data(etudiants=make_rows("code_etudiant nom prenoms", *values))
        )

    old = make_student_dataset(
        ("same", None, "a"), ("moved", "a", None), ("blank", "", "a"), ("e", "a", "a")
    )
    new = make_student_dataset(
        ("same", None, "a"), ("moved", None, "a"), ("blank", None, "a"), ("E", "a", "a")
    )
    with in_bulk(spark) as shuffles:
        digests_df = materialize(drills.row_digests_by_state({"old": old, "new": new}))
    assert to_multiset(
        digests_df.selectExpr("entity", "record_key", "old IS NULL", "old = new")
    ) == to_multiset(
        [
            ("etudiants", "same", False, True),
            ("etudiants", "moved", False, False),
            ("etudiants", "blank", False, False),
            ("etudiants", "e", False, None),
            ("etudiants", "E", True, None),
        ]
    )
    assert not shuffles


def test_catalog_import_deletes_snapshot_diff_scratch_files(
    spark, make_data, monkeypatch
):
    data_dir = make_data(
        **make_enrolment_dataset([("a", "L1"), ("b", "L2")], [("b", "L3"), ("c", "M1")])
    )
    original_table_changes = drills.table_changes
    scratch_files = []

    def spy_table_changes(before, after):
        with in_bulk(spark):
            changes_df = original_table_changes(before, after)
        scratch_files.extend(urlparse(url).path for url in changes_df.inputFiles())
        return changes_df

    monkeypatch.setattr(drills, "table_changes", spy_table_changes)
    _, expected = run_sql(data_dir, imports_sql.IMPORT_INTO_CATALOG)
    assert to_multiset(imports.import_into_catalog(spark, data_dir)) == to_multiset(
        expected
    )
    assert scratch_files and not any(map(os.path.exists, scratch_files))
