"""Import tests on hand-written sheets with known outcomes. All records are synthetic."""

import pytest

from rollbook.model import ENROLMENT_SHEET, STRUCTURE_SHEET, TABLES
from rollbook.plans import exports, imports, quarantine
from rollbook.plans.drills import Interrupted, FaultInjectingWarehouse
from rollbook.plans.imports import LOAD_REPORT, REJECTS
from rollbook.plans.outcomes import RUN_METADATA_COLUMNS
from rollbook.sources.dataset import Dataset
from rollbook.sources.warehouse import Warehouse
from tests.support.tables import (
    to_multiset,
    make_rows,
    make_enrolment_dataset,
    sheet,
    write_dataset,
)

INSTITUTION_COLUMNS = "institution_id institution_nom institution_type"
INSTITUTIONS = sheet(
    INSTITUTION_COLUMNS,
    (" U1 ", "Université Alpha", "Public"),
    ("U2", "Institut Bêta", "Privé"),
    ("U1", "Autre nom", "Public"),
    (None, "Sans clé", "Public"),
)
STRUCTURE_COLUMNS = (
    "institution_id composante domaine id_mention id_parcours date_creation"
)
STRUCTURE = sheet(
    STRUCTURE_COLUMNS,
    ("U1", "SCI", "ST", "M_INF", "P_GL", "2015.0"),
    ("U1", "SCI ", "ST", "M_INF", "P_RS", "2018.9"),
    ("U2", "DRT", "SS", "M_DRT", "P_PUB", None),
    ("U2", "SCI", "ST", "M_INF", "P_GL", "1999"),
    ("U1", "SCI", "ST", None, "P_X", "2020"),
    ("U1", "SCI", "ST", "M_INF", "P_X", "2020"),
    (None, "LIB", "SS", "M_LIB", "P_LIB", "2021"),
)
ENROLMENT_COLUMNS = (
    "code_inscription code_etudiant annee_universitaire id_parcours_caractere niveau"
)
ENROLMENTS = sheet(
    ENROLMENT_COLUMNS,
    ("I1", "E1", "2023-2024", "P_GL", "L1"),
    ("I2", "E1", "2024-2025", "P_GL", "L2"),
    ("I3", " E1 ", "2024-2025 ", "P_GL", "L2"),
    ("I1", "E1", "2023-2024", "P_RS", "L1"),
    ("I4", "E2", "2023-2024", "P_NONE", "L1"),
    ("I5", "E3", "2023-2024", "P_GL", "L1"),
    ("I6", "E3", "2024-2025", "P_GL", "L2"),
    ("I7", "E2", "2023-2024", "P_PUB", None),
    ("I8", "E2", "2023-2024", "P_PUB", "L1"),
    ("I9", "E4", "2023-2024", "P_GL", "L1"),
    ("I10", "E5", "2023-2024", "P_LIB", "M1"),
    (None, "E6", "2022-2023", "P_GL", "L1"),
)
ENROLMENTS[0]["mail"] = "first@test.example"
ENROLMENTS[5]["bacc_serie"] = " " + "S" * 51
ENROLMENTS[8]["formation"] = "F" * 21
ENROLMENTS[9]["bacc_annee"] = "inconnu"
ENROLMENTS[10]["naissance_date"] = "31/02/2001"

SHEETS = {
    "raw_institutions": INSTITUTIONS,
    "raw_structure": STRUCTURE,
    "raw_enrolments": ENROLMENTS,
}


def keys(target, table_name):
    return {row[0] for row in target[table_name].collect()}


def get_outcome_counts(target, entity):
    return {
        row.outcome: row.n
        for row in target[LOAD_REPORT].collect()
        if row.entity == entity
    }


def snapshot_tables(target):
    return {
        name: to_multiset(target[name].drop(*RUN_METADATA_COLUMNS))
        for name in (*TABLES, REJECTS, LOAD_REPORT)
    }


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("sheets"), SHEETS))


@pytest.fixture(scope="module")
def loaded(spark, data, tmp_path_factory):
    return imports.import_sheets(
        spark, data.sheet_paths(), str(tmp_path_factory.mktemp("target"))
    )


def test_structure_deduplication_keeps_first_row_per_key(loaded):
    assert to_multiset(
        loaded["institutions"].select("id_institution", "nom")
    ) == to_multiset([("U1", "Université Alpha"), ("U2", "Institut Bêta")])
    faculties = dict(loaded["composantes"].select("code", "id_institution").collect())
    assert faculties == {"SCI": "U1", "DRT": "U2", "LIB": None}
    tracks = dict(loaded["parcours"].select("id_parcours", "date_creation").collect())
    assert tracks == {"P_GL": 2015, "P_RS": 2018, "P_PUB": None, "P_LIB": 2021}
    assert get_outcome_counts(loaded, "parcours") == {
        "accepted": 4,
        "duplicate": 2,
        "missing_key": 1,
    }


def test_years_and_students_load_when_enrolment_is_rejected(loaded):
    assert keys(loaded, "annees_universitaires") == {
        "2022-2023",
        "2023-2024",
        "2024-2025",
    }
    emails = dict(loaded["etudiants"].select("code_etudiant", "mail").collect())
    assert emails == {"E1": "first@test.example", "E2": None, "E5": None, "E6": None}


def test_enrolment_deduplication_keeps_last_valid_row(loaded):
    tracks = dict(
        loaded["inscriptions"].select("code_inscription", "id_parcours").collect()
    )
    assert tracks == {"I1": "P_RS", "I2": "P_GL", "I10": "P_LIB"}
    expected = {
        "accepted": 3,
        "superseded": 1,
        "uq": 1,
        "fk": 4,
        "data": 1,
        "missing_key": 2,
    }
    assert get_outcome_counts(loaded, "inscriptions") == expected


def test_rejects_include_error_detail_and_source_row(loaded):
    details = {
        (row.record_key, row.src_row): row.detail for row in loaded[REJECTS].collect()
    }
    assert details["E3", 5] == "bacc_serie has 51 characters, over 50"
    assert details["E4", 9] == 'bacc_annee "inconnu" is no 32-bit integer'
    assert details["I4", 4] == 'id_parcours "P_NONE" is not in parcours'
    assert details["I3", 2].endswith("is already held by I2")
    assert len(details) == 8


@pytest.mark.parametrize(
    ("row", "outcome"),
    [
        (("U3", "Institut Bêta", "Privé"), "uq"),
        (("U4", None, "Public"), "other"),
        (("U5", "Gamma", "Semi-public"), "data"),
    ],
)
def test_invalid_institution_aborts_structure_load(spark, make_data, row, outcome):
    institutions = INSTITUTIONS + sheet(INSTITUTION_COLUMNS, row, file="b.xlsx")
    data = Dataset(spark, make_data(**SHEETS | {"raw_institutions": institutions}))
    target = data.trial_warehouse()
    imports.load_structure(data.sheets(), target)
    expected = {"withheld": 2, "duplicate": 1, "missing_key": 1, outcome: 1}
    assert (
        get_outcome_counts(target, "institutions"),
        get_outcome_counts(target, "domaines"),
    ) == (expected, {})
    assert keys(target, "institutions") == keys(target, "domaines") == set()
    assert [reject.record_key for reject in target[REJECTS].collect()] == [row[0]]


def test_invalid_structure_row_blocks_only_structure_sheet_tables(spark, make_data):
    orphan = ("U9", "NEW", "ST", "M", "P", None)
    structure = STRUCTURE + sheet(STRUCTURE_COLUMNS, orphan, file="b.xlsx")
    existing_tables = {"parcours": make_rows("id_parcours", ("P_LIB",))}
    data = Dataset(
        spark, make_data(**SHEETS | existing_tables | {"raw_structure": structure})
    )
    target = data.trial_warehouse()
    imports.load_all(data.sheets(), target)
    assert get_outcome_counts(target, "composantes") == {
        "withheld": 3,
        "duplicate": 4,
        "fk": 1,
    }
    assert get_outcome_counts(target, "domaines") == {"withheld": 2, "duplicate": 6}
    assert (keys(target, "domaines"), keys(target, "parcours")) == (set(), {"P_LIB"})
    assert (keys(target, "institutions"), keys(target, "inscriptions")) == (
        {"U1", "U2"},
        {"I10"},
    )


def test_next_load_reuses_released_natural_key_and_overwrites_rejects(spark, make_data):
    key_prefix = ("E1", "2024-2025", "P")
    data_dir = make_data(
        parcours=make_rows("id_parcours", ("P",)),
        inscriptions=make_rows(
            ENROLMENT_COLUMNS.replace("_caractere", ""), ("I2", *key_prefix, "L2")
        ),
        raw_enrolments=sheet(
            ENROLMENT_COLUMNS, ("I2", *key_prefix, "L3"), ("I11", *key_prefix, "L2")
        ),
    )
    data = Dataset(spark, data_dir)
    target = data.trial_warehouse()
    imports.load_enrolments(data.sheet(ENROLMENT_SHEET), target)
    assert (keys(target, "inscriptions"), target[REJECTS].count()) == ({"I2"}, 1)
    imports.load_enrolments(data.sheet(ENROLMENT_SHEET), target)
    assert (keys(target, "inscriptions"), target[REJECTS].count()) == ({"I2", "I11"}, 0)


@pytest.mark.parametrize("table", ["parcours", "inscriptions"])
def test_restart_skips_completed_steps_and_matches_uninterrupted_run(
    spark, data, loaded, table
):
    root = data.trial_warehouse().root
    with pytest.raises(Interrupted):
        imports.load_all(
            data.sheets(), FaultInjectingWarehouse(spark, root, table), "autumn"
        )
    target = Warehouse(spark, root)
    assert keys(target, "institutions") and not keys(target, table)

    committed_version = target.version("institutions")
    imports.load_all(data.sheets(), target, "autumn")
    assert target.version("institutions") == committed_version
    assert snapshot_tables(target) == snapshot_tables(loaded)


def test_reused_run_id_loads_new_sheets_and_skips_unchanged_sheets(spark, make_data):
    first, second = (
        Dataset(spark, make_data(**make_enrolment_dataset([], [(code, code)])))
        for code in "AB"
    )
    target = first.trial_warehouse()
    for data in (first, second, second):
        imports.load_enrolments(data.sheet(ENROLMENT_SHEET), target, "autumn")
    assert keys(target, "inscriptions") == {"A", "B"}
    assert target.notes(imports.REJECT_HISTORY)["run_number"] == 2


def test_load_raises_when_target_tables_are_missing(data):
    with pytest.raises(KeyError, match="has no table"):
        imports.load_all(data.sheets(), data.trial_warehouse([]))


def test_student_quarantine_preserves_raw_values(data):
    quarantined_df = quarantine.quarantine_students(
        data.sheet(ENROLMENT_SHEET), data.trial_warehouse()
    )
    expected = [("E3", " " + "S" * 51, 2, 6), ("E4", None, 1, None)]
    actual_df = quarantined_df.select(
        "code_etudiant", "raw.bacc_serie", "sheet_rows", "valid_row"
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_retry_loads_resolved_rows_and_keeps_invalid_rows_quarantined(data, loaded):
    target = data.trial_warehouse()
    imports.load_enrolments(data.sheet(ENROLMENT_SHEET), target)
    quarantine.quarantine_enrolments(target)
    imports.load_structure(data.sheets(), target)
    for n_retried in (9, 4):
        assert quarantine.retry_orphan_enrolments(target).count() == n_retried
        assert to_multiset(target["inscriptions"]) == to_multiset(
            loaded["inscriptions"]
        )
        remaining_df = target[quarantine.ENROLMENT_QUARANTINE].select(
            "src_row", "outcome"
        )
        assert to_multiset(remaining_df) == to_multiset(
            {2: "uq", 4: "fk", 5: "fk", 6: "fk", 8: "data", 9: "fk"}.items()
        )


def test_roster_export_partitions_by_year_and_overwrites_previous_export(
    spark, loaded, tangled_data
):
    dirty_dataset = Dataset(spark, tangled_data)
    target = dirty_dataset.trial_warehouse([])
    exports.export_year_rosters(dirty_dataset, target)
    exports.export_year_rosters(loaded, target)
    partition_dirs = {
        file.split("/")[-2] for file in target["year_rosters"].inputFiles()
    }
    assert partition_dirs == {"year=2023-2024", "year=2024-2025"}
