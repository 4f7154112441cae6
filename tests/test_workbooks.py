"""Tests for reading XLSX files. All records and corrupt files are synthetic."""

import os
from collections import Counter
from datetime import datetime

import pytest

from rollbook.model import ENROLMENT_SHEET, SOURCE_POSITION_COLUMNS, SHEETS, TABLES
from rollbook.plans.imports import REFUSED_WORKBOOKS, import_workbooks
from rollbook.queries import imports, steps, workbooks
from rollbook.queries.rules_sql import (
    ancestor_joins,
    enrolment_import_ctes,
    build_query,
    structure_import_ctes,
    union_all,
    full_import_ctes,
)
from rollbook.sources import drop_folder
from rollbook.sources.dataset import Dataset
from rollbook.sources.drop_folder import read_drop_folder
from rollbook.sources.xlsx import ROWS_PER_PART, iter_first_sheet_rows
from tests.support.spark import settings
from tests.support.tables import (
    RECEIVED_AT,
    to_multiset,
    make_rows,
    run_sql,
    write_dataset,
)
from tests.support.tangled import generate_dirty_tables
from tests.support.xlsx_files import (
    with_compression_method,
    build_xlsx_from_texts,
    build_xlsx_from_xml,
)

REQUIRED_COLUMNS = list(ENROLMENT_SHEET.required)
NUMBER_FORMATS = [
    0,
    14,
    "dd/mm/yyyy",
    '"day "0',
    "[Red]0.00",
    "h:mm",
    "mmm",
    "[h]:mm",
    r"0\d",
]


def make_archive_rows(**files):
    columns = "src_file sheet_kind received_at content"
    return make_rows(
        columns, *((name, "enrolments", RECEIVED_AT, files[name]) for name in files)
    )


def parse_cell_text(cell, **options):
    shared_strings = [
        "<t> N/A </t>",
        "<r><t>Ra</t></r><r><t>ko</t></r><rPh><t>sound</t></rPh>",
        "<t/>",
    ]
    content = build_xlsx_from_xml(
        f"<row>{cell}</row>", shared_strings, NUMBER_FORMATS, **options
    )
    return dict(iter_first_sheet_rows(content)).get(1, {}).get(1)


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ('<c t="s"><v>0</v></c>', " N/A "),
        ('<c t="s"><v>1</v></c>', "Rako"),
        ('<c t="s"><v>2</v></c>', None),
        (
            '<c t="inlineStr"><is><t>a_x000D_b_x005F_x0041__xD800_</t></is></c>',
            "a\rb_x0041_",
        ),
        ('<c t="str"><f>A2</f><v>007</v></c>', "007"),
        ("<c><f>1+1</f></c>", None),
        ('<c t="e"><v>#N/A</v></c>', None),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="d"><v>2001-04-03T10:00:00Z</v></c>', "2001-04-03"),
        ("<c><v>2019.0</v></c>", "2019"),
        ("<c><v>3.41E+8</v></c>", "341000000"),
        ("<c><v>-1.50E-7</v></c>", "-0.00000015"),
        ("<c><v>-0.0</v></c>", "0"),
        ("<c><v>12345678901234567890</v></c>", "12345678901234567890"),
        ('<c s="1"><v>36984.99</v></c>', "2001-04-03"),
        ('<c s="2"><v>59</v></c>', "1900-02-28"),
        ('<c s="6"><v>61</v></c>', "1900-03-01"),
        ('<c s="1"><v>99999999999</v></c>', "99999999999"),
        *((f'<c s="{style}"><v>12.5</v></c>', "12.5") for style in (3, 4, 5, 7, 8)),
    ],
)
def test_parses_cell_values_as_text(cell, expected):
    assert parse_cell_text(cell) == expected


def test_dates_use_workbook_date_system():
    assert parse_cell_text('<c s="1"><v>35522</v></c>', from_1904=True) == "2001-04-03"


def test_preserves_cell_positions_and_skips_corrupt_files(spark, make_data):
    sparse_xlsx = build_xlsx_from_xml(
        '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row r="9"/>'
    )
    rows_xml = "<row><c><v>5</v></c></row>" * (2 * ROWS_PER_PART + 1)
    files = make_archive_rows(
        sparse=sparse_xlsx,
        long=build_xlsx_from_xml(rows_xml),
        broken_late=build_xlsx_from_xml(rows_xml + "<row>"),
        cut_off=sparse_xlsx[:300],
        text=b"a;b",
        empty=b"",
    )
    expected = [("long", n + 1, 1, "5") for n in range(2 * ROWS_PER_PART + 1)]
    expected += [("sparse", 3, 28, "1"), ("sparse", 3, 29, "2")]
    assert to_multiset(
        workbooks.read_workbook_cells(spark, make_data(workbooks=files))
    ) == to_multiset(expected)


def test_header_validation_report(spark, make_data):
    optional = sorted(ENROLMENT_SHEET.optional)
    extra_names = ["id_parcours_caractere", "mail", "été"]
    files = make_archive_rows(
        fine=build_xlsx_from_texts(
            [
                [*REQUIRED_COLUMNS, "ID Parcours Caractere", "MAIL", "Été"],
                [],
                [None, "x"],
            ]
        ),
        faulty=build_xlsx_from_texts(
            [[*REQUIRED_COLUMNS[1:], " code_inscription", "Nom", *optional]]
        ),
        headless=build_xlsx_from_texts([[], REQUIRED_COLUMNS]),
        text=b"a;b",
    )
    files.append(files[0] | {"src_file": "unknown", "sheet_kind": "grades"})
    data_dir = make_data(workbooks=files)
    report = {
        row[0]: row[2:]
        for row in workbooks.check_workbook_headers(spark, data_dir).collect()
    }
    assert report == {
        "fine": (
            "ok",
            [],
            [],
            [name for name in optional if name != "mail"],
            ["été"],
            1,
        ),
        "faulty": (
            "bad_header",
            ["code_inscription"],
            ["nom"],
            [],
            ["_code_inscription"],
            0,
        ),
        "headless": ("bad_header", sorted(REQUIRED_COLUMNS), [], optional, [], 1),
        "text": ("unreadable", None, None, None, None, None),
        "unknown": ("ok", [], [], [], sorted(REQUIRED_COLUMNS + extra_names), 1),
    }
    assert to_multiset(steps.conform_columns(spark, data_dir)) == to_multiset(
        (n, 1, 1) for n in report["fine"][3]
    )
    header_variants_df = steps.normalize_headers(spark, data_dir).where(
        "column_name = 'nom'"
    )
    expected = [
        ("enrolments", "nom", 2),
        ("enrolments", "Nom", 1),
        ("grades", "nom", 1),
    ]
    assert to_multiset(header_variants_df.drop("column_name")) == to_multiset(expected)


def test_track_alias_takes_precedence_and_blank_rows_leave_index_gaps(spark, make_data):
    header = ["id_parcours_caractere", "extra", *REQUIRED_COLUMNS]
    data_rows = [
        ["alias", None, *REQUIRED_COLUMNS],
        [],
        [None, None, *REQUIRED_COLUMNS],
        [None, "x"],
    ]
    content = build_xlsx_from_texts([header, *data_rows])
    sheet_df = workbooks.read_enrolment_workbooks(
        spark, make_data(workbooks=make_archive_rows(file=content))
    )
    expected = [
        (0, "alias", "nom", None),
        (2, None, "nom", None),
        (3, None, None, None),
    ]
    assert to_multiset(
        sheet_df.select("src_row", "id_parcours", "nom", "mail")
    ) == to_multiset(expected)


def test_archive_with_special_file_names_round_trips_through_drop_folder(
    spark, make_data
):
    names = [
        "a b+c.xlsx",
        "/abs//x",
        "../up",
        "_hidden/.x",
        "é😀:*?[1]%41",
        "k=v/x",
        "dir/",
        "",
    ]
    files = make_archive_rows(**{name: name.encode() for name in names})
    files[0] |= {
        "received_at": datetime(2026, 9, 27, 2, 50, 1, 123456),
        "sheet_kind": "a/b",
    }
    data = Dataset(spark, make_data(workbooks=files))
    assert to_multiset(read_drop_folder(spark, data.drop_folder())) == to_multiset(
        files
    )


def test_manually_added_files_are_loaded_or_rejected_with_reason(spark, tmp_path):
    header = ["Institution ID", "institution_nom", "institution_type"]
    files = {
        "100% new.XLSX": build_xlsx_from_texts([header, ["U1", "Alpha", "Public"]]),
        "short.xlsx": build_xlsx_from_texts([header[:2], ["U2", "Beta"]]),
        "empty.xlsx": b"",
        "corrupt.xlsx": with_compression_method(build_xlsx_from_texts([header]), 12),
        "notes.txt": b"not a workbook",
    }
    os.makedirs(tmp_path / "drop box" / "institutions")
    for name, content in files.items():
        (tmp_path / "drop box" / "institutions" / name).write_bytes(content)

    target = import_workbooks(
        spark, str(tmp_path / "drop box"), str(tmp_path / "target")
    )
    assert target["institutions"].collect() == [("U1", "Alpha", "Public", None)]
    assert target["outcomes_institutions"].first().src_file == "100% new.XLSX"
    assert dict(target[REFUSED_WORKBOOKS].select("src_file", "reason").collect()) == {
        "short.xlsx": "missing columns institution_type",
        "empty.xlsx": "BadZipFile: File is not a zip file",
        "corrupt.xlsx": "OSError: Invalid data stream",
    }


def test_partition_count_scales_with_drop_folder_size(spark, tmp_path, monkeypatch):
    for i in range(100):
        (tmp_path / f"{i}.xlsx").write_bytes(bytes(1000))
    monkeypatch.setattr(drop_folder, "BYTES_PER_TASK", 2000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        assert 50 <= read_drop_folder(spark, str(tmp_path)).rdd.getNumPartitions() < 100


@pytest.fixture(scope="module")
def twin_data(tmp_path_factory):
    """Build a dataset whose workbooks contain exactly the rows of its raw tables, in varying layouts."""
    tables = generate_dirty_tables(seed=2)
    tables["workbooks"] = []
    for kind, sheet in SHEETS.items():
        raw_rows = tables[sheet.raw_table]
        for row in raw_rows:
            row |= {"src_file": f"{kind}/{row['src_file']}", "received_at": RECEIVED_AT}
        for file_index, file in enumerate(
            sorted({row["src_file"] for row in raw_rows})
        ):
            columns = sorted(
                map(sheet.raw_name, sheet.cells), reverse=file_index % 2 == 0
            )
            file_rows = [row for row in raw_rows if row["src_file"] == file]
            values_by_row = {
                row["src_row"]: [row[name] for name in columns] for row in file_rows
            }
            header = [
                name.replace("_", " ").upper() if file_index % 3 else name
                for name in columns
            ]
            data_rows = [
                values_by_row.get(n, []) for n in range(max(values_by_row) + 1)
            ]
            content = build_xlsx_from_texts(
                [header, *data_rows], inline=file_index % 2 == 1
            )
            tables["workbooks"].append(
                make_archive_rows(**{file: content})[0] | {"sheet_kind": kind}
            )
    return write_dataset(tmp_path_factory.mktemp("twins"), tables), tables


def test_cell_values_round_trip_for_all_sheet_kinds(spark, twin_data):
    data_dir, tables = twin_data
    expected = Counter(
        (*(row[name] for name in SOURCE_POSITION_COLUMNS), name, row[name])
        for sheet in SHEETS.values()
        for row in tables[sheet.raw_table]
        for name in map(sheet.raw_name, sheet.cells)
        if row[name]
    )
    assert to_multiset(steps.read_workbooks(spark, data_dir)) == expected


def test_workbook_import_matches_raw_table_import(spark, twin_data):
    data_dir, _ = twin_data
    sql = build_query(
        full_import_ctes("new"),
        f"""SELECT i.*, o.src_file, o.src_row, e.nom, e.naissance_date, e.mail, p.label, u.nom
        FROM {ancestor_joins("new_")} JOIN new_inscriptions_outcomes o
        ON o.code_inscription = i.code_inscription AND o.outcome = 'accepted'""",
    )
    _, expected = run_sql(data_dir, sql)
    assert expected and to_multiset(
        imports.import_all_from_workbooks(spark, data_dir)
    ) == to_multiset(expected)


def test_named_workbook_import_report_matches_raw_table_outcomes(spark, twin_data):
    data_dir, _ = twin_data
    changed_rows_sql = union_all(
        f"SELECT '{name}' AS entity, {table.key} AS record_key, 'accepted' AS outcome, 1 AS one "
        f"FROM (FROM new_{name} EXCEPT FROM {name})"
        for name, table in TABLES.items()
    )
    sql = build_query(
        structure_import_ctes("new"),
        enrolment_import_ctes("new"),
        f"""SELECT src_file, entity, outcome, count(*), count(one)
        FROM (FROM new_structure_log UNION ALL FROM new_enrolment_log)
        LEFT JOIN ({changed_rows_sql}) USING (entity, record_key, outcome) GROUP BY ALL""",
    )
    assert to_multiset(imports.import_named_workbooks(spark, data_dir)) == to_multiset(
        run_sql(data_dir, sql)[1]
    )
