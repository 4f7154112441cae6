"""Tests for reading sheets with varying headers and column types."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.model import ENROLMENT_SHEET, SOURCE_POSITION_COLUMNS, TABLES
from rollbook.operators.columns import HeaderError
from rollbook.queries import steps
from rollbook.sources.sheets import conform_sheet, read_sheets, stream_sheet
from tests.support.tables import to_multiset, read_rows


def create_enrolment_df(spark, **cells):
    required = dict.fromkeys(ENROLMENT_SHEET.required, "'x'")
    column_exprs = {"src_file": "'a.xlsx'", "src_row": "0"} | required | cells
    return spark.range(1).selectExpr(
        *(f"{sql} AS `{name}`" for name, sql in column_exprs.items())
    )


def test_model_defines_all_columns_and_foreign_keys():
    assert sum(len(table.columns) for table in TABLES.values()) == 49
    foreign_keys = [
        (fk, TABLES[fk.parent]) for table in TABLES.values() for fk in table.links
    ]
    assert len(foreign_keys) == 7
    assert all(fk.limit == parent.columns[0].limit for fk, parent in foreign_keys)


def test_headers_are_normalised_and_values_cast_to_string(spark):
    extra_columns = {"Bacc Serie": "'C'", "TELEPHONE": "341234567.0D", "Remarque": "1"}
    raw_df = create_enrolment_df(
        spark, bacc_annee="2019.0D", cin_date="DATE '2001-04-03'", **extra_columns
    )
    sheet_df = conform_sheet(raw_df, ENROLMENT_SHEET)
    assert sheet_df.columns == [*SOURCE_POSITION_COLUMNS, *ENROLMENT_SHEET.cells]
    values = sheet_df.select(
        "bacc_serie", "telephone", "bacc_annee", "cin_date", "mail"
    ).first()
    assert values == ("C", "341234567", "2019", "2001-04-03", None)


def test_track_alias_takes_precedence_even_when_null(spark):
    raw_df = create_enrolment_df(spark, id_parcours_caractere="string(NULL)")
    assert conform_sheet(raw_df, ENROLMENT_SHEET).first().id_parcours is None


def test_duplicate_normalised_headers_raise_error(spark):
    with pytest.raises(HeaderError, match="repeated columns code_etudiant"):
        conform_sheet(
            create_enrolment_df(spark, **{"Code Etudiant": "'y'"}), ENROLMENT_SHEET
        )


def test_header_error_lists_missing_columns_for_all_sheets(spark, tmp_path):
    path = str(tmp_path / "sheet.parquet")
    pq.write_table(pa.table({"institution_id": ["U1"]}), path)
    with pytest.raises(HeaderError) as exc_info:
        read_sheets(spark, {"institutions": path, "enrolments": path})
    institutions_error, enrolments_error = str(exc_info.value).splitlines()
    assert institutions_error.endswith(
        "missing columns institution_nom, institution_type"
    )
    assert "niveau" in enrolments_error and "formation" not in enrolments_error


def write_enrolment_file(folder, name, **cells):
    """Write one synthetic row to Parquet with all required columns except those passed as None."""
    values = dict.fromkeys(ENROLMENT_SHEET.required, name) | cells
    columns = {header: [value] for header, value in values.items() if value is not None}
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def in_batch(spark, folder):
    return read_sheets(spark, {"enrolments": str(folder)})["enrolments"].collect()


def in_stream(spark, folder):
    rows = []
    stream_df = stream_sheet(spark, str(folder), ENROLMENT_SHEET)
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    ).start().awaitTermination()
    return rows


@pytest.mark.parametrize("read", [in_batch, in_stream])
def test_headers_are_resolved_per_file(spark, tmp_path, read):
    write_enrolment_file(tmp_path, "plain", mail="m")
    write_enrolment_file(
        tmp_path, "alias 100%", id_parcours=None, id_parcours_caractere="P"
    )
    write_enrolment_file(
        tmp_path, "both", id_parcours_caractere=pa.scalar(None, pa.string())
    )
    write_enrolment_file(
        tmp_path, "spaced", id_parcours=None, **{"ID Parcours": "Q", "MAIL": "n"}
    )
    rows = read(spark, tmp_path)
    expected = [
        ("plain", "plain", "m"),
        ("alias 100%", "P", None),
        ("both", None, None),
    ]
    actual = to_multiset((row.nom, row.id_parcours, row.mail) for row in rows)
    assert actual == to_multiset([*expected, ("spaced", "Q", "n")])
    assert len({row.src_file for row in rows}) == 4


@pytest.mark.parametrize("read", [in_batch, in_stream])
def test_missing_column_error_includes_file_name(spark, tmp_path, read):
    write_enrolment_file(tmp_path, "good")
    write_enrolment_file(tmp_path, "nameless", nom=None, sexe=None)
    with pytest.raises((HeaderError, StreamingQueryException)) as exc_info:
        read(spark, tmp_path)
    assert "nameless.parquet: missing columns nom, sexe" in str(exc_info.value)


def test_column_types_may_differ_between_files(spark, tmp_path):
    for name, year in (("text", "2019"), ("whole", 2019), ("decimal", 2019.0)):
        write_enrolment_file(tmp_path, name, bacc_annee=year)
    assert [row.bacc_annee for row in in_batch(spark, tmp_path)] == ["2019"] * 3


def test_missing_source_position_is_derived_from_file(spark, tmp_path):
    for name, ids in (("b", ["U3"]), ("a", ["U2", "U1"])):
        columns = {
            "Institution ID": ids,
            "institution_nom": ids,
            "institution_type": ids,
        }
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    sheet_df = read_sheets(spark, {"institutions": str(tmp_path)})["institutions"]
    assert [
        row.institution_id
        for row in sheet_df.orderBy(*SOURCE_POSITION_COLUMNS).collect()
    ] == ["U2", "U1", "U3"]


def test_src_row_of_stored_rows_matches_file_row_index(spark, small_data):
    codes = [row["code_inscription"] for row in read_rows(small_data, "inscriptions")]
    indexed_df = steps.with_source_order(spark, small_data).select(
        "src_row", "code_inscription"
    )
    assert to_multiset(indexed_df) == to_multiset(enumerate(codes))
