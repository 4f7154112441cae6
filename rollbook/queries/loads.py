"""Single-table loads, staging, and alternative load strategies for the enrolment sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook import model
from rollbook.model import ENROLMENT_SHEET, STRUCTURE_SHEET, SheetSpec, TableSpec
from rollbook.plans import backlog, imports, quarantine, row_order, settle, staging
from rollbook.reports.listings import with_enrolment_details
from rollbook.sources.dataset import Dataset


def _run_staging(spark: SparkSession, folder: str, sheet: SheetSpec) -> DataFrame:
    data = Dataset(spark, folder)
    return staging.stage_sheet(data.sheet(sheet), sheet, data.trial_warehouse([]))


def stage_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Write the structure sheet to a cleaned, typed staging table without dropping rows."""
    return _run_staging(spark, folder, STRUCTURE_SHEET)


def stage_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enrolment sheet to a cleaned, typed staging table without dropping rows."""
    return _run_staging(spark, folder, ENROLMENT_SHEET)


def _run_table_load(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    data = Dataset(spark, folder)
    target = data.trial_warehouse()
    imports.load_table(table, data.sheet(table.sheet), target)
    return target[table.name]


def load_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the first row per institution ID, enforcing unique names.

    The load is all-or-nothing: if any row is invalid, no rows are written.
    """
    return _run_table_load(spark, folder, model.INSTITUTIONS)


def load_composantes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert only the faculties, validating foreign keys against the stored institutions."""
    return _run_table_load(spark, folder, model.FACULTIES)


def load_domaines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert only the fields of study."""
    return _run_table_load(spark, folder, model.FIELDS)


def load_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert only the degree subjects, validating against the stored faculties and fields."""
    return _run_table_load(spark, folder, model.SUBJECTS)


def load_parcours(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert only the tracks, casting their years and validating against the stored subjects."""
    return _run_table_load(spark, folder, model.TRACKS)


def load_annees(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the academic years referenced in the enrolment sheet."""
    return _run_table_load(spark, folder, model.YEARS)


def load_etudiants(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the first row per student, rejecting the student if that row is invalid."""
    return _run_table_load(spark, folder, model.STUDENTS)


def load_inscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the last valid row per enrolment code, validating against the stored parent tables."""
    return _run_table_load(spark, folder, model.ENROLMENTS)


def load_inscriptions_in_row_order(spark: SparkSession, folder: str) -> DataFrame:
    """Load enrolments with row-by-row semantics, so a freed unique key is immediately reusable."""
    data = Dataset(spark, folder)
    return row_order.load_in_row_order(
        data.sheet(ENROLMENT_SHEET), data.trial_warehouse()
    )


def reload_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the enrolments that result from rerunning the import until it converges."""
    data = Dataset(spark, folder)
    return settle.reload_until_stable(
        data.sheet(ENROLMENT_SHEET), data.trial_warehouse()
    )


def load_students_file_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load students as if each file were imported separately, in arrival order."""
    data = Dataset(spark, folder)
    return backlog.load_students_file_by_file(
        data.sheet(ENROLMENT_SHEET), data.trial_warehouse()
    )


def backfill_by_arrival_year(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill one arrival year at a time and tag each enrolment with the year that wrote it."""
    data = Dataset(spark, folder)
    target = data.trial_warehouse()
    load_years = backlog.backfill_by_arrival_year(data.sheet(ENROLMENT_SHEET), target)
    enrolments = with_enrolment_details(
        target[model.ENROLMENTS.name], target, "adresse", "telephone"
    )
    return enrolments.join(load_years, model.ENROLMENTS.key, "left")


def quarantine_students(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected students with their invalid columns, row count and any valid row."""
    data = Dataset(spark, folder)
    sheet = data.sheet(ENROLMENT_SHEET)
    return quarantine.quarantine_students(sheet, data.trial_warehouse()).drop("raw")


def replay_rejected_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Import enrolments, then the structure, then retry enrolments with foreign key violations."""
    data = Dataset(spark, folder)
    sheets = data.sheets()
    target = data.trial_warehouse()
    imports.load_enrolments(sheets[ENROLMENT_SHEET.kind], target)
    quarantine.quarantine_enrolments(target)
    imports.load_structure(sheets, target)
    return quarantine.retry_orphan_enrolments(target)
