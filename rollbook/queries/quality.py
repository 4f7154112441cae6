"""Data quality checks and dry-run loads for the source sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.model import ENROLMENT_SHEET, INSTITUTION_SHEET, STRUCTURE_SHEET
from rollbook.plans.exports import export_enrolment_changes
from rollbook.plans.imports import load_structure
from rollbook.quality import (
    conflicts,
    estimates,
    history,
    impact,
    keys,
    preview,
    profile,
    resent,
)
from rollbook.sources.dataset import Dataset


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count input rows, null-key rows and candidate rows to validate for each table."""
    return profile.row_counts(Dataset(spark, folder).sheets())


def profile_sheet_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each sheet column: missing, blank, padded and clean counts, and maximum length."""
    return profile.profile_columns(Dataset(spark, folder).sheets())


def unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """List unparseable dates, which load as null, and unparseable integers, which are rejected."""
    sheets = Dataset(spark, folder).sheets(STRUCTURE_SHEET, ENROLMENT_SHEET)
    return profile.find_unparseable_values(sheets)


def diagnose_overflow(spark: SparkSession, folder: str) -> DataFrame:
    """List values that exceed their column's length limit, with the actual and maximum length."""
    return profile.diagnose_overflow(Dataset(spark, folder).sheets())


def approx_headcounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct students per year and level directly from the raw sheet."""
    return estimates.estimate_headcounts(Dataset(spark, folder).sheet(ENROLMENT_SHEET))


def approx_sheet_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality and typical value lengths of each enrolment column."""
    return estimates.estimate_profile(Dataset(spark, folder).sheet(ENROLMENT_SHEET))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Detect placeholder codes and hot keys: values that appear in at least 0.1% of rows."""
    return estimates.estimate_hot_keys(Dataset(spark, folder).sheet(ENROLMENT_SHEET))


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate keys in the sheets, distinguishing exact duplicates from conflicting rows."""
    return keys.find_duplicate_keys(Dataset(spark, folder).sheets())


def missing_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Find institutions and tracks referenced in the sheets but missing from the stored tables."""
    data = Dataset(spark, folder)
    return keys.find_missing_parents(data.sheets(), data)


def stored_rows_not_in_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """List stored rows that no longer appear in any sheet, with their child row counts."""
    data = Dataset(spark, folder)
    return keys.stored_rows_not_in_sheets(data.sheets(), data)


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of every constraint in the stored tables and in the sheets."""
    data = Dataset(spark, folder)
    return keys.audit_constraints(
        {"stored": data, "sheets": keys.sheets_as_tables(data.sheets())}
    )


def student_value_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List the newer student values that keep-first deduplication discards."""
    return conflicts.student_value_conflicts(
        Dataset(spark, folder).sheet(ENROLMENT_SHEET)
    )


def structure_parent_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find faculties, subjects and tracks with conflicting parents, flagging the parent kept."""
    return conflicts.structure_parent_conflicts(
        Dataset(spark, folder).sheet(STRUCTURE_SHEET)
    )


def enrolment_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each enrolment code's version history, which keep-last deduplication discards."""
    return history.enrolment_versions(Dataset(spark, folder).sheet(ENROLMENT_SHEET))


def gate_institution_files(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the outcome of each institution row if its file were loaded in isolation."""
    data = Dataset(spark, folder)
    return preview.preview_institution_files(
        data.sheet(INSTITUTION_SHEET), data["institutions"]
    )


def gate_structure_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by outcome for each structure file as if it were loaded in isolation."""
    data = Dataset(spark, folder)
    return preview.preview_structure_files(
        data.sheet(STRUCTURE_SHEET), data["institutions"]
    )


def classify_enrolment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's year, student and enrolment load outcomes, with any invalid columns."""
    data = Dataset(spark, folder)
    return preview.classify_enrolment_rows(data.sheet(ENROLMENT_SHEET), data)


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise enrolment import errors per source file and in total."""
    data = Dataset(spark, folder)
    return preview.error_summary(data.sheet(ENROLMENT_SHEET), data)


def unique_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List enrolments that violate the unique constraint, each with the conflicting enrolment."""
    data = Dataset(spark, folder)
    return preview.unique_conflicts(data.sheet(ENROLMENT_SHEET), data)


def student_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the student upsert as a column-level diff, including values overwritten with null."""
    data = Dataset(spark, folder)
    return preview.student_change_set(data.sheet(ENROLMENT_SHEET), data["etudiants"])


def enrolment_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write the change set of an enrolment import, with before and after images."""
    data = Dataset(spark, folder)
    return export_enrolment_changes(
        data.sheet(ENROLMENT_SHEET), data, data.trial_warehouse([])
    )


def find_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find enrolment files that duplicate earlier ones and could overwrite newer corrections."""
    return resent.detect_resent_files(Dataset(spark, folder).sheet(ENROLMENT_SHEET))


def structure_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a structure import and count the enrolments whose hierarchy would change."""
    data = Dataset(spark, folder)
    target = data.trial_warehouse()
    load_structure(data.sheets(INSTITUTION_SHEET, STRUCTURE_SHEET), target)
    return impact.structure_impact(data, target)
