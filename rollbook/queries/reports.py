"""Reports and exports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import exports
from rollbook.reports import careers, headcounts, listings
from rollbook.sources.dataset import Dataset


def enrolment_details(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalise each enrolment with its student, academic year and track hierarchy."""
    data = Dataset(spark, folder)
    student_cols = ("nom", "prenoms", "sexe", "naissance_date")
    subject_cols = (
        "label_parcours",
        "id_mention",
        "label_mention",
        "domaine_code",
        "label_domaine",
    )
    faculty_cols = ("composante_code", "label_composante")
    institution_cols = ("id_institution", "institution_nom", "type_institution")
    detail_cols = (
        *student_cols,
        "annee_description",
        *subject_cols,
        *faculty_cols,
        *institution_cols,
    )
    return listings.with_enrolment_details(data["inscriptions"], data, *detail_cols)


def student_dossiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student with an array of all their enrolments."""
    return listings.student_profiles(Dataset(spark, folder))


def student_dossier_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate each student's enrolments to avoid oversized arrays for placeholder codes."""
    return listings.paginate_student_profiles(Dataset(spark, folder))


def structure_children(spark: SparkSession, folder: str) -> DataFrame:
    """List the children of every institution, faculty, field and subject, even those with none."""
    return listings.structure_children(Dataset(spark, folder))


def structure_children_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List each parent's children in sorted pages of 100, since a few fields hold all subjects."""
    return listings.paginate_structure_children(Dataset(spark, folder))


def track_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored structure as a structure sheet that can be edited and re-imported."""
    data = Dataset(spark, folder)
    return exports.export_track_catalogue(data, data.trial_warehouse([]))


def export_year_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Export enrolments with student names, partitioned by academic year."""
    data = Dataset(spark, folder)
    return exports.export_year_rosters(data, data.trial_warehouse([]))


def headcount_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count enrolments and distinct students per year at every level of the hierarchy."""
    return headcounts.headcount_rollup(Dataset(spark, folder))


def student_mix_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise student sex and age by year, field of study and level."""
    return headcounts.student_demographics_by_field(Dataset(spark, folder))


def level_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count year-over-year student transitions between levels."""
    return careers.level_transitions(Dataset(spark, folder)["inscriptions"])


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retention rate of each entry cohort in each subsequent year."""
    return careers.cohort_retention(Dataset(spark, folder)["inscriptions"])


def concurrent_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Find students enrolled at multiple institutions in the same academic year."""
    return careers.find_concurrent_enrolments(Dataset(spark, folder))


def enrolments_outside_track_years(spark: SparkSession, folder: str) -> DataFrame:
    """Find enrolments in a track that had not opened yet or had already closed."""
    return careers.find_enrolments_outside_track_years(Dataset(spark, folder))
