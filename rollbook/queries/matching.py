"""Record matching and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.learning import fields, linkage, reenrolment
from rollbook.matching import students, tracks
from rollbook.model import ENROLMENT_SHEET
from rollbook.plans.merges import merge_students
from rollbook.reports.listings import with_enrolment_details
from rollbook.sources.dataset import Dataset


def suggest_tracks_for_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest stored track for each unmatched track ID using fuzzy matching."""
    data = Dataset(spark, folder)
    return tracks.suggest_tracks(data.sheet(ENROLMENT_SHEET), data["parcours"])


def similar_students(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate students with the same birth date and a similar name."""
    return students.find_similar_students(Dataset(spark, folder)["etudiants"])


def student_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster student codes linked transitively by shared ID card numbers or email addresses."""
    return students.build_identity_clusters(Dataset(spark, folder)["etudiants"])


def learn_student_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Predict duplicate students, using shared ID card numbers as labels but not as features."""
    return linkage.predict_matches(Dataset(spark, folder)["etudiants"])


def predict_reenrolment(
    spark: SparkSession, folder: str, year: int = 2022
) -> DataFrame:
    """Predict from enrolment history which students in `year` will re-enrol the next year."""
    data = Dataset(spark, folder)
    return reenrolment.predict_reenrolment(
        data["inscriptions"], data["etudiants"], year
    )


def predict_missing_domaine(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each subject's field of study with a model trained on the other subjects."""
    return fields.predict_fields(Dataset(spark, folder)["mentions"])


def merge_duplicate_students(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate students and return the old-to-new key mapping for every enrolment."""
    target = Dataset(spark, folder).trial_warehouse()
    key_columns = ("code_inscription", "old_code", "code_etudiant", "kept_as")
    key_mapping = merge_students(target).select(*key_columns)
    detail_columns = ("nom", "prenoms", "naissance_date", "telephone", "mail", "cin")
    return with_enrolment_details(key_mapping, target, *detail_columns)
