"""Reports on student progression and on enrolment anomalies that violate no constraint.

Enrolment histories are first deduplicated per student and year. Start years have four digits, so
the rows per student in a window or join are bounded, however many enrolments share a student code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, size, sort_array

from rollbook.functions.text import start_year
from rollbook.model import ENROLMENTS, STUDENTS, TableProvider
from rollbook.operators.columns import drop_null_keys
from rollbook.reports.listings import with_enrolment_details

_STUDENT_KEY = STUDENTS.key


def enrolments_with_start_year(enrolments: DataFrame) -> DataFrame:
    """Add `start_year` and drop enrolments with a null student code or start year."""
    with_year = enrolments.withColumn("start_year", start_year())
    return drop_null_keys(with_year, [_STUDENT_KEY, "start_year"])


def level_transitions(enrolments: DataFrame) -> DataFrame:
    """Count students by year, level and next-year level (null if they have none that year)."""
    with_year = enrolments_with_start_year(enrolments)
    levels = with_year.select(_STUDENT_KEY, "start_year", "niveau").dropna().distinct()
    next_year_levels = levels.selectExpr(
        _STUDENT_KEY, "start_year - 1 AS start_year", "niveau AS to_niveau"
    )
    return (
        levels.withColumnRenamed("niveau", "from_niveau")
        .join(next_year_levels, [_STUDENT_KEY, "start_year"], "left")
        .groupBy("start_year", "from_niveau", "to_niveau")
        .agg(count("*").alias("students"))
    )


def cohort_retention(enrolments: DataFrame) -> DataFrame:
    """Return the number and share of each entry cohort's students enrolled, by years since entry."""
    student_years = (
        enrolments_with_start_year(enrolments)
        .select(_STUDENT_KEY, "start_year")
        .distinct()
    )
    return (
        student_years.withColumn(
            "cohort", F.min("start_year").over(Window.partitionBy(_STUDENT_KEY))
        )
        .groupBy("cohort", expr("start_year - cohort AS years_since"))
        .agg(count("*").alias("students"))
        .withColumn("cohort_size", F.max("students").over(Window.partitionBy("cohort")))
        .withColumn("share", col("students") / col("cohort_size"))
    )


def find_concurrent_enrolments(stored: TableProvider) -> DataFrame:
    """Find students enrolled at more than one institution in the same academic year."""
    keys = [_STUDENT_KEY, "annee_universitaire"]
    enrolments = drop_null_keys(
        stored[ENROLMENTS.name].drop("niveau", "formation"), keys
    )
    with_institution = drop_null_keys(
        with_enrolment_details(enrolments, stored, "id_institution"), ["id_institution"]
    )
    student_years = with_institution.groupBy(keys).agg(
        sort_array(collect_set("id_institution")).alias("institution_ids"),
        count("*").alias("n_enrolments"),
    )
    return student_years.where(size("institution_ids") > 1)


def find_enrolments_outside_track_years(stored: TableProvider) -> DataFrame:
    """Find enrolments that start before their track's creation year or after its end year."""
    enrolments = stored[ENROLMENTS.name]
    with_year = enrolments.select(
        ENROLMENTS.key, "id_parcours", start_year().alias("start_year")
    )
    problem = expr(
        "CASE WHEN start_year < date_creation THEN 'before_creation' "
        "WHEN start_year > date_fin THEN 'after_end' END"
    )
    with_track_years = with_enrolment_details(
        with_year, stored, "date_creation", "date_fin"
    )
    return with_track_years.withColumn("problem", problem).where("problem IS NOT NULL")
