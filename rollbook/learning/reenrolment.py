"""Predict which students will enrol again in the following year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number

from rollbook.learning.logistic import fit_logistic
from rollbook.model import STUDENTS
from rollbook.reports.careers import enrolments_with_start_year
from rollbook.sources.scratch import materialize

# Each feature is known by the end of the year it describes, which avoids data leakage.
_FEATURES = {
    "level": "level",
    "study_mode": "study_mode",
    "diploma_series": "bacc_serie",
    "age_band": "width_bucket(age, 16, 36, 10)",
    "seniority": "least(earlier_years, 8)",
    "repeats_level": "level = previous_level",
}


def predict_reenrolment(
    enrolments: DataFrame, students: DataFrame, year: int
) -> DataFrame:
    """Score the students enrolled in start year `year` with a model trained on earlier years.

    `reenrolled` is the actual outcome; it is not used for training or to compute `probability`.
    """
    key = STUDENTS.key
    student_years = (
        enrolments_with_start_year(enrolments)
        .groupBy(key, "start_year")
        .agg(F.max("niveau").alias("level"), F.max("formation").alias("study_mode"))
    )
    student_window = Window.partitionBy(key).orderBy("start_year")
    window_columns = {
        "previous_level": lag("level").over(student_window),
        "earlier_years": row_number().over(student_window) - 1,
        "label": lead("start_year")
        .over(student_window)
        .eqNullSafe(col("start_year") + 1),
    }
    examples = materialize(
        student_years.withColumns(window_columns)
        .where(col("start_year") <= year)
        .join(students.select(key, "bacc_serie", "naissance_date"), key, "left")
        .withColumn("age", col("start_year") - F.year("naissance_date"))
        .selectExpr(
            key,
            "start_year",
            "label",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
    is_training = col("start_year") < year
    probability = fit_logistic(examples.where(is_training), list(_FEATURES), penalty=10)
    output_columns = probability.alias("probability"), col("label").alias("reenrolled")
    return examples.where(~is_training).select(key, *output_columns)
