"""Student headcount and demographic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    median,
    when,
)

from rollbook.functions.text import start_year
from rollbook.model import ENROLMENTS, STUDENTS, TableProvider
from rollbook.operators.sizing import repartition_by_size
from rollbook.operators.totals import ensure_grand_total
from rollbook.reports.listings import with_enrolment_details

# Enrolments expand to about 20x their Parquet size once decoded into rows with a hierarchy path.
TASK_BYTES = 4 << 20


def headcount_rollup(stored: TableProvider) -> DataFrame:
    """Roll up enrolment and exact distinct student counts by year and hierarchy `depth`.

    Each student's distinct hierarchy paths are sorted, and a path counts the student only at the
    depths where it differs from the previous path. All subtotals are therefore plain sums, and no
    task has to keep sets of students in memory.
    """
    ancestor_columns = ["id_institution", "composante_code", "id_mention"]
    student_key = STUDENTS.key
    path_columns = ["annee_universitaire", *ancestor_columns, "id_parcours"]
    truncated_path = {
        name: when(col("depth") > i, col(name)) for i, name in enumerate(path_columns)
    }
    student_window = Window.partitionBy(student_key).orderBy(*path_columns)
    first_occurrence_flags = {}
    prefix_changed = lit(False)
    for depth, name in enumerate([student_key, *path_columns]):
        prefix_changed |= ~lag(name).over(student_window).eqNullSafe(col(name))
        first_occurrence_flags[f"new_{depth}"] = isnotnull(student_key) & prefix_changed
    enrolments = stored[ENROLMENTS.name].drop("niveau", "formation")
    student_paths = (
        with_enrolment_details(enrolments, stored, *ancestor_columns)
        .groupBy(student_key, *path_columns)
        .count()
    )
    counts = (
        repartition_by_size(
            student_paths, [student_key], TASK_BYTES, size_from=enrolments
        )
        .withColumns(first_occurrence_flags)
        .groupBy(*path_columns)
        .agg(
            F.sum("count").alias("count"),
            array(*map(count_if, first_occurrence_flags)).alias("new"),
        )
        .selectExpr(*path_columns, "count", "posexplode(new) AS (depth, students)")
        .withColumns(truncated_path)
        .groupBy("depth", *path_columns)
        .agg(F.sum("count").alias("enrolments"), F.sum("students").alias("students"))
    )
    return ensure_grand_total(counts, ["enrolments", "students"], depth=0)


def student_demographics_by_field(stored: TableProvider) -> DataFrame:
    """Return student counts, total and by sex, and exact median age per year, field and level.

    Spark's exact median keeps a count per distinct age, so its state stays small in any group.
    """
    group_columns = ["annee_universitaire", "domaine_code", "niveau"]
    enrolments = with_enrolment_details(
        stored[ENROLMENTS.name].drop("formation"), stored, "domaine_code"
    )
    students = stored[STUDENTS.name].selectExpr(
        STUDENTS.key, "left(sexe, 1) AS initial", "year(naissance_date) AS birth_year"
    )
    # Deduplicate to one row per student and group so that a placeholder code cannot skew the join.
    group_students = (
        enrolments.select(*group_columns, STUDENTS.key)
        .distinct()
        .join(students, STUDENTS.key)
    )
    return group_students.groupBy(group_columns).agg(
        count("*").alias("students"),
        expr("count_if(initial IN ('F', 'f')) AS women"),
        expr("count_if(initial IN ('M', 'm')) AS men"),
        median(start_year() - col("birth_year")).alias("median_age"),
    )
