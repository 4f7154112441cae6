"""Merge duplicate student records into one per person while preserving table constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, min_by, when

from rollbook.matching.students import build_identity_clusters
from rollbook.model import ENROLMENTS, ENROLMENT_NATURAL_KEY, STUDENTS
from rollbook.operators.columns import drop_null_keys
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse

MERGED_STUDENT_CODES = "merged_student_codes"
DISCARDED_ENROLMENTS = "set_aside_inscriptions"

_STUDENT, _CODE = STUDENTS.key, ENROLMENTS.key


def _coalesce_student_details(
    students_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Merge each cluster, taking the first non-null value of each column in student code order."""
    first_non_null_exprs = (
        min_by(name, when(isnotnull(name), col(_STUDENT))).alias(name)
        for name in STUDENTS.names[1:]
    )
    merged_df = (
        students_df.join(members_df, _STUDENT)
        .groupBy("cluster_id")
        .agg(*first_non_null_exprs)
    )
    unmatched_df = students_df.join(members_df, _STUDENT, "anti")
    return unmatched_df.unionByName(merged_df.withColumnRenamed("cluster_id", _STUDENT))


def _reassign_enrolments(enrolments_df: DataFrame, members_df: DataFrame) -> DataFrame:
    code_columns = {
        "old_code": col(_STUDENT),
        _STUDENT: coalesce("cluster_id", _STUDENT),
    }
    reassigned_df = materialize(
        lookup(enrolments_df, members_df, _STUDENT)
        .withColumns(code_columns)
        .drop("cluster_id")
    )
    by_natural_key = drop_null_keys(reassigned_df, ENROLMENT_NATURAL_KEY).groupBy(
        *ENROLMENT_NATURAL_KEY
    )
    key_counts_df = by_natural_key.agg(
        F.min(_CODE).alias("kept_as"), count("*").alias("n")
    )
    duplicate_keys_df = materialize(key_counts_df.where("n > 1").drop("n"))
    resolved_df = lookup(reassigned_df, duplicate_keys_df, ENROLMENT_NATURAL_KEY)
    return materialize(resolved_df.withColumn("kept_as", coalesce("kept_as", _CODE)))


def merge_students(target: Warehouse) -> DataFrame:
    """Merge each identity cluster into one student under its lowest code, in a single commit.

    Enrolments are reassigned to the merged student. If several then share a natural key, the one
    with the lowest code survives and the rest move to `set_aside_inscriptions`.
    `merged_student_codes` maps each old student code to its new one. Returns all pre-merge
    enrolments with their previous student code (`old_code`) and surviving enrolment (`kept_as`).
    """
    students_df = target[STUDENTS.name]
    clusters_df = materialize(build_identity_clusters(students_df))
    members_df = clusters_df.where("cluster_size > 1").drop("cluster_size")
    reassigned_df = _reassign_enrolments(target[ENROLMENTS.name], members_df)
    is_survivor = col("kept_as") == col(_CODE)
    target.write_tables(
        {
            STUDENTS.name: _coalesce_student_details(students_df, members_df),
            ENROLMENTS.name: reassigned_df.where(is_survivor).select(ENROLMENTS.names),
            DISCARDED_ENROLMENTS: reassigned_df.where(~is_survivor).select(
                *ENROLMENTS.names, "old_code", "kept_as"
            ),
            MERGED_STUDENT_CODES: clusters_df.selectExpr(
                f"{_STUDENT} AS old_code", "cluster_id AS new_code"
            ),
        }
    )
    return reassigned_df
