"""Rule-based matching of student codes that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, explode, lit

from rollbook.functions.text import card_number, lower_case, normalize_email
from rollbook.model import STUDENTS
from rollbook.operators.graphs import connected_components
from rollbook.operators.joins import lookup
from rollbook.operators.similarity import edit_distance_self_join
from rollbook.sources.scratch import materialize

# An ID card number or email shared by more students is treated as a placeholder, e.g. all zeros.
MAX_STUDENTS_PER_IDENTIFIER = 10

_STUDENT_KEY = STUDENTS.key


def find_similar_students(students: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find student pairs with the same birth date and lowercased full names within `max_edits`."""
    birth_date_col = "naissance_date"
    full_name = lower_case(concat("nom", lit(" "), "prenoms"))
    student_names = students.select(
        _STUDENT_KEY, birth_date_col, full_name.alias("text")
    ).dropna()
    name_pairs = materialize(
        edit_distance_self_join(student_names, max_edits, block=[birth_date_col])
    )
    left_df, right_df = (
        student_names.toDF(f"{side}_code", birth_date_col, f"{side}_text")
        for side in ("left", "right")
    )
    pairs = lookup(left_df, name_pairs, [birth_date_col, "left_text"], "inner")
    pairs = lookup(pairs, right_df, [birth_date_col, "right_text"], "inner")
    return pairs.where("distance > 0 OR left_code < right_code").selectExpr(
        "least(left_code, right_code) AS code_a",
        "greatest(left_code, right_code) AS code_b",
        "distance",
    )


def build_identity_clusters(students: DataFrame) -> DataFrame:
    """Cluster students that are transitively linked by shared ID card numbers or emails."""
    # Card numbers are all digits and emails contain an @, so the two cannot collide.
    identifier = explode(array(card_number(), normalize_email())).alias("identifier")
    student_identifiers = students.select(
        col(_STUDENT_KEY).alias("a"), identifier
    ).dropna()
    identifier_groups = student_identifiers.groupBy("identifier").agg(
        F.min("a").alias("b"), count("*").alias("n")
    )
    shared_identifiers = identifier_groups.where(
        col("n").between(2, MAX_STUDENTS_PER_IDENTIFIER)
    )
    components = connected_components(
        lookup(student_identifiers, shared_identifiers, "identifier", "inner").where(
            "a != b"
        )
    )

    clusters = components.groupBy("component").agg(
        F.min("node").alias("id"), count("*").alias("n")
    )
    members = lookup(components, clusters, "component").withColumnRenamed(
        "node", _STUDENT_KEY
    )
    return students.join(members, _STUDENT_KEY, "left").selectExpr(
        _STUDENT_KEY,
        f"coalesce(id, {_STUDENT_KEY}) AS cluster_id",
        "coalesce(n, 1) AS cluster_size",
    )
