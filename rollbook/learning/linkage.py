"""Record linkage: find student codes that belong to the same person, without using the identity card.

Card numbers only supply the training labels. Students with identical attributes share a *profile*,
which is compared and scored once. Candidate pairs are profiles that agree on any of several
selective blocking keys, so errors in a few attributes do not hide a match; whether two profiles are
compared does not depend on any other record. A logistic regression then scores each pair by which
attributes match exactly, match approximately, differ or are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    expr,
    levenshtein,
    lit,
    nullif,
    split,
    struct,
    when,
)

from rollbook.functions.text import card_number, lower_case
from rollbook.learning.logistic import fit_logistic
from rollbook.matching.students import MAX_STUDENTS_PER_IDENTIFIER
from rollbook.model import STUDENTS
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize

# Attributes that are compared to build the model's features.
_COMPARISON_COLUMNS = (
    "naissance_lieu",
    "bacc_annee",
    "bacc_serie",
    "naissance_date",
    "nom",
    "prenoms",
    "sexe",
    "nationalite",
    "bacc_centre",
    "mail",
    "telephone",
    "adresse",
)
_FUZZY_MATCH_COLUMNS = ("nom", "prenoms", "naissance_date")
# Never block on a single column, since any one may hold a placeholder shared by thousands of rows.
_BLOCKING_KEYS = (
    ("mail", "nom"),
    ("mail", "prenoms"),
    ("mail", "naissance_date"),
    ("nom", "naissance_date"),
    ("prenoms", "naissance_date"),
    ("nom", "prenoms", "naissance_lieu"),
    ("nom", "prenoms", "bacc_annee"),
    ("nom", "naissance_lieu", "bacc_annee", "bacc_serie"),
    ("prenoms", "naissance_lieu", "bacc_annee", "bacc_serie"),
    ("naissance_date", "naissance_lieu", "bacc_annee", "bacc_serie"),
)

_STUDENT_KEY = STUDENTS.key


def _build_student_profiles(students: DataFrame) -> DataFrame:
    """Return each student's lowercased `details`, `profile` hash and `card`, if usable for training.

    Cards that end in an odd digit are held out for model evaluation.
    """
    normalized_cols = (
        nullif(lower_case(F.col(name).cast("string")), lit(""))
        for name in _COMPARISON_COLUMNS
    )
    details = struct(
        *(col.alias(name) for col, name in zip(normalized_cols, _COMPARISON_COLUMNS))
    )
    normalized = students.select(
        _STUDENT_KEY, details.alias("details"), card_number().alias("card")
    )
    placeholder_cards = (
        normalized.groupBy("card")
        .count()
        .where(F.col("count") > MAX_STUDENTS_PER_IDENTIFIER)
    )
    training_card = "if(count IS NULL AND card RLIKE '[02468]$', card, NULL) AS card"
    profile_hash = "unhex(md5(to_json(details))) AS profile"
    student_profiles = lookup(normalized, placeholder_cards, "card").selectExpr(
        _STUDENT_KEY, "details", profile_hash, training_card
    )
    return materialize(student_profiles)


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return the pairs of profiles that share a blocking key, including self-pairs.

    The join is salted to spread the comparisons of a large block across many tasks.
    """
    block_exprs = []
    for key_index, key_columns in enumerate(_BLOCKING_KEYS):
        fields = [f"details.{name}" for name in key_columns]
        all_not_null = " AND ".join(f"{field} IS NOT NULL" for field in fields)
        block_exprs.append(
            f"if({all_not_null}, xxhash64({key_index}, {', '.join(fields)}), NULL)"
        )
    profile_blocks = profiles.selectExpr(
        "profile", f"explode(array({', '.join(block_exprs)})) AS block"
    )
    profile_blocks = materialize(profile_blocks.where("block IS NOT NULL"))
    left = profile_blocks.toDF("profile_a", "block")
    right = profile_blocks.toDF("profile_b", "block")
    pairs = lookup(left, right, "block", "inner").where("profile_a <= profile_b")
    return pairs.drop("block").distinct()


def _expand_to_student_pairs(
    profile_pairs: DataFrame, students: DataFrame
) -> DataFrame:
    """Expand profile pairs to student pairs, adding `code_a`, `code_b`, `card_a` and `card_b`."""
    profile_members = students.select("profile", _STUDENT_KEY, "card")
    left, right = (
        profile_members.toDF(f"profile_{side}", f"code_{side}", f"card_{side}")
        for side in "ab"
    )
    left_expanded = materialize(lookup(left, profile_pairs, "profile_a", "inner"))
    pairs = lookup(left_expanded, right, "profile_b", "inner")
    return pairs.where("profile_a < profile_b OR code_a < code_b")


def _agreement_level(name: str) -> Column:
    a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
    level = when(a.isNull() | b.isNull(), "absent").when(a == b, "equal")
    if name in _FUZZY_MATCH_COLUMNS:
        level = level.when(levenshtein(a, b, 2) >= 0, "misspelt")
        level = level.when(arrays_overlap(split(a, " "), split(b, " ")), "shared word")
    return level.otherwise("different").alias(name)


def predict_matches(students: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the student pairs whose predicted match `score` exceeds `threshold`."""
    student_profiles = _build_student_profiles(students)
    profiles = materialize(student_profiles.groupBy("profile", "details").count())
    comparisons = materialize(
        _generate_candidate_pairs(profiles)
        .join(profiles.toDF("profile_a", "a", "n_students"), "profile_a")
        .where("profile_a < profile_b OR n_students > 1")
        .join(profiles.drop("count").toDF("profile_b", "b"), "profile_b")
        .select("profile_a", "profile_b", *map(_agreement_level, _COMPARISON_COLUMNS))
    )
    training_pairs = _expand_to_student_pairs(
        comparisons, student_profiles.where("card IS NOT NULL")
    )
    score = fit_logistic(
        training_pairs.withColumn("label", expr("card_a = card_b")), _COMPARISON_COLUMNS
    )
    scored = comparisons.select("profile_a", "profile_b", score.alias("score"))
    matches = materialize(scored.where(F.col("score") > threshold))
    return _expand_to_student_pairs(matches, student_profiles).selectExpr(
        "least(code_a, code_b) AS code_a", "greatest(code_a, code_b) AS code_b", "score"
    )
