"""Predict each subject's field of study from similar subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    explode,
    expr,
    ifnull,
    lit,
    regexp_extract_all,
)

from rollbook.functions.text import lower_case
from rollbook.model import SUBJECTS
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize

# Smoothing pseudo-count added to each feature's total, but not to any field's count.
_VOTE_SMOOTHING = 0.5


def _extract_subject_features(subjects: DataFrame) -> DataFrame:
    """Return one row per subject and feature: label words, short code, faculty and a bias feature."""
    word_features = regexp_extract_all(
        lower_case(ifnull("label", lit(""))), lit(r"(\p{L}+)")
    )
    other_features = expr(
        "array('code:' || code_mention, 'faculty:' || composante_code, 'any:')"
    )
    feature = explode(array_union(word_features, other_features)).alias("clue")
    return subjects.select(SUBJECTS.key, "domaine_code", feature).where(
        "clue IS NOT NULL"
    )


def predict_fields(subjects: DataFrame) -> DataFrame:
    """Return each subject's stored `domaine_code` and a `predicted_code` based on other subjects.

    Each feature votes for a field with the cube of that field's share among subjects with the
    feature, so one discriminative feature outweighs many weak ones. A subject's own label is
    subtracted from all counts, which gives leave-one-out predictions from a single training pass.
    """
    key = SUBJECTS.key
    features = _extract_subject_features(subjects)
    labelled = features.where("domaine_code IS NOT NULL")
    counts = materialize(
        labelled.groupBy("clue", col("domaine_code").alias("field")).count()
    )
    totals = counts.groupBy("clue").agg(F.sum("count").alias("total"))
    leave_one_out_counts = lookup(
        features, lookup(counts, totals, "clue"), "clue", "inner"
    ).selectExpr(
        key,
        "field",
        "count - int(field <=> domaine_code) AS count",
        "total - int(domaine_code IS NOT NULL) AS total",
    )
    # Integer votes make the sum independent of row order, so ties break deterministically.
    vote = expr(f"ceil(1e9 * pow(count / (total + double({_VOTE_SMOOTHING})), 3))")
    votes = (
        leave_one_out_counts.where("count > 0")
        .groupBy(key, "field")
        .agg(F.sum(vote).alias("votes"))
    )
    predictions = votes.groupBy(key).agg(
        expr("min_by(field, struct(-votes, field)) AS predicted_code")
    )
    return subjects.select(key, "domaine_code").join(predictions, key, "left")
