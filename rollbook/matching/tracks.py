"""Suggest corrections for mistyped track ids by fuzzy matching against stored tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rollbook.functions.cells import clean_cell
from rollbook.functions.text import lower_case
from rollbook.model import TRACKS
from rollbook.operators.similarity import edit_distance_join
from rollbook.sources.scratch import materialize


def suggest_tracks(
    sheet: DataFrame, tracks: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Find the nearest stored id for each unknown track id in the enrolment sheet, ignoring case."""
    key = TRACKS.key
    id_counts = (
        sheet.groupBy(clean_cell(key).alias(key))
        .agg(count("*").alias("n_rows"))
        .dropna()
    )
    unknown_ids = materialize(
        id_counts.join(tracks, key, "anti").withColumn("text", lower_case(key))
    )
    known_ids = tracks.groupBy(lower_case(key).alias("text")).agg(
        count("*").alias("n_ids"), F.min(key).alias("suggested_id")
    )
    best_matches = (
        edit_distance_join(known_ids, unknown_ids, max_edits)
        .join(known_ids.withColumnRenamed("text", "left_text"), "left_text")
        .groupBy(col("right_text").alias("text"))
        .agg(
            F.sum("n_ids").alias("n_near"),
            expr("min(struct(distance, suggested_id)) AS best"),
        )
    )
    return unknown_ids.join(best_matches, "text", "left").selectExpr(
        f"{key} AS unknown_id",
        "n_rows",
        "coalesce(n_near, 0) AS n_near",
        "best.suggested_id",
        "best.distance",
    )
