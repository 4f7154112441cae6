"""Monitor the volume and data quality of incoming enrolment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from rollbook.model import ENROLMENTS, TRACKS
from rollbook.operators.constraints import ACCEPTED, DATA, FK, MISSING_KEY, has_outcome
from rollbook.plans.outcomes import prepare_table_rows, classify_rows
from rollbook.sources.warehouse import TableVersion, Warehouse
from rollbook.streaming.runner import start_job

DAILY_QUALITY = "daily_quality"

_OUTCOME_BY_METRIC = {
    "n_missing_key": MISSING_KEY,
    "n_too_long": DATA,
    "n_unknown_track": FK,
    "n_passed": ACCEPTED,
}


def compute_daily_quality(sheet_df: DataFrame, tracks_df: DataFrame) -> DataFrame:
    """Count total rows, failures of each row-level check and passing rows per arrival date."""
    enrolments_df = prepare_table_rows(ENROLMENTS, sheet_df, ["received_at"])
    enrolments_df = classify_rows(ENROLMENTS, enrolments_df, {TRACKS.name: tracks_df})
    counts = (
        count_if(has_outcome(outcome)).alias(name)
        for name, outcome in _OUTCOME_BY_METRIC.items()
    )
    grouped_by_day = enrolments_df.groupBy(
        col("received_at").cast("date").alias("received_day")
    )
    return grouped_by_day.agg(count("*").alias("n_rows"), *counts)


def stream_quality(
    rows: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch's counts into `daily_quality`; late rows count under `received_at`."""
    metric_columns = ("n_rows", *_OUTCOME_BY_METRIC)
    metric_fields = (StructField(name, LongType()) for name in metric_columns)
    schema = StructType([StructField("received_day", DateType()), *metric_fields])
    target.create_if_absent({DAILY_QUALITY: schema})

    def stage_batch(batch_df: DataFrame) -> dict[str, TableVersion]:
        combined_df = target[DAILY_QUALITY].unionByName(
            compute_daily_quality(batch_df, target[TRACKS.name])
        )
        sums = (F.sum(name).alias(name) for name in metric_columns)
        return target.stage_all(
            {DAILY_QUALITY: combined_df.groupBy("received_day").agg(*sums)}
        )

    return start_job("quality", rows, target, stage_batch, every=every)
