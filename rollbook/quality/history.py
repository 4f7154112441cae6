"""Reconstruct the enrolment version history that last-row-wins deduplication overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    struct,
)

from rollbook.functions.cells import clean_cell
from rollbook.model import ENROLMENTS, SOURCE_POSITION_COLUMNS
from rollbook.operators.columns import project_and_clean_entity, drop_null_keys
from rollbook.operators.joins import lookup
from rollbook.operators.ordered import with_sequence
from rollbook.sources.scratch import materialize, materialize_with_count

# Codes with more rows than this, such as placeholders, are split across tasks to avoid skew.
MAX_ROWS_PER_WINDOW = 10_000

_ENROLMENT_KEY = ENROLMENTS.key


def _collapse_runs(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Collapse each group's consecutive rows with equal `content` into one numbered `version`."""
    window = Window.partitionBy(*group_columns).orderBy(*SOURCE_POSITION_COLUMNS)
    flags = {
        "starts_run": ~col("content").eqNullSafe(lag("content").over(window)),
        "is_last": lead("src_row").over(window).isNull(),
    }
    version = count_if("starts_run").over(window)
    versioned_df = df.withColumns(flags).withColumn("version", version)
    return versioned_df.groupBy(*group_columns, "version").agg(
        F.min(struct(*SOURCE_POSITION_COLUMNS, "content")).alias("first"),
        count("*").alias("n_rows"),
        F.max("is_last").alias("is_last"),
    )


def _collapse_runs_by_slice(df: DataFrame) -> DataFrame:
    """Apply `_collapse_runs` per code and slice of the sorted rows, then merge across slices."""
    group_columns = [_ENROLMENT_KEY, "slice"]
    runs_df = materialize(
        _collapse_runs(
            with_sequence(df, [_ENROLMENT_KEY, *SOURCE_POSITION_COLUMNS]), group_columns
        )
    )
    slices_df = runs_df.groupBy(group_columns).agg(
        count("*").alias("n_runs"),
        min_by("first.content", "version").alias("opening"),
        max_by("first.content", "version").alias("closing"),
    )
    slice_window = Window.partitionBy(_ENROLMENT_KEY).orderBy("slice")
    continues_run = col("opening").eqNullSafe(lag("closing").over(slice_window))
    offsets_df = slices_df.withColumn(
        "added", col("n_runs") - continues_run.cast("int")
    ).select(
        *group_columns,
        (F.sum("added").over(slice_window) - col("n_runs")).alias("offset"),
        lead("slice").over(slice_window).isNull().alias("is_last_slice"),
    )
    return (
        runs_df.join(offsets_df, group_columns)
        .groupBy(_ENROLMENT_KEY, expr("offset + version AS version"))
        .agg(
            F.min("first").alias("first"),
            F.sum("n_rows").alias("n_rows"),
            expr("max(is_last AND is_last_slice) AS is_last"),
        )
    )


def enrolment_versions(sheet_df: DataFrame) -> DataFrame:
    """Number the versions of each enrolment code; consecutive equal rows form one version."""
    complete_df = drop_null_keys(
        project_and_clean_entity(sheet_df, ENROLMENTS),
        [_ENROLMENT_KEY, *ENROLMENTS.needed],
    )
    content_df = complete_df.select(
        _ENROLMENT_KEY,
        *SOURCE_POSITION_COLUMNS,
        struct(*ENROLMENTS.names[1:]).alias("content"),
    )
    key_counts_df = (
        sheet_df.groupBy(clean_cell(_ENROLMENT_KEY).alias(_ENROLMENT_KEY))
        .count()
        .dropna()
    )
    hot_keys_df, n_hot_keys = materialize_with_count(
        key_counts_df.where(col("count") > MAX_ROWS_PER_WINDOW)
    )
    if n_hot_keys:
        versions_df = _collapse_runs(
            lookup(content_df, hot_keys_df, _ENROLMENT_KEY, "anti"), [_ENROLMENT_KEY]
        ).unionByName(
            _collapse_runs_by_slice(
                lookup(content_df, hot_keys_df, _ENROLMENT_KEY, "semi")
            )
        )
    else:
        versions_df = _collapse_runs(content_df, [_ENROLMENT_KEY])
    position_columns = (f"first.{name}" for name in SOURCE_POSITION_COLUMNS)
    return versions_df.selectExpr(
        _ENROLMENT_KEY,
        "first.content.*",
        "int(version) AS version",
        *position_columns,
        "n_rows",
        "is_last",
    )
