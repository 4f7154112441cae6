"""Single-pass estimates over the enrolment sheet that shuffle sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from rollbook.functions.sql import create_constant_df
from rollbook.model import ENROLMENT_SHEET, SOURCE_POSITION_COLUMNS
from rollbook.operators.columns import clean_cells, drop_null_keys
from rollbook.operators.sizing import repartition_small_input
from rollbook.operators.totals import ensure_grand_total
from rollbook.quality.profile import unpivot_cells

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# Per-partition sketches are first merged into this many groups, so no single task receives all.
_MERGE_GROUPS = 256

KEY_CELLS = ("code_inscription", "code_etudiant", "id_parcours", "cin", "mail")


def _distinct_sketch(column_name: str) -> Column:
    # Hash the value first: the sketch ignores empty strings, which count as values here.
    hashed_value = when(col(column_name).isNotNull(), xxhash64(column_name))
    return hll_sketch_agg(hashed_value, _HLL_BITS).alias("distinct")


def _merge_group_id() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS))


def estimate_headcounts(sheet_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct students per year and level; null keys mark totals."""
    group_columns = ["annee_universitaire", "niveau"]
    cells = [*group_columns, "code_etudiant"]
    cleaned_df = drop_null_keys(clean_cells(sheet_df.select(cells), cells), cells)
    sketches_df = cleaned_df.groupBy(*group_columns, _merge_group_id()).agg(
        count("*").alias("n_rows"), _distinct_sketch("code_etudiant")
    )
    counts_df = sketches_df.cube(*group_columns).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("distinct")).alias("students"),
    )
    return ensure_grand_total(counts_df, ["n_rows", "students"])


def estimate_profile(sheet_df: DataFrame) -> DataFrame:
    """Return each column's non-null count, approximate distinct count and length quantiles.

    Values are counted and sketched per length. A column has few distinct lengths, so this spreads
    the sketch merge across tasks and gives exact quantiles from the counts.
    """
    spec = ENROLMENT_SHEET
    quantiles = {"length_p50": 0.5, "length_p95": 0.95, "length_p99": 0.99}
    values_df = clean_cells(
        unpivot_cells(
            repartition_small_input(sheet_df, SOURCE_POSITION_COLUMNS), spec, spec.cells
        ),
        ["cell_value"],
    )
    partial_groups = values_df.groupBy(
        "column_name", length("cell_value").alias("length"), _merge_group_id()
    )
    by_length_df = (
        partial_groups.agg(
            count("cell_value").alias("n"), _distinct_sketch("cell_value")
        )
        .groupBy("column_name", "length")
        .agg(F.sum("n").alias("n"), hll_union_agg("distinct").alias("distinct"))
        .where("n > 0")
    )
    column_window = Window.partitionBy("column_name")
    cumulative_share = F.sum("n").over(column_window.orderBy("length")) / F.sum(
        "n"
    ).over(column_window)
    stats_df = (
        by_length_df.withColumn("share", cumulative_share)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("distinct")).alias("n_distinct"),
            *(
                expr(f"min(if(share >= {q}, length, NULL)) AS {name}")
                for name, q in quantiles.items()
            ),
        )
    )
    name_rows = ([spec.raw_name(cell)] for cell in spec.cells)
    columns_df = create_constant_df(sheet_df.sparkSession, ["column_name"], name_rows)
    return columns_df.join(stats_df, "column_name", "left").fillna(
        0, ["n_values", "n_distinct"]
    )


def estimate_hot_keys(
    sheet_df: DataFrame, cells: Sequence[str] = KEY_CELLS, one_in_n: int = 1000
) -> DataFrame:
    """Return each column's values found in at least 1 in `one_in_n` rows, with estimated counts.

    The frequent-items sketch never underestimates, and it is sized to overestimate by less than
    half the threshold. No frequent value is missed, and none below half the threshold is reported.
    """
    max_items_tracked = 8 * one_in_n
    values_df = clean_cells(
        unpivot_cells(sheet_df, ENROLMENT_SHEET, cells), ["cell_value"]
    )
    sketches_df = values_df.groupBy("column_name", _merge_group_id()).agg(
        count("*").alias("total"),
        expr(f"approx_top_k_accumulate(cell_value, {max_items_tracked}) AS sketch"),
    )
    merged_df = sketches_df.groupBy("column_name").agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {2 * one_in_n})) AS (cell_value, n_rows)"
    )
    is_frequent = f"cell_value IS NOT NULL AND n_rows * {one_in_n} >= total"
    return (
        merged_df.selectExpr("column_name", "total", top_k_expr)
        .where(is_frequent)
        .drop("total")
    )
