"""Report conflicting values that are discarded when deduplication keeps the first row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from rollbook.functions.sql import literals
from rollbook.model import (
    SOURCE_POSITION_COLUMNS,
    STRUCTURE_SHEET,
    STUDENT_DETAIL_COLUMNS,
    STUDENTS,
)
from rollbook.operators.columns import (
    clean_cells,
    project_and_clean_entity,
    convert_cells,
    drop_null_keys,
)
from rollbook.operators.joins import lookup
from rollbook.operators.sizing import repartition_small_input
from rollbook.sources.scratch import materialize

_POSITION_SQL = ", ".join(SOURCE_POSITION_COLUMNS)


def student_value_conflicts(sheet_df: DataFrame) -> DataFrame:
    """Return student details whose last non-null value differs from the student's first row.

    Conflicts are detected after aggregating to one row per student. Distinct values are then
    counted only for the conflicting cells.
    """
    key = STUDENTS.key
    column_names = [column.name for column in STUDENT_DETAIL_COLUMNS]
    typed_df = convert_cells(
        project_and_clean_entity(
            repartition_small_input(sheet_df, SOURCE_POSITION_COLUMNS), STUDENTS
        ),
        STUDENT_DETAIL_COLUMNS,
    )
    strings_df = typed_df.selectExpr(
        *SOURCE_POSITION_COLUMNS,
        key,
        *(f"string({name}) AS {name}" for name in column_names),
    )
    keyed_df = drop_null_keys(materialize(strings_df), [key])

    latest_exprs = (
        f"max(nvl2({name}, struct({_POSITION_SQL}, {name} AS text), NULL))"
        for name in column_names
    )
    students_df = keyed_df.groupBy(key).agg(
        expr(
            f"min_by(array({', '.join(column_names)}), struct({_POSITION_SQL})) AS kept"
        ),
        expr(f"array({', '.join(latest_exprs)}) AS latest"),
    )
    cells_df = students_df.selectExpr(
        key, "kept", "posexplode(latest) AS (cell, latest)"
    ).selectExpr(
        key,
        "cell",
        f"array({literals(column_names)})[cell] AS column_name",
        "kept[cell] AS kept_value",
        "latest.text AS latest_value",
        *(f"latest.{name}" for name in SOURCE_POSITION_COLUMNS),
    )
    is_conflict = (
        "latest_value IS NOT NULL AND latest_value IS DISTINCT FROM kept_value"
    )
    conflicts_df = materialize(cells_df.where(is_conflict))

    bitmasks_df = conflicts_df.groupBy(key).agg(
        expr("bit_or(shiftleft(1L, cell)) AS wanted")
    )
    explode_expr = f"posexplode(array({', '.join(column_names)})) AS (cell, text)"
    values_df = lookup(keyed_df, bitmasks_df, key, "inner").selectExpr(
        key, "wanted", explode_expr
    )
    counts_df = (
        values_df.where("getbit(wanted, cell) = 1")
        .groupBy(key, "cell")
        .agg(count_distinct("text").alias("n_values"))
    )
    return conflicts_df.join(counts_df, [key, "cell"]).drop("cell")


def structure_parent_conflicts(sheet_df: DataFrame) -> DataFrame:
    """Return every parent link of each faculty, subject or track listed under multiple parents."""
    cell_pairs = [
        (t.columns[0].cell, link.cell)
        for t in STRUCTURE_SHEET.tables
        for link in t.links
    ]
    stack_args = ", ".join(
        f"{literals(pair)}, {', '.join(pair)}" for pair in cell_pairs
    )
    child_columns = ["child_column", "parent_column", "child_key"]
    links_df = clean_cells(
        sheet_df, sorted({cell for pair in cell_pairs for cell in pair})
    ).selectExpr(
        f"stack({len(cell_pairs)}, {stack_args}) AS ({', '.join(child_columns)}, parent_key)",
        f"struct({_POSITION_SQL}) AS position",
    )
    link_counts_df = materialize(
        drop_null_keys(links_df, ["child_key"])
        .groupBy(*reversed(child_columns), "parent_key")
        .agg(count("*").alias("n_rows"), F.min("position").alias("first"))
    )
    children_df = link_counts_df.groupBy(*reversed(child_columns)).agg(
        F.min("first").alias("kept"), count("parent_key").alias("n_parents")
    )
    non_null_links_df = drop_null_keys(link_counts_df, ["parent_key"])
    conflicts_df = lookup(
        non_null_links_df, children_df.where("n_parents > 1"), child_columns, "inner"
    )
    return conflicts_df.selectExpr(
        *child_columns, "parent_key", "n_rows", "first = kept AS is_kept"
    )
