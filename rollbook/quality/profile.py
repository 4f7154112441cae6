"""Profile the raw cell values of the sheets before loading."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, lit, min_by, struct

from rollbook.functions.cells import (
    clean_cell,
    convert_cell,
    is_too_long,
    null_if_missing,
)
from rollbook.functions.sql import create_constant_df, literals
from rollbook.model import (
    DATE,
    INTEGER,
    SOURCE_POSITION_COLUMNS,
    SHEETS,
    TABLES,
    SheetSpec,
    TableSpec,
)
from rollbook.operators.columns import clean_cells, project_entity, union_all
from rollbook.operators.dedup import key_counts_with_first_position


def unpivot_cells(
    df: DataFrame,
    sheet: SheetSpec,
    cells: Iterable[str],
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per cell, with `id_columns`, the raw `column_name` and `cell_value`."""
    value_columns = [col(cell).alias(sheet.raw_name(cell)) for cell in cells]
    return df.unpivot(list(id_columns), value_columns, "column_name", "cell_value")


def profile_columns(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's null, null-marker, blank, padded and plain counts and maximum length."""
    cell_dfs, labels = [], []
    for kind, df in sheets.items():
        sheet = SHEETS[kind]
        labels += [(sheet.raw_table, sheet.raw_name(cell)) for cell in sheet.cells]
        values_df = unpivot_cells(df, sheet, sheet.cells)
        cell_dfs.append(values_df.withColumn("sheet", lit(sheet.raw_table)))
    conditions = {
        "n_null": "cell_value IS NULL",
        "n_marker": "cell_value IS NOT NULL AND cleaned IS NULL",
        "n_blank": "cleaned = ''",
        "n_padded": "cleaned != '' AND octet_length(cleaned) < octet_length(cell_value)",
        "n_plain": "octet_length(cleaned) = octet_length(cell_value)",
    }
    count_exprs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    stats_df = (
        union_all(cell_dfs)
        .withColumn("cleaned", clean_cell("cell_value"))
        .groupBy("sheet", "column_name")
        .agg(*count_exprs, F.max(length("cleaned")).alias("max_length"))
    )
    columns_df = create_constant_df(
        stats_df.sparkSession, ["sheet", "column_name"], labels
    )
    return columns_df.join(stats_df, columns_df.columns, "left").fillna(
        0, list(conditions)
    )


def diagnose_overflow(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Return text cells that are too long for their column, with the cleaned length and limit."""

    def find_overflow_candidates(df: DataFrame, sheet: SheetSpec) -> DataFrame:
        limits = {
            cell: column.limit for cell, column in sheet.targets.items() if column.limit
        }
        candidates_df = df.where(
            reduce(or_, (is_too_long(*limit) for limit in limits.items()))
        )
        map_args = ", ".join(
            literals([sheet.raw_name(cell), n]) for cell, n in limits.items()
        )
        return unpivot_cells(
            candidates_df, sheet, limits, SOURCE_POSITION_COLUMNS
        ).select(
            lit(sheet.raw_table).alias("sheet"),
            *SOURCE_POSITION_COLUMNS,
            "column_name",
            length(clean_cell("cell_value")).alias("actual_length"),
            expr(f"map({map_args})[column_name] AS max_length"),
        )

    cells_df = union_all(
        find_overflow_candidates(df, SHEETS[kind]) for kind, df in sheets.items()
    )
    return cells_df.where("actual_length > max_length")


def _unparseable_cells(values_df: DataFrame, column_type: str) -> DataFrame:
    is_parseable = convert_cell("cell_value", column_type).isNotNull()
    # Use explode because a filter would be pushed down, cleaning and parsing each cell repeatedly.
    unparseable_value = expr(
        "explode(if(is_read OR cell_value IS NULL, NULL, array(cell_value)))"
    )
    cleaned_df = clean_cells(values_df, ["cell_value"]).withColumn(
        "is_read", is_parseable
    )
    return cleaned_df.withColumn("cell_value", unparseable_value)


def find_unparseable_values(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct unparseable date and integer values, with their count and first position."""
    unparseable_dfs = []
    for kind, df in sheets.items():
        sheet = SHEETS[kind]
        for column_type, label in ((DATE, "date"), (INTEGER, "integer")):
            cells = [
                cell
                for cell, column in sheet.targets.items()
                if column.type == column_type
            ]
            if cells:
                invalid_df = _unparseable_cells(
                    unpivot_cells(df, sheet, cells, SOURCE_POSITION_COLUMNS),
                    column_type,
                )
                unparseable_dfs.append(invalid_df.withColumn("kind", lit(label)))
    return key_counts_with_first_position(
        union_all(unparseable_dfs), ["column_name", "cell_value", "kind"]
    )


def _entity_counts(table: TableSpec, sheet_df: DataFrame) -> DataFrame:
    entity_df = clean_cells(project_entity(sheet_df, table), [table.key])
    has_key = col(table.key).isNotNull()
    is_complete = reduce(
        lambda acc, name: acc & null_if_missing(name).isNotNull(), table.needed, has_key
    )
    if table.last_row_wins:
        groups_df = entity_df.select(
            lit(1).alias("n"), is_complete.alias("keyed"), is_complete.alias("usable")
        )
    else:
        is_first_row_complete = (
            min_by(is_complete, struct(*SOURCE_POSITION_COLUMNS))
            if table.needed
            else has_key
        )
        groups_df = entity_df.groupBy(table.key).agg(
            count("*").alias("n"),
            has_key.alias("keyed"),
            is_first_row_complete.alias("usable"),
        )
    return groups_df.selectExpr(
        f"'{table.name}' AS entity",
        "coalesce(sum(n), 0) AS sheet_rows",
        "coalesce(sum(if(keyed, 0, n)), 0) AS null_key_rows",
        "count_if(usable) AS candidate_rows",
    )


def row_counts(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's sheet rows, null-key rows and candidate rows left to validate."""
    tables = [table for table in TABLES.values() if table.sheet.kind in sheets]
    return union_all(
        _entity_counts(table, sheets[table.sheet.kind]) for table in tables
    )
