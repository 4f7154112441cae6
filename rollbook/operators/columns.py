"""Narrow (shuffle-free) transformations that normalize a sheet's headers and values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollbook.functions.cells import (
    MISSING_MARKERS,
    clean_cell,
    convert_cell,
    null_if_missing,
)
from rollbook.functions.sql import identifier
from rollbook.model import SOURCE_POSITION_COLUMNS, TEXT, ColumnSpec, TableSpec


class HeaderError(ValueError):
    """Raised when a sheet is missing required columns or has duplicate headers."""


def normalize_headers(sheet: DataFrame) -> DataFrame:
    """Lowercase the column names and replace spaces with underscores."""
    return sheet.toDF(*(name.lower().replace(" ", "_") for name in sheet.columns))


def apply_aliases(sheet: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename aliased columns to their canonical names; if both exist, the alias takes precedence."""
    for alias, name in aliases.items():
        if alias in sheet.columns:
            sheet = sheet.drop(name).withColumnRenamed(alias, name)
    return sheet


def conform_columns(
    sheet: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Add missing optional columns as nulls, or raise a `HeaderError` listing all header errors."""
    header_counts = Counter(sheet.columns)
    errors = {
        "missing": sorted(set(required) - set(header_counts)),
        "repeated": sorted(name for name, count in header_counts.items() if count > 1),
    }
    if any(errors.values()):
        messages = (
            f"{kind} columns {', '.join(names)}"
            for kind, names in errors.items()
            if names
        )
        raise HeaderError("; ".join(messages))
    null_columns = {
        name: lit(None).cast("string") for name in optional if name not in header_counts
    }
    return sheet.withColumns(null_columns) if null_columns else sheet


def normalize_missing(
    sheet: DataFrame,
    column_names: Iterable[str],
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Replace missing-value markers with null in the given string columns."""
    return sheet.withColumns(
        {name: null_if_missing(name, markers) for name in column_names}
    )


def clean_cells(sheet: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Replace missing-value markers with null and trim other values in the given string columns."""
    return sheet.withColumns({name: clean_cell(name) for name in column_names})


def convert_cells(df: DataFrame, columns: Iterable[ColumnSpec]) -> DataFrame:
    """Cast cleaned date and integer columns to their types; unparseable values become null."""
    casts = {c.name: convert_cell(c.name, c.type) for c in columns if c.type != TEXT}
    return df.withColumns(casts) if casts else df


def project_entity(
    sheet: DataFrame,
    table: TableSpec,
    keep_columns: Sequence[str] = SOURCE_POSITION_COLUMNS,
) -> DataFrame:
    """Select `keep_columns`, then the table's source columns renamed to their target names."""
    select_exprs = (
        f"{identifier(column.cell)} AS {identifier(column.name)}"
        for column in table.fed
    )
    return sheet.selectExpr(*dict.fromkeys(keep_columns), *select_exprs)


def project_and_clean_entity(
    sheet: DataFrame,
    table: TableSpec,
    keep_columns: Sequence[str] = SOURCE_POSITION_COLUMNS,
) -> DataFrame:
    """Apply `project_entity`, then clean the table's columns."""
    return clean_cells(project_entity(sheet, table, keep_columns), table.fed_names)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.dropna(how="any", subset=list(keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
