"""Audit primary and foreign keys, within the sheets and against the stored tables.

Tables are compared by tagging, unioning and aggregating their keys. Unlike a join, this reduces a
skewed key through partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, lit

from rollbook.functions.cells import clean_cell
from rollbook.functions.sql import create_constant_df
from rollbook.model import SOURCE_POSITION_COLUMNS, TABLES, TableProvider, TableSpec
from rollbook.operators.columns import project_and_clean_entity, union_all


def find_duplicate_keys(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate keys with their counts of rows, distinct versions and source files."""
    records_df = union_all(
        project_and_clean_entity(sheets[table.sheet.kind], table).selectExpr(
            f"'{table.name}' AS entity",
            f"{table.key} AS record_key",
            f"unhex(sha2(to_json(array({', '.join(table.fed_names)})), 256)) AS version",
            "src_file",
        )
        for table in TABLES.values()
    )
    key_counts_df = records_df.groupBy("entity", "record_key").agg(
        count("record_key").alias("n_rows"),
        count_distinct("version").alias("n_versions"),
        count_distinct("src_file").alias("n_files"),
    )
    return key_counts_df.where("n_rows > 1")


def _stored_keys(table: TableSpec, stored_tables: TableProvider) -> DataFrame:
    select_exprs = (
        f"'{table.name}' AS entity",
        f"{table.key} AS record_key",
        "'stored' AS role",
    )
    return stored_tables[table.name].selectExpr(*select_exprs)


def _sheet_keys(sheet_df: DataFrame, cell: str, entity: str, role: str) -> DataFrame:
    key = clean_cell(cell).alias("record_key")
    return sheet_df.select(
        lit(entity).alias("entity"),
        key,
        lit(role).alias("role"),
        *SOURCE_POSITION_COLUMNS,
    )


def _supplied_keys(table: TableSpec, sheets: Mapping[str, DataFrame]) -> DataFrame:
    return _sheet_keys(
        sheets[table.sheet.kind], table.columns[0].cell, table.name, "sheet"
    )


def find_missing_parents(
    sheets: Mapping[str, DataFrame], stored_tables: TableProvider
) -> DataFrame:
    """Return parent keys that are referenced across sheets but missing from the stored tables.

    Each result has the number of referencing rows, the position of the first one, and whether the
    key appears in the parent's sheet.
    """
    key_dfs = []
    for table in TABLES.values():
        for link in table.links:
            if (parent := TABLES[link.parent]).sheet != table.sheet:
                key_dfs.append(
                    _sheet_keys(
                        sheets[table.sheet.kind], link.cell, parent.name, "link"
                    )
                )
                key_dfs += [
                    _stored_keys(parent, stored_tables),
                    _supplied_keys(parent, sheets),
                ]
    key_counts_df = (
        union_all(key_dfs)
        .groupBy("record_key", "entity")
        .agg(
            expr("count_if(role = 'link' AND record_key IS NOT NULL) AS n_rows"),
            expr(
                f"min(if(role = 'link', struct({', '.join(SOURCE_POSITION_COLUMNS)}), NULL)) AS first"
            ),
            expr("any(role = 'sheet') AS in_parent_sheet"),
            expr("any(role = 'stored') AS is_stored"),
        )
    )
    return key_counts_df.where("n_rows > 0 AND NOT is_stored").selectExpr(
        "entity AS parent_table",
        "record_key AS parent_key",
        "n_rows",
        "first.*",
        "in_parent_sheet",
    )


def stored_rows_not_in_sheets(
    sheets: Mapping[str, DataFrame], stored_tables: TableProvider
) -> DataFrame:
    """Return stored keys that are missing from their sheet, with their stored child row counts."""
    key_dfs = []
    for table in TABLES.values():
        key_dfs += [
            _stored_keys(table, stored_tables),
            _supplied_keys(table, sheets).drop(*SOURCE_POSITION_COLUMNS),
        ]
        for link in table.links:
            select_exprs = (
                f"'{link.parent}' AS entity",
                f"{link.name} AS record_key",
                "'link' AS role",
            )
            key_dfs.append(stored_tables[table.name].selectExpr(*select_exprs))
    key_counts_df = (
        union_all(key_dfs)
        .groupBy("entity", "record_key")
        .agg(
            expr("count_if(role = 'link') AS n_children"),
            expr("any(role = 'stored') AND NOT any(role = 'sheet') AS is_left"),
        )
    )
    return key_counts_df.where("is_left").drop("is_left")


class _Constraint(NamedTuple):
    table: str
    kind: str
    columns: tuple[str, ...]
    parent: str | None = None

    @property
    def labels(self) -> tuple[str, str, str]:
        return (
            self.table,
            self.kind,
            "tuple" if len(self.columns) > 1 else self.columns[0],
        )


def _list_constraints() -> list[_Constraint]:
    constraints = []
    for name, table in TABLES.items():
        constraints.append(_Constraint(name, "pk", (table.key,)))
        constraints += [
            _Constraint(name, "fk", (link.name,), link.parent) for link in table.links
        ]
        constraints += [
            _Constraint(name, "not_null", (column,)) for column in table.not_null
        ]
        if table.unique:
            constraints.append(_Constraint(name, "uq", table.unique))
    return constraints


def _constrained_values(df: DataFrame, table: TableSpec, state: str) -> DataFrame:
    """Unpivot each row to one value per constraint that checks the table or references its key."""
    stack_args = []
    for constraint_id, constraint in enumerate(_list_constraints()):
        if constraint.table == table.name:
            # Length-prefix each part so that different tuples never encode to the same string.
            value_expr = " || ".join(
                f"octet_length({c}) || ':' || {c}" for c in constraint.columns
            )
            value_expr = (
                value_expr if len(constraint.columns) > 1 else constraint.columns[0]
            )
            stack_args.append(f"{constraint_id}, {value_expr}, true")
        elif constraint.parent == table.name:
            stack_args.append(f"{constraint_id}, {table.key}, false")
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, value, is_checked)"
    return df.selectExpr(f"'{state}' AS state", stack_expr)


def audit_constraints(states: Mapping[str, TableProvider]) -> DataFrame:
    """Count checked and violating rows per constraint for each named state of the eight tables."""
    values_df = union_all(
        _constrained_values(tables[table.name], table, state)
        for state, tables in states.items()
        for table in TABLES.values()
    )
    value_counts_df = values_df.groupBy("state", "number", "value").agg(
        expr("count_if(is_checked) AS n"), expr("any(NOT is_checked) AS is_parent")
    )
    totals_df = value_counts_df.groupBy("state", "number").agg(
        expr("sum(n) AS checked"),
        expr("sum(if(value IS NULL, n, 0)) AS nulls"),
        expr("sum(if(value IS NOT NULL AND n > 1, n, 0)) AS repeats"),
        expr("sum(if(value IS NOT NULL AND NOT is_parent, n, 0)) AS orphans"),
    )
    label_columns = ["table_name", "kind", "column_name"]
    constraint_rows = [
        (state, i, *c.labels)
        for state in states
        for i, c in enumerate(_list_constraints())
    ]
    constraints_df = create_constant_df(
        values_df.sparkSession, ["state", "number", *label_columns], constraint_rows
    )
    violations_expr = (
        "CASE kind WHEN 'pk' THEN nulls + repeats WHEN 'fk' THEN orphans "
        "WHEN 'uq' THEN repeats ELSE nulls END"
    )
    return constraints_df.join(totals_df, ["state", "number"], "left").selectExpr(
        "state",
        *label_columns,
        "coalesce(checked, 0) AS rows_checked",
        f"coalesce({violations_expr}, 0) AS violations",
    )


def sheets_as_tables(sheets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Project the cleaned sheets onto the eight tables without filtering or deduplicating rows."""
    return {
        name: project_and_clean_entity(sheets[t.sheet.kind], t)
        for name, t in TABLES.items()
    }
