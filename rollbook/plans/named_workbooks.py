"""Run one phase of the import on explicit XLSX file paths and report outcomes per file."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.model import (
    ENROLMENT_SHEET,
    INSTITUTION_SHEET,
    STRUCTURE_SHEET,
    TableProvider,
    TableSpec,
)
from rollbook.operators.columns import union_all
from rollbook.operators.joins import changed_rows
from rollbook.plans import imports
from rollbook.plans.outcomes import accepted_rows, count_outcomes_per_file
from rollbook.plans.tables import create_tables
from rollbook.sources.named_files import Paths, read_workbooks_from_paths
from rollbook.sources.warehouse import Warehouse


def _change_counts(
    table: TableSpec, outcomes: DataFrame, snapshot: TableProvider
) -> DataFrame:
    accepted_df = accepted_rows(table, outcomes, keep=["src_file", "outcome"])
    changed_df = changed_rows(
        snapshot[table.name].select(table.fed_names), accepted_df, table.key
    )
    accepted_changes_df = accepted_df.join(changed_df, table.key, "semi")
    return accepted_changes_df.selectExpr(
        "src_file", f"'{table.name}' AS entity", "outcome", "1L AS n_changed"
    )


def _run_phase(
    paths: Mapping[str, Paths],
    target: Warehouse,
    load_fn: Callable[[imports.Sheets], None],
) -> DataFrame:
    sheets = imports.decode_sheets(
        read_workbooks_from_paths(target.spark, paths), paths, target
    )
    create_tables(target)
    snapshot = Warehouse(target.spark, target.root)
    load_fn(sheets)

    count_dfs = [
        target[imports.REFUSED_WORKBOOKS].selectExpr("src_file", "status AS outcome")
    ]
    for table, outcomes in imports.get_latest_outcomes(target).items():
        count_dfs.append(
            count_outcomes_per_file(table, sheets[table.sheet.kind], outcomes)
        )
        count_dfs.append(_change_counts(table, outcomes, snapshot))
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("n", "n_changed")
    )
    report_df = (
        union_all(count_dfs).groupBy("src_file", "entity", "outcome").agg(*sum_exprs)
    )
    return report_df.where("n > 0 OR entity IS NULL")


def import_structure_workbooks(
    institutions: Paths, structure: Paths, target: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Load the five structure tables and return row counts per file, entity and outcome.

    `n_changed` counts the accepted rows that caused an insert or update. An unusable file has a
    single row with its status as the outcome; see `refused_workbooks` for the reason.
    """
    paths = {INSTITUTION_SHEET.kind: institutions, STRUCTURE_SHEET.kind: structure}
    return _run_phase(
        paths, target, lambda sheets: imports.load_structure(sheets, target, run_id)
    )


def import_enrolment_workbooks(
    enrolments: Paths, target: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Load years, students and enrolments; return the same report as `import_structure_workbooks`."""
    kind = ENROLMENT_SHEET.kind
    return _run_phase(
        {kind: enrolments},
        target,
        lambda sheets: imports.load_enrolments(sheets[kind], target, run_id),
    )
