"""Keep rejected rows with their values, so that they can be repaired or tried again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from rollbook.model import (
    ENROLMENTS,
    SOURCE_POSITION_COLUMNS,
    ENROLMENT_NATURAL_KEY,
    STUDENTS,
)
from rollbook.operators.columns import union_all
from rollbook.operators.constraints import (
    FK,
    SUPERSEDED,
    check_unique,
    has_outcome,
    quarantine_rows,
)
from rollbook.operators.joins import lookup
from rollbook.operators.membership import split_by_bloom_filter
from rollbook.operators.sizing import is_large
from rollbook.plans.imports import outcomes_table_name
from rollbook.plans.outcomes import (
    prepare_table_rows,
    upsert_accepted_rows,
    classify_keep_last,
)
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse

STUDENT_QUARANTINE = "quarantined_students"
ENROLMENT_QUARANTINE = "quarantined_enrolments"

# The outcome of a retried row that a later row with its code has overtaken.
STALE = "stale"


def quarantine_students(sheet: DataFrame, target: Warehouse) -> DataFrame:
    """Write the first rows that get their student rejected, with their cells as delivered (`raw`).

    Each names its faulty columns, says whether the student is already stored, counts the sheet
    rows at stake and points to the student's earliest row that would pass. Returns that table.
    """
    key = STUDENTS.key
    position = ", ".join(SOURCE_POSITION_COLUMNS)
    rows = prepare_table_rows(STUDENTS, sheet)
    students = rows.groupBy(key).agg(
        expr(f"min(struct({position}, unfit_columns)) AS first"),
        expr(f"min(if(unfit_columns = '', struct({position}), NULL)) AS valid"),
        expr(f"count({key}) AS sheet_rows"),
    )
    stored = target[STUDENTS.name].selectExpr(key, "true AS stored")
    rejected = students.where("sheet_rows > 0 AND first.unfit_columns != ''")
    summary = rejected.join(stored, key, "left").selectExpr(
        key,
        "first.src_file",
        "first.src_row",
        "sort_array(split(first.unfit_columns, ',')) AS fault_columns",
        "stored IS NOT NULL AS is_stored",
        "sheet_rows",
        "valid.src_file AS valid_file",
        "valid.src_row AS valid_row",
    )
    # Once written, the few rejected rows have a known size, and the wide sheet is not shuffled.
    summary = materialize(summary)
    cells = struct(*STUDENTS.sheet.cells).alias("raw")
    quarantined = summary.join(
        sheet.select(*SOURCE_POSITION_COLUMNS, cells), list(SOURCE_POSITION_COLUMNS)
    )
    target.write_tables(
        {STUDENT_QUARANTINE: quarantined.select(*summary.columns, "raw")}
    )
    return target[STUDENT_QUARANTINE]


def _rejected_enrolments(outcomes: DataFrame) -> DataFrame:
    accepted, rejected = quarantine_rows(outcomes)
    position = struct(*SOURCE_POSITION_COLUMNS)
    winners = accepted.select(ENROLMENTS.key, position.alias("accepted_at"))
    if is_large(outcomes):
        # Only the accepted rows whose code was also rejected have to move.
        winners, _ = split_by_bloom_filter(winners, rejected, [ENROLMENTS.key])
        winners = materialize(winners)
    is_stale = coalesce(col("accepted_at") > position, lit(False)).alias("is_stale")
    columns = [*SOURCE_POSITION_COLUMNS, *ENROLMENTS.names, "outcome", "fault_columns"]
    return lookup(rejected.select(columns), winners, ENROLMENTS.key).select(
        *columns, is_stale
    )


def quarantine_enrolments(target: Warehouse) -> None:
    """Write the enrolments that the last import rejected, marking those that it overtook."""
    rejected = _rejected_enrolments(target[outcomes_table_name(ENROLMENTS)])
    target.write_tables({ENROLMENT_QUARANTINE: rejected})


def retry_orphan_enrolments(target: Warehouse) -> DataFrame:
    """Load the quarantined enrolments that lacked a parent, over the tables as they now stand.

    Stale rows are not loaded, so a retry never overwrites a newer row. Rows that fail again stay in
    the quarantine, as do the stale ones under that outcome. Returns each retried row's outcome.
    """
    quarantine = target[ENROLMENT_QUARANTINE]
    stored = target[ENROLMENTS.name]
    orphans = quarantine.where(has_outcome(FK))
    stale = orphans.where("is_stale").withColumn("outcome", lit(STALE))
    retried = orphans.where("NOT is_stale").selectExpr(
        *SOURCE_POSITION_COLUMNS, *ENROLMENTS.names, "'' AS unfit_columns"
    )
    parents = {link.parent: target[link.parent] for link in ENROLMENTS.links}
    screened = materialize(classify_keep_last(ENROLMENTS, retried, parents))
    outcomes = materialize(
        check_unique(screened, stored, ENROLMENTS.key, ENROLMENT_NATURAL_KEY)
    )

    kept = [quarantine.where(~has_outcome(FK)), stale, _rejected_enrolments(outcomes)]
    enrolments = upsert_accepted_rows(ENROLMENTS, stored, outcomes)
    target.write_tables(
        {ENROLMENTS.name: enrolments, ENROLMENT_QUARANTINE: union_all(kept)}
    )

    decided = outcomes.selectExpr(*SOURCE_POSITION_COLUMNS, "outcome AS decided")
    outcome = f"if(is_stale, '{STALE}', coalesce(decided, '{SUPERSEDED}')) AS outcome"
    return orphans.join(decided, list(SOURCE_POSITION_COLUMNS), "left").selectExpr(
        *SOURCE_POSITION_COLUMNS, ENROLMENTS.key, outcome
    )
