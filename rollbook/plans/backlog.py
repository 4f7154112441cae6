"""Backfill historical deliveries, with the same result as importing them sequentially.

To avoid scanning the sheet once per delivery, all checks that do not depend on the previous import
run for every delivery in a single pass.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollbook.model import (
    ENROLMENTS,
    SOURCE_POSITION_COLUMNS,
    ENROLMENT_NATURAL_KEY,
    STUDENTS,
    TRACKS,
    YEARS,
    TableSpec,
)
from rollbook.operators.columns import clean_cells, project_entity, union_all
from rollbook.operators.constraints import (
    ACCEPTED,
    check_unique,
    has_outcome,
    quarantine_rows,
)
from rollbook.operators.dedup import dedup_last, distinct_non_null_values
from rollbook.operators.joins import lookup
from rollbook.operators.totals import fingerprint
from rollbook.plans.imports import LOAD_REPORT, REJECTS
from rollbook.plans.outcomes import (
    prepare_table_rows,
    build_load_report,
    build_reject_log,
    screen_first_rows,
    classify_keep_last,
    stage_accepted,
)
from rollbook.session import run_in_parallel
from rollbook.sources.scratch import materialize, materialize_compressed, scratch_scope
from rollbook.sources.warehouse import TableVersion, Warehouse

BACKFILL_OUTCOMES = "backfill_outcomes"
_JOB_NAME = "backfill"
_ARRIVAL_YEAR = "arrival_year"
_MIN_YEAR = -(1 << 31)


def load_students_file_by_file(sheet: DataFrame, target: Warehouse) -> DataFrame:
    """Load students as if each source file were imported separately, in arrival order.

    Each import overwrites the whole student record, so the last file with an accepted row wins.
    Returns the students with that file (`loaded_from`) and the number of files in which they were
    accepted (`n_loads`).
    """
    outcomes = screen_first_rows(STUDENTS, sheet, scope=["src_file"], keep_values=False)
    outcomes = materialize(outcomes)
    accepted, rejected = quarantine_rows(outcomes)
    arrival_times = sheet.groupBy("src_file").agg(F.min("received_at").alias("arrived"))
    loads = lookup(accepted.drop("n_others"), arrival_times, "src_file")
    latest = dedup_last(loads, [STUDENTS.key], order=["arrived", "src_file"])

    # Join the wide payload columns last, so that only the latest and rejected rows are cleaned.
    payload = project_entity(sheet, STUDENTS).drop(STUDENTS.key)
    final_outcomes = union_all([latest, rejected]).join(
        payload, list(SOURCE_POSITION_COLUMNS)
    )
    final_outcomes = materialize(clean_cells(final_outcomes, STUDENTS.names[1:]))
    rejects = build_reject_log({STUDENTS: final_outcomes}, uuid.uuid4().hex)
    staged = target.stage_all(
        {REJECTS: rejects, LOAD_REPORT: build_load_report({STUDENTS: outcomes})}
    )
    target.commit(
        staged | {STUDENTS.name: stage_accepted(STUDENTS, final_outcomes, target)}
    )
    loaded, _ = quarantine_rows(final_outcomes)
    lineage = loaded.selectExpr(
        STUDENTS.key, "src_file AS loaded_from", "n_others + 1 AS n_loads"
    )
    return (
        target[STUDENTS.name].join(lineage, STUDENTS.key, "left").fillna(0, ["n_loads"])
    )


def _first_available_year(
    table: TableSpec, existing: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return each key with the earliest arrival year in which enrolments can reference it."""
    accepted = outcomes.where(has_outcome(ACCEPTED)).select(table.key, _ARRIVAL_YEAR)
    keys = accepted.union(existing.select(table.key, lit(_MIN_YEAR)))
    return keys.groupBy(table.key).agg(F.min(_ARRIVAL_YEAR).alias(_ARRIVAL_YEAR))


def _validate_by_year(
    sheet: DataFrame, target: Warehouse
) -> dict[TableSpec, DataFrame]:
    """Validate all arrival years at once and materialize the outcomes partitioned by year.

    Only the uniqueness of the enrolment natural key remains to be checked.
    """

    def validate(table: TableSpec) -> DataFrame:
        return materialize_compressed(
            screen_first_rows(table, sheet, scope=[_ARRIVAL_YEAR]), [_ARRIVAL_YEAR]
        )

    tables = (YEARS, STUDENTS)
    validated = dict(
        zip(
            tables,
            run_in_parallel(target.spark, *(partial(validate, t) for t in tables)),
        )
    )
    parents = {
        t.name: _first_available_year(t, target[t.name], validated[t]) for t in tables
    }
    parents[TRACKS.name] = target[TRACKS.name]
    rows = prepare_table_rows(ENROLMENTS, sheet, [_ARRIVAL_YEAR])
    enrolments = classify_keep_last(
        ENROLMENTS, rows, parents, [_ARRIVAL_YEAR], as_of=_ARRIVAL_YEAR
    )
    return validated | {ENROLMENTS: materialize_compressed(enrolments, [_ARRIVAL_YEAR])}


def _stage_enrolments(
    outcomes: dict[TableSpec, DataFrame], delivery: str, target: Warehouse
) -> dict[str, TableVersion]:
    checked = check_unique(
        outcomes[ENROLMENTS],
        target[ENROLMENTS.name],
        ENROLMENTS.key,
        ENROLMENT_NATURAL_KEY,
    )
    staged_outcomes = target.stage(
        BACKFILL_OUTCOMES, checked, notes={"delivery": delivery}
    )
    rejects = build_reject_log(
        outcomes | {ENROLMENTS: target.read(staged_outcomes)}, f"{_JOB_NAME} {delivery}"
    )
    enrolments, rejects = run_in_parallel(
        target.spark,
        partial(stage_accepted, ENROLMENTS, target.read(staged_outcomes), target),
        partial(target.stage, REJECTS, rejects),
    )
    return {
        BACKFILL_OUTCOMES: staged_outcomes,
        ENROLMENTS.name: enrolments,
        REJECTS: rejects,
    }


def _is_backfill_started(delivery: str, target: Warehouse) -> bool:
    return target.notes(BACKFILL_OUTCOMES).get("delivery") == delivery


def _load_year(
    year: int, validated: dict[TableSpec, DataFrame], delivery: str, target: Warehouse
) -> None:
    outcomes = {
        table: rows.where(col(_ARRIVAL_YEAR) == year)
        for table, rows in validated.items()
    }
    staged, years, students = run_in_parallel(
        target.spark,
        partial(_stage_enrolments, outcomes, delivery, target),
        *(
            partial(stage_accepted, table, outcomes[table], target)
            for table in (YEARS, STUDENTS)
        ),
    )
    staged |= {YEARS.name: years, STUDENTS.name: students}
    append_tables = (
        (BACKFILL_OUTCOMES, REJECTS) if _is_backfill_started(delivery, target) else ()
    )
    appends = {name: staged.pop(name) for name in append_tables}
    target.commit(staged, append=appends, progress={_JOB_NAME: year})


def backfill_by_arrival_year(sheet: DataFrame, target: Warehouse) -> DataFrame:
    """Import rows in order of the calendar year of `received_at`, with one commit per year.

    A restart with the same rows resumes after the last committed year; any other sheet is loaded
    from its first year. `rejects` accumulates across all years of the backfill. Returns each loaded
    enrolment key with `loaded_year`, the last year in which a row with that key was accepted.
    """
    delivery = fingerprint([sheet])
    pending = sheet.withColumn(_ARRIVAL_YEAR, F.year("received_at"))
    if _is_backfill_started(delivery, target):
        pending = pending.where(col(_ARRIVAL_YEAR) > target.progress(_JOB_NAME))
    validated = _validate_by_year(pending, target)
    for year in sorted(
        row[0]
        for row in distinct_non_null_values(validated[YEARS], _ARRIVAL_YEAR).collect()
    ):
        with scratch_scope(target.spark):
            _load_year(year, validated, delivery, target)
        target.discard_own_history()

    history = (
        target[BACKFILL_OUTCOMES]
        if _is_backfill_started(delivery, target)
        else validated[ENROLMENTS]
    )
    accepted_by_key = history.where(has_outcome(ACCEPTED)).groupBy(ENROLMENTS.key)
    return accepted_by_key.agg(F.max(_ARRIVAL_YEAR).alias("loaded_year"))
