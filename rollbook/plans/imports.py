"""Import pipeline: validate sheets, upsert them into a warehouse, and record every row's outcome.

In addition to the eight tables, an import writes `rejects` (one record per rejected row),
`load_report` (row counts per entity and outcome) and `outcomes_<table>` for each table it loads.
These describe the latest run; `reject_history` accumulates the rejects of all runs.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from rollbook.model import (
    ENROLMENTS,
    INSTITUTIONS,
    SOURCE_POSITION_COLUMNS,
    SHEETS,
    STRUCTURE_SHEET,
    STUDENTS,
    TABLES,
    YEARS,
    TableSpec,
)
from rollbook.operators.constraints import ERRORS, has_outcome, mark_withheld
from rollbook.operators.totals import fingerprint
from rollbook.plans.outcomes import (
    ParentTables,
    assess,
    build_load_report,
    build_reject_log,
    stage_accepted,
)
from rollbook.plans.tables import create_tables
from rollbook.session import run_in_parallel
from rollbook.sources.drop_folder import read_drop_folder
from rollbook.sources.revisions import compact_small_files
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.sources.sheets import read_sheets
from rollbook.sources.warehouse import TableVersion, Warehouse
from rollbook.sources.workbooks import (
    accepted_column_names,
    decode_workbooks,
    get_rejected_workbooks,
    sheet_rows,
)

Sheets = Mapping[str, DataFrame]

# Computes a table's outcomes from its sheet, its stored rows and its parent tables.
Rule = Callable[[DataFrame, DataFrame, ParentTables], DataFrame]

REJECTS = "rejects"
REJECT_HISTORY = "reject_history"
LOAD_REPORT = "load_report"
REFUSED_WORKBOOKS = "refused_workbooks"

_LOG = logging.getLogger(__name__)


def outcomes_table_name(table: TableSpec) -> str:
    """Return the name of the warehouse table that stores the outcomes of a table's latest load."""
    return f"outcomes_{table.name}"


def _get_outcome_versions(
    delivery_id: str | None, target: Warehouse
) -> dict[TableSpec, TableVersion]:
    return {
        table: target.version(outcomes_table_name(table))
        for table in TABLES.values()
        if delivery_id
        and target.notes(outcomes_table_name(table)).get("delivery") == delivery_id
    }


def get_latest_outcomes(target: Warehouse) -> dict[TableSpec, DataFrame]:
    """Return the outcomes of each table processed by the latest completed import."""
    versions = _get_outcome_versions(
        target.notes(REJECT_HISTORY).get("delivery"), target
    )
    return {table: target.read(version) for table, version in versions.items()}


def reject_history(target: Warehouse) -> DataFrame:
    """Return the rejects of all runs, each with its `first_run` and whether it still `is_open`."""
    source_row_window = Window.partitionBy("entity", *SOURCE_POSITION_COLUMNS)
    current_run = target.notes(REJECT_HISTORY)["run_number"]
    first_seen = F.min("run_number").over(source_row_window)
    last_seen = F.max("run_number").over(source_row_window)
    return target[REJECT_HISTORY].withColumns(
        {"first_run": first_seen, "is_open": last_seen == current_run}
    )


class _ImportRun:
    """A single import, run as a series of steps that each load a group of tables.

    Each step commits its tables together with their outcomes, tagged with `delivery`: an
    idempotency key made of the run ID and a fingerprint of the sheets. A run restarted with the
    same key skips its completed steps. Changed sheets produce a new key, even with the same run ID.
    """

    def __init__(self, sheets: Sheets, target: Warehouse, run_id: str | None):
        self.sheets = sheets
        self.target = target
        self.run_id = self.delivery = run_id or uuid.uuid4().hex
        if run_id:
            self.delivery += " " + fingerprint(sheets[kind] for kind in sorted(sheets))
        self.rules: dict[TableSpec, Rule] = {
            t: partial(assess, t) for t in TABLES.values()
        }

    def finished(self) -> dict[TableSpec, TableVersion]:
        """Return the outcome versions that this run has committed so far."""
        return _get_outcome_versions(self.delivery, self.target)

    def _stage_outcomes(self, table: TableSpec, outcomes: DataFrame) -> TableVersion:
        return self.target.stage(
            outcomes_table_name(table),
            outcomes,
            metrics={"rejected": count_if(has_outcome(*ERRORS))},
            notes={"delivery": self.delivery},
        )

    def _assess(self, table: TableSpec, tables: Sequence[TableSpec]) -> TableVersion:
        # Skip foreign key checks within the group: the same row supplies the parent, or the group fails.
        external_parents = [
            fk.parent for fk in table.links if TABLES[fk.parent] not in tables
        ]
        parents = {name: self.target[name] for name in external_parents}
        sheet = self.sheets[table.sheet.kind]
        stored = self.target[table.name]
        return self._stage_outcomes(table, self.rules[table](sheet, stored, parents))

    def _log_writes(
        self, staged: Mapping[TableSpec, TableVersion]
    ) -> dict[str, Callable[[], TableVersion]]:
        """Return callables that stage the rejects and load report for completed and staged steps."""
        target = self.target
        outcomes = {
            table: target.read(v)
            for table, v in (self.finished() | dict(staged)).items()
        }
        run_number = target.notes(REJECT_HISTORY).get("run_number", 0) + 1
        rejects_df = build_reject_log(outcomes, self.run_id).withColumn(
            "run_number", lit(run_number)
        )
        metadata = {"run_number": run_number, "delivery": self.delivery}
        return {
            REJECTS: partial(target.stage, REJECTS, rejects_df, notes=metadata),
            LOAD_REPORT: partial(
                target.stage, LOAD_REPORT, build_load_report(outcomes)
            ),
        }

    def _written(
        self, writes: Mapping[str, Callable[[], TableVersion]]
    ) -> dict[str, TableVersion]:
        return dict(zip(writes, run_in_parallel(self.target.spark, *writes.values())))

    def stage(
        self,
        tables: Sequence[TableSpec],
        *,
        all_or_nothing: bool = False,
        is_last: bool = False,
    ) -> dict[str, TableVersion]:
        """Validate and stage a step, plus the logs if `is_last`; return the versions to commit."""
        if tables[0] in self.finished():
            return {}
        with scratch_scope(self.target.spark):
            return self._stage_unit(tables, all_or_nothing, is_last)

    def _stage_unit(
        self, tables: Sequence[TableSpec], all_or_nothing: bool, is_last: bool
    ) -> dict[str, TableVersion]:
        target = self.target
        validation_jobs = (partial(self._assess, table, tables) for table in tables)
        outcome_versions = dict(
            zip(tables, run_in_parallel(target.spark, *validation_jobs))
        )
        outcome_dfs = {
            table: target.read(version) for table, version in outcome_versions.items()
        }
        if all_or_nothing and any(
            version.notes["rejected"] for version in outcome_versions.values()
        ):
            outcome_versions = {
                table: self._stage_outcomes(table, mark_withheld(outcome_dfs[table]))
                for table in tables
            }
            writes = {}
        else:
            writes = {
                t.name: partial(stage_accepted, t, outcome_dfs[t], target)
                for t in tables
            }
        if is_last:
            writes |= self._log_writes(outcome_versions)
        return self._written(writes) | {
            outcomes_table_name(t): v for t, v in outcome_versions.items()
        }

    def commit(self, staged: Mapping[str, TableVersion]) -> None:
        """Commit a step, appending any new reject log files to the history without rewriting them."""
        history = {REJECT_HISTORY: staged[REJECTS]} if REJECTS in staged else {}
        self.target.commit(staged, append=history)
        compact_small_files(self.target, [*staged, *history])

    def load_structure(self, *, is_last: bool) -> None:
        """Load the institutions and, if none is rejected, the four tables that depend on them."""
        self.commit(self.stage([INSTITUTIONS], all_or_nothing=True))
        if not self.finished()[INSTITUTIONS].notes["rejected"]:
            self.commit(
                self.stage(STRUCTURE_SHEET.tables, all_or_nothing=True, is_last=is_last)
            )
        elif is_last and self.target.notes(REJECTS).get("delivery") != self.delivery:
            self.commit(self._written(self._log_writes({})))

    def load_enrolments(self, *concurrent_jobs: Callable[[], None]) -> None:
        """Load years, students and enrolments; `concurrent_jobs` finish before any is committed."""
        parent_jobs = partial(self.stage, [YEARS]), partial(self.stage, [STUDENTS])
        staged_years, staged_students, *_ = run_in_parallel(
            self.target.spark, *parent_jobs, *concurrent_jobs
        )
        self.commit(staged_years)
        self.commit(staged_students)
        self.commit(self.stage([ENROLMENTS], is_last=True))


def load_table(table: TableSpec, sheet: DataFrame, target: Warehouse) -> None:
    """Upsert a single table, validating foreign keys against its stored parent tables.

    Invalid rows do not block valid ones, except for institutions, which load all-or-nothing.
    """
    run = _ImportRun({table.sheet.kind: sheet}, target, run_id=None)
    run.commit(run.stage([table], all_or_nothing=table == INSTITUTIONS, is_last=True))


def load_structure(
    sheets: Sheets, target: Warehouse, run_id: str | None = None
) -> None:
    """Load institutions, then faculties, fields, subjects and tracks as one all-or-nothing group."""
    _ImportRun(sheets, target, run_id).load_structure(is_last=True)


def load_enrolments(
    sheet: DataFrame,
    target: Warehouse,
    run_id: str | None = None,
    enrolment_rule: Rule | None = None,
) -> None:
    """Split the enrolment sheet into years, students and enrolments, and upsert them in order.

    `enrolment_rule` overrides the default rule that decides which enrolments are accepted.
    """
    run = _ImportRun({ENROLMENTS.sheet.kind: sheet}, target, run_id)
    if enrolment_rule:
        run.rules[ENROLMENTS] = enrolment_rule
    run.load_enrolments()


def load_all(sheets: Sheets, target: Warehouse, run_id: str | None = None) -> None:
    """Load all three sheets into existing tables; enrolments load even if the structure fails.

    Pass a `run_id` so that a restart with the same sheets skips the completed steps.
    """
    run = _ImportRun(sheets, target, run_id)
    run.load_enrolments(partial(run.load_structure, is_last=False))


def import_sheets(
    spark: SparkSession,
    paths: Mapping[str, str],
    target_root: str,
    run_id: str | None = None,
) -> Warehouse:
    """Import Parquet sheets, keyed by kind: validate headers, create the tables, and load."""
    sheets = read_sheets(spark, paths)
    target = Warehouse(spark, target_root)
    create_tables(target)
    load_all(sheets, target, run_id)
    return target


def decode_and_quarantine(
    files_df: DataFrame, target: Warehouse, columns: Collection[str] | None = None
) -> DataFrame:
    """Decode workbooks once, record unusable ones in `refused_workbooks`, and return all parts."""
    parts_df = materialize(
        decode_workbooks(files_df, columns), partition_by=["usable_as"]
    )
    rejected_version = target.stage(
        REFUSED_WORKBOOKS, get_rejected_workbooks(parts_df), metrics={"n": count("*")}
    )
    target.commit({REFUSED_WORKBOOKS: rejected_version})
    if n_rejected := rejected_version.notes["n"]:
        _LOG.warning(
            "%d workbooks cannot be loaded; see %s",
            n_rejected,
            *target.paths(rejected_version),
        )
    return parts_df


def decode_sheets(
    files_df: DataFrame, kinds: Collection[str], target: Warehouse
) -> Sheets:
    """Combine the usable workbooks into one sheet per kind and quarantine the rest."""
    parts_df = decode_and_quarantine(
        files_df, target, accepted_column_names(SHEETS[kind] for kind in kinds)
    )
    return {kind: sheet_rows(parts_df, SHEETS[kind]) for kind in kinds}


def import_workbooks(
    spark: SparkSession, drop_folder: str, target_root: str, run_id: str | None = None
) -> Warehouse:
    """Import workbooks of all three kinds from a drop folder: decode, create the tables, and load."""
    target = Warehouse(spark, target_root)
    sheets = decode_sheets(read_drop_folder(spark, drop_folder), SHEETS, target)
    create_tables(target)
    load_all(sheets, target, run_id)
    return target
