"""Validate and classify sheet rows, one table at a time, without modifying any table.

The result is an *outcomes* DataFrame with one row for each sheet row that survives deduplication:
its source position, cleaned cells, `outcome` and `fault_columns`. Rows discarded by the table's
keep-first or keep-last rule are only counted, in `n_others`. The updated table, the rejects and the
load report are all derived from this DataFrame, so they are always consistent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    expr,
    inline,
    lit,
    struct,
    when,
)

from rollbook.functions.cells import null_if_missing
from rollbook.functions.sql import literal
from rollbook.model import (
    ENROLMENTS,
    INTEGER,
    SOURCE_POSITION_COLUMNS,
    STUDENTS,
    TRACKS,
    YEARS,
    ColumnSpec,
    TableProvider,
    TableSpec,
)
from rollbook.operators.buckets import aggregate_by_key
from rollbook.operators.columns import (
    clean_cells,
    convert_cells,
    project_entity,
    union_all,
)
from rollbook.operators.constraints import (
    ACCEPTED,
    DATA,
    DUPLICATE,
    FK,
    MISSING_KEY,
    OTHER,
    SUPERSEDED,
    UQ,
    check_foreign_keys,
    check_not_null,
    check_types,
    check_unique,
    classify_errors,
    has_outcome,
    quarantine_rows,
)
from rollbook.operators.dedup import dedup_first, dedup_last
from rollbook.operators.joins import upsert
from rollbook.session import run_in_parallel
from rollbook.sources.revisions import stage_upsert
from rollbook.sources.scratch import materialize, materialize_compressed
from rollbook.sources.warehouse import TableVersion, Warehouse

ParentTables = Mapping[str, DataFrame]

# Audit columns that identify which run logged a reject, and when.
RUN_METADATA_COLUMNS = ("run_id", "logged_at", "run_number")

_ERROR_PRECEDENCE = {
    MISSING_KEY: "absent_keys",
    DATA: "unfit_columns",
    OTHER: "null_columns",
    FK: "orphan_columns",
}


def classify_rows(
    table: TableSpec, rows: DataFrame, parents: ParentTables, as_of: str | None = None
) -> DataFrame:
    """Assign an outcome to each row from `prepare_table_rows`, using row-level checks only."""
    foreign_keys = {
        fk.name: parents[fk.parent] for fk in table.links if fk.parent in parents
    }
    rows = check_not_null(rows, [table.key, *table.needed], into="absent_keys")
    rows = check_not_null(rows, table.not_null)
    return classify_errors(
        check_foreign_keys(rows, foreign_keys, as_of=as_of), _ERROR_PRECEDENCE
    )


def prepare_table_rows(
    table: TableSpec, sheet: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Project and clean the sheet rows for a table, listing type violations in `unfit_columns`."""
    rows = project_entity(sheet, table, [*scope, *SOURCE_POSITION_COLUMNS])
    return clean_cells(check_types(rows, table.fed), table.fed_names)


def screen_first_rows(
    table: TableSpec,
    sheet: DataFrame,
    parents: ParentTables | None = None,
    scope: Sequence[str] = (),
    *,
    keep_values: bool = True,
) -> DataFrame:
    """Classify the first row of each key, valid or not, without checking unique constraints.

    Foreign keys are checked only against the tables in `parents`. Each value of the `scope` columns
    is treated as a separate load. If `keep_values` is false, columns that no check needs are dropped
    before the shuffle.
    """
    checked_columns = {*table.needed, *table.not_null, *(fk.name for fk in table.links)}
    value_columns = [
        name for name in table.fed_names[1:] if keep_values or name in checked_columns
    ]
    rows = check_types(
        project_entity(sheet, table, [*scope, *SOURCE_POSITION_COLUMNS]), table.fed
    )
    rows = rows.drop(
        *(name for name in table.fed_names[1:] if name not in value_columns)
    )
    rows = clean_cells(rows, [table.key])
    keys = [table.key, *scope]
    keep_first = partial(dedup_first, keys=keys)
    deduped_df = (
        aggregate_by_key(rows, keys, keep_first) if value_columns else keep_first(rows)
    )
    return classify_rows(table, clean_cells(deduped_df, value_columns), parents or {})


def keep_last_accepted(
    table: TableSpec, rows: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate accepted rows by key, keeping the last; retain all other rows."""
    reject_keys = {
        f"_alone_{name}": when(~has_outcome(ACCEPTED), col(name))
        for name in SOURCE_POSITION_COLUMNS
    }
    return dedup_last(
        rows.withColumns(reject_keys), [table.key, *scope, *reject_keys]
    ).drop(*reject_keys)


def classify_keep_last(
    table: TableSpec,
    rows: DataFrame,
    parents: ParentTables,
    scope: Sequence[str] = (),
    as_of: str | None = None,
) -> DataFrame:
    """Classify prepared rows, keeping the last valid row per key; uniqueness is not checked."""
    classified_df = classify_rows(table, rows, parents, as_of)
    keep_last = partial(keep_last_accepted, table, scope=scope)
    return aggregate_by_key(classified_df, [table.key], keep_last, keys_from=rows)


def assess(
    table: TableSpec,
    sheet: DataFrame,
    stored: DataFrame,
    parents: ParentTables | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the outcomes of loading a sheet into a stored table, applying all of its rules."""
    if table.last_row_wins:
        rows = classify_keep_last(
            table, prepare_table_rows(table, sheet, scope), parents or {}, scope
        )
    else:
        rows = screen_first_rows(table, sheet, parents, scope)
    if not table.unique:
        return rows
    return check_unique(
        materialize_compressed(rows), stored, table.key, table.unique, scope
    )


def accepted_rows(
    table: TableSpec, outcomes: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the accepted rows cast to the table's types, followed by the columns in `keep`."""
    accepted_df, _ = quarantine_rows(outcomes)
    return convert_cells(accepted_df.selectExpr(*table.fed_names, *keep), table.fed)


def upsert_accepted_rows(
    table: TableSpec, stored: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the stored table with the accepted rows upserted."""
    return upsert(stored, accepted_rows(table, outcomes), table.key)


def stage_accepted(
    table: TableSpec, outcomes: DataFrame, target: Warehouse
) -> TableVersion:
    """Stage an upsert of the accepted rows, leaving files with no changed rows in place."""
    return stage_upsert(target, table.name, table.key, accepted_rows(table, outcomes))


def keys_after_upsert(
    table: TableSpec, stored: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return only the keys of the table that `upsert_accepted_rows` would produce."""
    accepted_df, _ = quarantine_rows(outcomes)
    return stored.select(table.key).union(accepted_df.select(table.key)).distinct()


def classify_enrolment_parents(
    sheet: DataFrame, stored: TableProvider
) -> tuple[dict[str, DataFrame], ParentTables]:
    """Return a sheet's year and student outcomes, and the parent tables for its enrolments."""
    tables = (YEARS, STUDENTS)
    jobs = (
        partial(materialize, screen_first_rows(t, sheet, keep_values=False))
        for t in tables
    )
    outcomes = {
        t.name: df for t, df in zip(tables, run_in_parallel(sheet.sparkSession, *jobs))
    }
    parents = {
        t.name: keys_after_upsert(t, stored[t.name], outcomes[t.name]) for t in tables
    }
    return outcomes, parents | {TRACKS.name: stored[TRACKS.name]}


def classify_enrolment_sheet(
    sheet: DataFrame, stored: TableProvider
) -> dict[str, DataFrame]:
    """Dry-run an enrolment import and return outcomes by table; only enrolments keep their values."""
    outcomes, parents = classify_enrolment_parents(sheet, stored)
    return outcomes | {
        ENROLMENTS.name: assess(ENROLMENTS, sheet, stored[ENROLMENTS.name], parents)
    }


def _discarded_row_outcome(table: TableSpec, key: Column) -> Column:
    duplicate_outcome = SUPERSEDED if table.last_row_wins else DUPLICATE
    return when(key.isNull(), MISSING_KEY).otherwise(duplicate_outcome)


def with_row_outcomes(
    sheet: DataFrame, outcomes: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Add one struct of `outcome` and `fault_columns` per table to the sheet, named after the table."""
    for table, outcomes_df in outcomes.items():
        outcomes_df = outcomes_df.select(
            *SOURCE_POSITION_COLUMNS,
            struct("outcome", "fault_columns").alias("_decided"),
        )
        discarded_outcome = _discarded_row_outcome(
            table, null_if_missing(table.columns[0].cell)
        ).alias("outcome")
        default = struct(
            discarded_outcome, array().cast("array<string>").alias("fault_columns")
        )
        sheet = sheet.join(outcomes_df, list(SOURCE_POSITION_COLUMNS), "left")
        sheet = sheet.withColumn(table.name, coalesce("_decided", default)).drop(
            "_decided"
        )
    return sheet


def build_load_report(
    outcomes: Mapping[TableSpec, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Count sheet rows (`n`) per entity and outcome; each entity's counts sum to its sheet's size.

    `by` adds grouping columns, which must have been the `scope` of the outcomes.
    """

    def explode_counts(table: TableSpec, df: DataFrame) -> DataFrame:
        retained_count = expr("struct(outcome, 1L AS n)")
        discarded_outcome = _discarded_row_outcome(table, col(table.key)).alias(
            "outcome"
        )
        discarded_count = struct(discarded_outcome, col("n_others").alias("n"))
        return df.select(
            *by,
            lit(table.name).alias("entity"),
            inline(array(retained_count, discarded_count)),
        )

    counts_df = union_all(
        explode_counts(table, df) for table, df in outcomes.items()
    ).where("n > 0")
    return counts_df.groupBy(*by, "entity", "outcome").agg(F.sum("n").alias("n"))


def count_outcomes_per_file(
    table: TableSpec, sheet: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return partial counts `n` that sum to the number of rows per file, entity and outcome.

    Every sheet row is first counted as discarded. Each row in `outcomes` then subtracts one from
    that count and adds one to its actual outcome, which avoids a join with the sheet.
    """
    default_outcome = _discarded_row_outcome(
        table, null_if_missing(table.columns[0].cell)
    ).alias("outcome")
    discarded_outcome = _discarded_row_outcome(table, col(table.key)).alias("outcome")
    count_dfs = [
        sheet.select("src_file", default_outcome, lit(1).alias("n")),
        outcomes.select("src_file", discarded_outcome, lit(-1).alias("n")),
        outcomes.select("src_file", "outcome", lit(1).alias("n")),
    ]
    return union_all(count_dfs).withColumn("entity", lit(table.name))


def _error_messages(table: TableSpec, column: ColumnSpec) -> dict[str, str]:
    name, messages = column.name, {}
    if column.limit:
        messages[DATA] = (
            f"'{name} has ' || length({name}) || ' characters, over {column.limit}'"
        )
    if column.type == INTEGER:
        messages[DATA] = f"""'{name} "' || {name} || '" is no 32-bit integer'"""
    if column.parent:
        messages[FK] = f"""'{name} "' || {name} || '" is not in {column.parent}'"""
    if name in table.not_null:
        messages[OTHER] = f"'{name} is required'"
    return messages


def build_reject_records(table: TableSpec, outcomes: DataFrame) -> DataFrame:
    """Build one record per rejected row, naming a violated constraint and describing its errors."""
    prefix_expr = f"CASE outcome WHEN '{DATA}' THEN 'ck' WHEN '{OTHER}' THEN 'nn' ELSE outcome END"
    constraint_expr = f"{prefix_expr} || '_{table.name}_' || get(fault_columns, 0)"
    detail_exprs = [
        f"CASE WHEN outcome = '{outcome}' AND array_contains(fault_columns, '{column.name}') "
        f"THEN {message} END"
        for column in table.fed
        for outcome, message in _error_messages(table, column).items()
    ]
    if table.unique:
        constraint_expr = (
            f"if(outcome = '{UQ}', '{table.unique_name}', {constraint_expr})"
        )
        holder_expr = "holder" if "holder" in outcomes.columns else "'another row'"
        conflict_message = (
            f"'({', '.join(table.unique)}) is already held by ' || {holder_expr}"
        )
        detail_exprs.append(f"if(outcome = '{UQ}', {conflict_message}, NULL)")
    _, rejected_df = quarantine_rows(outcomes)
    return rejected_df.selectExpr(
        f"{literal(table.name)} AS entity",
        f"{table.key} AS record_key",
        "outcome AS error_class",
        f"{constraint_expr} AS constraint_name",
        f"concat_ws('; ', {', '.join(detail_exprs)}) AS detail",
        *SOURCE_POSITION_COLUMNS,
    )


def build_reject_log(outcomes: Mapping[TableSpec, DataFrame], run_id: str) -> DataFrame:
    """Union the rejects of several tables into one log, adding the run ID and a timestamp."""
    rejects_df = union_all(
        build_reject_records(table, df) for table, df in outcomes.items()
    )
    return rejects_df.withColumns(
        {"run_id": lit(run_id), "logged_at": current_timestamp()}
    )
