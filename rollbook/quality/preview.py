"""Dry runs that apply the load's own rules to report each row's outcome without changing data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from rollbook.model import (
    ENROLMENTS,
    INSTITUTIONS,
    SOURCE_POSITION_COLUMNS,
    ENROLMENT_NATURAL_KEY,
    STRUCTURE_SHEET,
    STUDENT_DETAIL_COLUMNS,
    STUDENTS,
    TABLES,
    YEARS,
    TableProvider,
)
from rollbook.operators.columns import clean_cells, union_all
from rollbook.operators.constraints import (
    ACCEPTED,
    DATA,
    FK,
    OTHER,
    UQ,
    withhold_failed_groups,
    has_outcome,
)
from rollbook.operators.joins import changed_rows, lookup
from rollbook.operators.totals import ensure_grand_total
from rollbook.plans.outcomes import (
    accepted_rows,
    assess,
    classify_enrolment_sheet,
    build_load_report,
    with_row_outcomes,
    screen_first_rows,
)
from rollbook.sources.scratch import materialize


def preview_institution_files(
    sheet_df: DataFrame, institutions_df: DataFrame
) -> DataFrame:
    """Return each row's outcome if its file were loaded alone into the stored institutions."""
    outcomes_df = materialize(
        assess(INSTITUTIONS, sheet_df, institutions_df, scope=["src_file"])
    )
    final_outcomes_df = withhold_failed_groups(outcomes_df, ["src_file"])
    annotated_df = clean_cells(
        with_row_outcomes(sheet_df, {INSTITUTIONS: final_outcomes_df}),
        ["institution_id"],
    )
    return annotated_df.select(
        *SOURCE_POSITION_COLUMNS, "institution_id", f"{INSTITUTIONS.name}.outcome"
    )


def preview_structure_files(
    sheet_df: DataFrame, institutions_df: DataFrame
) -> DataFrame:
    """Count rows per file, entity and outcome if each file were loaded alone and atomically."""
    validate_per_file = partial(
        screen_first_rows, scope=["src_file"], keep_values=False
    )
    parent_tables = {INSTITUTIONS.name: institutions_df}
    outcomes = {
        table: validate_per_file(table, sheet_df, parent_tables)
        for table in STRUCTURE_SHEET.tables
    }
    return withhold_failed_groups(
        materialize(build_load_report(outcomes, by=["src_file"])), ["src_file"]
    )


def classify_enrolment_rows(
    sheet_df: DataFrame, stored_tables: TableProvider
) -> DataFrame:
    """Return each row's year, student and enrolment outcomes, and its invalid enrolment columns."""
    outcomes = {
        TABLES[name]: df
        for name, df in classify_enrolment_sheet(sheet_df, stored_tables).items()
    }
    return with_row_outcomes(sheet_df, outcomes).selectExpr(
        *SOURCE_POSITION_COLUMNS,
        f"{YEARS.name}.outcome AS year_outcome",
        f"{STUDENTS.name}.outcome AS student_outcome",
        f"{ENROLMENTS.name}.outcome AS enrolment_outcome",
        f"{ENROLMENTS.name}.fault_columns",
    )


def error_summary(sheet_df: DataFrame, stored_tables: TableProvider) -> DataFrame:
    """Count student errors and enrolment outcomes per file; the total row has a null `src_file`."""
    outcomes = classify_enrolment_sheet(sheet_df, stored_tables)
    combined_df = union_all(
        [
            sheet_df.selectExpr("src_file", "true AS is_row"),
            outcomes[STUDENTS.name].selectExpr(
                "src_file", "outcome AS student_outcome"
            ),
            outcomes[ENROLMENTS.name].select("src_file", "outcome"),
        ]
    )
    error_classes = (FK, UQ, DATA, OTHER)
    summary_df = combined_df.rollup("src_file").agg(
        count("is_row").alias("sheet_rows"),
        count_if(col("student_outcome") == DATA).alias("student_errors"),
        count_if(has_outcome(ACCEPTED)).alias("accepted"),
        *(
            count_if(has_outcome(error)).alias(f"errors_{error}")
            for error in error_classes
        ),
        (count("is_row") - count_if(has_outcome(ACCEPTED, *error_classes))).alias(
            "skipped"
        ),
    )
    return ensure_grand_total(summary_df, summary_df.columns[1:])


def unique_conflicts(sheet_df: DataFrame, stored_tables: TableProvider) -> DataFrame:
    """Return enrolments rejected by the unique constraint on the natural key.

    Each result names the enrolment that already holds that key (the holder), and whether this load
    changes the holder's natural key.
    """
    key = ENROLMENTS.key
    outcomes_df = materialize(
        classify_enrolment_sheet(sheet_df, stored_tables)[ENROLMENTS.name]
    )
    rejected_df = outcomes_df.where(has_outcome(UQ))

    # The load reports the smallest stored holder code, unless that is the rejected code itself.
    # That only happens for natural keys with stored duplicates, where we need the second smallest.
    holders_df = stored_tables[ENROLMENTS.name].select(key, *ENROLMENT_NATURAL_KEY)
    duplicates_df = rejected_df.where(f"holder > {key}").join(
        holders_df, holders_df.columns, "semi"
    )
    candidates_df = lookup(
        holders_df.toDF("other", *ENROLMENT_NATURAL_KEY),
        duplicates_df.select(key, *ENROLMENT_NATURAL_KEY),
        ENROLMENT_NATURAL_KEY,
        "inner",
    )
    second_holders_df = (
        candidates_df.where(f"other != {key}")
        .groupBy(key)
        .agg(F.min("other").alias("second"))
    )
    conflicts_df = rejected_df.join(second_holders_df, key, "left").withColumn(
        "holder", coalesce("second", "holder")
    )

    natural_key_expr = f"struct({', '.join(ENROLMENT_NATURAL_KEY)})"
    accepted_keys_df = outcomes_df.where(has_outcome(ACCEPTED)).selectExpr(
        f"{key} AS holder", f"{natural_key_expr} AS seat"
    )
    return lookup(
        conflicts_df, accepted_keys_df, "holder", keys_from=rejected_df
    ).selectExpr(
        key,
        *ENROLMENT_NATURAL_KEY,
        *SOURCE_POSITION_COLUMNS,
        "holder AS holder_code",
        "holder_source",
        f"coalesce(seat != {natural_key_expr}, false) AS holder_moved",
    )


def student_change_set(sheet_df: DataFrame, students_df: DataFrame) -> DataFrame:
    """Return every stored student value that loading the sheet would fill, erase or replace."""
    incoming_df = accepted_rows(STUDENTS, screen_first_rows(STUDENTS, sheet_df))
    updated_df = changed_rows(students_df, incoming_df, STUDENTS.key).where(
        "before IS NOT NULL"
    )
    column_names = [column.name for column in STUDENT_DETAIL_COLUMNS]
    stack_args = [
        f"'{name}', string(before.{name}), string(after.{name})"
        for name in column_names
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, old_value, new_value)"
    change_type_expr = (
        "if(old_value IS NULL, 'filled', if(new_value IS NULL, 'erased', 'replaced'))"
    )
    changes_df = updated_df.selectExpr(STUDENTS.key, stack_expr).where(
        "NOT old_value <=> new_value"
    )
    return changes_df.withColumn("change", expr(change_type_expr))
