"""End-to-end import jobs, from table creation to database export."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from rollbook.model import (
    ENROLMENT_SHEET,
    ENROLMENTS,
    INSTITUTION_SHEET,
    INSTITUTIONS,
    SOURCE_POSITION_COLUMNS,
    SHEETS,
    STRUCTURE_SHEET,
    STUDENTS,
    TABLES,
)
from rollbook.operators.columns import union_all
from rollbook.operators.constraints import quarantine_rows
from rollbook.operators.joins import lookup, with_change_type
from rollbook.plans import drills, imports, named_workbooks, tables
from rollbook.plans.outcomes import RUN_METADATA_COLUMNS
from rollbook.reports.listings import structure_listing, with_enrolment_details
from rollbook.session import run_in_parallel
from rollbook.sources.database import Database, embedded_database
from rollbook.sources.dataset import Dataset
from rollbook.sources.drop_folder import unpack_archive
from rollbook.sources.scratch import (
    materialize,
    materialize_and_cleanup,
    create_scratch_folder,
)


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run table creation twice on a warehouse with only structure tables, and list all columns."""
    target = Dataset(spark, folder).trial_warehouse(
        [INSTITUTIONS, *STRUCTURE_SHEET.tables]
    )
    tables.create_tables(target)
    tables.create_tables(target)
    return tables.describe_tables(target)


def import_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three sheets into the stored tables, and count the rows per entity and outcome."""
    dataset = Dataset(spark, folder)
    target = imports.import_sheets(
        spark, dataset.sheet_paths(), dataset.trial_warehouse().root
    )
    return target[imports.LOAD_REPORT]


def write_reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full import, and return its log of rejected rows with their file, row and error."""
    dataset = Dataset(spark, folder)
    target = imports.import_sheets(
        spark, dataset.sheet_paths(), dataset.trial_warehouse().root
    )
    return target[imports.REJECTS].drop(*RUN_METADATA_COLUMNS)


def reject_history(spark: SparkSession, folder: str) -> DataFrame:
    """Import enrolments before their structure, then all sheets, and list both runs' rejects."""
    dataset = Dataset(spark, folder)
    sheets = dataset.sheets()
    target = dataset.trial_warehouse()
    imports.load_enrolments(sheets[ENROLMENT_SHEET.kind], target)
    imports.load_all(sheets, target)
    run_columns = ("run_number", "run_id", "logged_at")
    reject_columns = ("record_key", "error_class")
    history_df = imports.reject_history(target)
    return history_df.select(
        *run_columns,
        "entity",
        *SOURCE_POSITION_COLUMNS,
        *reject_columns,
        "first_run",
        "is_open",
    )


def import_all_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Import a drop folder of workbooks, and list accepted enrolments with their source row."""
    dataset = Dataset(spark, folder)
    target = imports.import_workbooks(
        spark, dataset.drop_folder(), dataset.trial_warehouse().root
    )
    accepted_df, _ = quarantine_rows(target[imports.outcomes_table_name(ENROLMENTS)])
    positions_df = accepted_df.select(ENROLMENTS.key, *SOURCE_POSITION_COLUMNS)
    loaded_df = target[ENROLMENTS.name].join(positions_df, ENROLMENTS.key)
    detail_columns = (
        "nom",
        "naissance_date",
        "mail",
        "label_parcours",
        "institution_nom",
    )
    return with_enrolment_details(materialize(loaded_df), target, *detail_columns)


def import_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sheets into an empty warehouse, and list each enrolment with its ancestors."""
    paths = Dataset(spark, folder).sheet_paths()
    target = imports.import_sheets(spark, paths, create_scratch_folder(spark))
    student_columns = ("nom", "prenoms", "naissance_date")
    subject_columns = (
        "label_parcours",
        "id_mention",
        "label_mention",
        "composante_code",
        "domaine_code",
    )
    institution_columns = ("id_institution", "institution_nom")
    return with_enrolment_details(
        target[ENROLMENTS.name],
        target,
        *student_columns,
        *subject_columns,
        *institution_columns,
    )


def import_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Load institutions, then the four structure tables atomically, and list the result."""
    dataset = Dataset(spark, folder)
    target = dataset.trial_warehouse()
    imports.load_structure(dataset.sheets(INSTITUTION_SHEET, STRUCTURE_SHEET), target)
    return structure_listing(target)


def import_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Load years, students and enrolments, and list the resulting enrolments with their student."""
    dataset = Dataset(spark, folder)
    target = dataset.trial_warehouse()
    imports.load_enrolments(dataset.sheet(ENROLMENT_SHEET), target)
    detail_columns = ("nom", "prenoms", "naissance_date", "bacc_annee")
    return with_enrolment_details(target[ENROLMENTS.name], target, *detail_columns)


def import_small_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Import only the latest enrolment file, and list all enrolments with their change types."""
    dataset = Dataset(spark, folder)
    sheet_df = dataset.sheet(ENROLMENT_SHEET)
    target = dataset.trial_warehouse()
    (latest_file,) = sheet_df.selectExpr(
        "max((received_at, src_file)).src_file"
    ).first()
    imports.load_enrolments(
        materialize(sheet_df.where(col("src_file") == latest_file)), target
    )
    enrolments_df, students_df = (
        with_change_type(
            dataset[table.name], target[table.name], table.key, into=column
        )
        for table, column in (
            (ENROLMENTS, "enrolment_change"),
            (STUDENTS, "student_change"),
        )
    )
    detail_columns = (
        "nom",
        "adresse",
        "telephone",
        "enrolment_change",
        "student_change",
    )
    joined_df = lookup(
        enrolments_df, students_df, STUDENTS.key, keys_from=target[ENROLMENTS.name]
    )
    return joined_df.select(*ENROLMENTS.names, *detail_columns)


def import_named_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Run each phase independently over a list of XLSX paths, and return per-file counts."""
    dataset = Dataset(spark, folder)
    files_df = unpack_archive(dataset.workbooks(), create_scratch_folder(spark))
    *structure_file_dfs, enrolment_files_df = (
        files_df.where(col("sheet_kind") == kind) for kind in SHEETS
    )
    phases = (
        partial(
            named_workbooks.import_structure_workbooks,
            *structure_file_dfs,
            dataset.trial_warehouse(),
        ),
        partial(
            named_workbooks.import_enrolment_workbooks,
            enrolment_files_df,
            dataset.trial_warehouse(),
        ),
    )
    return union_all(run_in_parallel(spark, *phases))


def import_into_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Import in two phases, and count the changes visible in a new SQL namespace at each stage."""
    dataset = Dataset(spark, folder)
    namespace = f"trial_{uuid.uuid4().hex}"
    sheets = dataset.sheets()
    target = dataset.trial_warehouse()

    def snapshot_changes(stage: str) -> DataFrame:
        catalog_tables = {
            name: spark.sql(f"SELECT * FROM {namespace}.{name}") for name in TABLES
        }
        changes_df = materialize_and_cleanup(
            spark, partial(drills.table_changes, dataset, catalog_tables)
        )
        return changes_df.select(lit(stage).alias("stage"), "*")

    try:
        tables.register_in_catalog(target, namespace)
        baseline_df = snapshot_changes("stored")
        imports.load_structure(sheets, target)
        after_structure_df = snapshot_changes("structure")
        imports.load_enrolments(sheets[ENROLMENT_SHEET.kind], target)
        return union_all(
            [baseline_df, after_structure_df, snapshot_changes("enrolments")]
        )
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")


def import_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Import the same sheets twice, and count each table's rows and changes after each run."""
    dataset = Dataset(spark, folder)
    return drills.simulate_rerun(
        spark, dataset.sheets(), dataset.trial_warehouse().root
    )


def import_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and restart an import, and report which attempt wrote each changed row."""
    dataset = Dataset(spark, folder)
    return drills.simulate_restart(
        spark, dataset.sheets(), dataset.trial_warehouse().root
    )


def import_into_database(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export an initial load twice to a database with key constraints, and read the students back.

    Without a JDBC `url` this uses an embedded database, which requires a local Spark session.
    """
    paths = Dataset(spark, folder).sheet_paths()
    target = imports.import_sheets(spark, paths, create_scratch_folder(spark))
    database_context = (
        nullcontext(Database(spark, url, properties))
        if url
        else embedded_database(spark)
    )
    with database_context as database:
        database.deliver(target)
        database.deliver(target)
        students_df, enrolments_df = (
            database.read(t, target[t.name]) for t in (STUDENTS, ENROLMENTS)
        )
        counts_df = enrolments_df.groupBy(STUDENTS.key).agg(
            count("*").alias("n_enrolments")
        )
        return materialize(
            students_df.join(counts_df, STUDENTS.key, "left").fillna(
                0, ["n_enrolments"]
            )
        )
