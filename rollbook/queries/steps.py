"""Queries that run each import step in isolation to show its effect on a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_values,
)

from rollbook.functions import cells
from rollbook.functions.text import normalize_header_name
from rollbook.model import (
    DATE,
    ENROLMENT_SHEET,
    ENROLMENTS,
    INSTITUTION_SHEET,
    INTEGER,
    SOURCE_POSITION_COLUMNS,
    ENROLMENT_NATURAL_KEY,
    SHEETS,
    STRUCTURE_SHEET,
    STUDENTS,
    SUBJECTS,
    TABLES,
    TRACKS,
    YEARS,
)
from rollbook.operators import columns, constraints, dedup, joins, navigation
from rollbook.plans import imports, outcomes, quarantine, staging, tables
from rollbook.quality.profile import unpivot_cells
from rollbook.sources import sheets, workbooks
from rollbook.sources.dataset import Dataset
from rollbook.sources.drop_folder import read_drop_folder
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse

_ENROLMENT_KEY = ENROLMENTS.key


def _read_enrolment_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).sheet(ENROLMENT_SHEET)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read all three sheet kinds from a drop folder and unpivot to one row per non-null cell."""
    dataset = Dataset(spark, folder)
    files = read_drop_folder(spark, dataset.drop_folder())
    decoded = imports.decode_sheets(files, SHEETS, dataset.trial_warehouse([]))
    return columns.union_all(
        unpivot_cells(decoded[kind], sheet, sheet.cells, SOURCE_POSITION_COLUMNS)
        for kind, sheet in SHEETS.items()
    ).dropna()


def with_source_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source file and row number of each stored enrolment."""
    enrolments = sheets.with_source_order(Dataset(spark, folder)[ENROLMENTS.name])
    return enrolments.select(_ENROLMENT_KEY, *SOURCE_POSITION_COLUMNS)


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the workbooks that use each header spelling, and add its normalized column name."""
    files = workbooks.decode_workbooks(Dataset(spark, folder).workbooks()).where(
        "part = 0"
    )
    headers = files.withColumn("header", explode(array_distinct(map_values("header"))))
    counts = headers.groupBy("sheet_kind", "header").agg(count("*").alias("n_files"))
    return counts.withColumn("column_name", normalize_header_name("header"))


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid workbooks and rows in which each missing optional column defaults to null."""
    parts = workbooks.decode_workbooks(Dataset(spark, folder).workbooks())
    report = materialize(workbooks.build_header_report(parts))
    missing_columns = report.where("status = 'ok'").withColumn(
        "column_name", explode("absent_optional")
    )
    counts = count("*").alias("n_files"), F.sum("data_rows").alias("n_rows")
    return missing_columns.groupBy("column_name").agg(*counts)


def apply_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Rename raw enrolment columns to their canonical names, resolving the track header's alias."""
    raw = spark.read.parquet(Dataset(spark, folder).path(ENROLMENT_SHEET.raw_table))
    renamed = columns.apply_aliases(raw, dict(ENROLMENT_SHEET.aliases))
    return renamed.select(*SOURCE_POSITION_COLUMNS, *ENROLMENTS.names)


def normalize_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the structure sheet's missing-value markers with nulls, leaving other values as is."""
    sheet = Dataset(spark, folder).sheet(STRUCTURE_SHEET)
    return columns.normalize_missing(sheet, STRUCTURE_SHEET.cells)


def project_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Select the subject columns from the structure sheet and rename them to match the table."""
    return columns.project_entity(
        Dataset(spark, folder).sheet(STRUCTURE_SHEET), SUBJECTS
    )


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the cleaned enrolment rows that have a code, student, year, track and level."""
    rows = columns.project_and_clean_entity(
        _read_enrolment_sheet(spark, folder), ENROLMENTS
    )
    return columns.drop_null_keys(rows, [_ENROLMENT_KEY, *ENROLMENT_NATURAL_KEY])


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trim the names and the address on every enrolment row."""
    trimmed = (
        cells.clean_text(name).alias(name) for name in ("nom", "prenoms", "adresse")
    )
    return _read_enrolment_sheet(spark, folder).select(
        *SOURCE_POSITION_COLUMNS, *trimmed
    )


def clean_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find student codes with several raw spellings that trim to the same key."""
    sheet = _read_enrolment_sheet(spark, folder)
    key = STUDENTS.key
    grouped = sheet.groupBy(
        cells.clean_key(key, sheet.schema[key].dataType).alias("record_key")
    )
    return grouped.agg(count_distinct(key).alias("n_spellings")).where(
        "n_spellings > 1"
    )


def _parse_distinct_values(
    spark: SparkSession, folder: str, column_type: str
) -> DataFrame:
    column_names = [
        cell
        for cell, column in ENROLMENT_SHEET.targets.items()
        if column.type == column_type
    ]
    values = unpivot_cells(
        _read_enrolment_sheet(spark, folder), ENROLMENT_SHEET, column_names
    )
    grouped = columns.clean_cells(values, ["cell_value"]).groupBy(
        "column_name", "cell_value"
    )
    counts = grouped.agg(count("*").alias("n_rows"))
    return counts.withColumn("read_as", cells.convert_cell("cell_value", column_type))


def parse_date_dayfirst(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct date string in the enrolment sheet with its parsed value."""
    return _parse_distinct_values(spark, folder, DATE)


def to_nullable_int(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct integer string in the enrolment sheet with its parsed value."""
    return _parse_distinct_values(spark, folder, INTEGER)


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate students, keeping each one's entire first row and counting the duplicates."""
    rows = columns.project_and_clean_entity(
        _read_enrolment_sheet(spark, folder), STUDENTS
    )
    return dedup.dedup_first(
        columns.drop_null_keys(rows, [STUDENTS.key]), [STUDENTS.key]
    )


def dedup_last(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate complete enrolment rows by code, keeping the last and counting the duplicates."""
    return dedup.dedup_last(drop_null_keys(spark, folder), [_ENROLMENT_KEY])


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct non-null academic years in the enrolment sheet."""
    years = columns.project_and_clean_entity(
        _read_enrolment_sheet(spark, folder), YEARS
    )
    return dedup.distinct_non_null_values(years, YEARS.key)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """List the required columns that are null in each enrolment row."""
    rows = columns.project_and_clean_entity(
        _read_enrolment_sheet(spark, folder), ENROLMENTS
    )
    return constraints.check_not_null(
        rows, [_ENROLMENT_KEY, *ENROLMENT_NATURAL_KEY]
    ).select(*SOURCE_POSITION_COLUMNS, "null_columns")


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """List the student columns that fail the length or integer check in each enrolment row."""
    rows = outcomes.prepare_table_rows(STUDENTS, _read_enrolment_sheet(spark, folder))
    return rows.select(*SOURCE_POSITION_COLUMNS, "unfit_columns")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows for each null or duplicate enrolment code in the sheet."""
    rows = columns.project_and_clean_entity(
        _read_enrolment_sheet(spark, folder), ENROLMENTS
    )
    return constraints.check_primary_key(rows, _ENROLMENT_KEY)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """List each enrolment row's foreign keys that match no stored student, year or track."""
    dataset = Dataset(spark, folder)
    rows = columns.project_and_clean_entity(dataset.sheet(ENROLMENT_SHEET), ENROLMENTS)
    parents = {fk.name: dataset[fk.parent] for fk in ENROLMENTS.links}
    return constraints.check_foreign_keys(rows, parents).select(
        *SOURCE_POSITION_COLUMNS, "orphan_columns"
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Check each code's last complete row for natural key conflicts, ignoring all other checks."""
    candidates = dedup_last(spark, folder).withColumn(
        "outcome", lit(constraints.ACCEPTED)
    )
    stored = Dataset(spark, folder)[ENROLMENTS.name]
    checked = constraints.check_unique(
        materialize(candidates), stored, _ENROLMENT_KEY, ENROLMENT_NATURAL_KEY
    )
    return checked.select(
        _ENROLMENT_KEY, *ENROLMENT_NATURAL_KEY, "outcome", "holder_source"
    )


def classify_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each enrolment row independently, validating it against the stored parent tables."""
    dataset = Dataset(spark, folder)
    rows = outcomes.prepare_table_rows(ENROLMENTS, dataset.sheet(ENROLMENT_SHEET))
    parents = {fk.parent: dataset[fk.parent] for fk in ENROLMENTS.links}
    return outcomes.classify_rows(ENROLMENTS, rows, parents).select(
        *SOURCE_POSITION_COLUMNS, "outcome"
    )


def gate_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Count outcomes per enrolment file, withholding the whole file if any value is too long."""
    rows = outcomes.prepare_table_rows(ENROLMENTS, _read_enrolment_sheet(spark, folder))
    grouped = outcomes.classify_rows(ENROLMENTS, rows, {}).groupBy(
        "src_file", "outcome"
    )
    counts = materialize(grouped.agg(count("*").alias("n")))
    return constraints.withhold_failed_groups(counts, ["src_file"])


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each track's label from its last structure row, leaving other columns unchanged."""
    dataset = Dataset(spark, folder)
    rows = columns.project_and_clean_entity(dataset.sheet(STRUCTURE_SHEET), TRACKS)
    labels = columns.drop_null_keys(
        rows.select(TRACKS.key, "label", *SOURCE_POSITION_COLUMNS), [TRACKS.key]
    )
    latest = dedup.dedup_last(labels, [TRACKS.key]).select(TRACKS.key, "label")
    return joins.upsert(dataset[TRACKS.name], latest, TRACKS.key)


def lookup_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the subject, field, faculty and institution names of each stored track."""
    dataset = Dataset(spark, folder)
    lookup_columns = {
        "subject": "mentions.label",
        "field": "domaines.label",
        "faculty": "composantes.label",
        "institution": "institutions.nom",
    }
    tracks = dataset[TRACKS.name].select(TRACKS.key, "mention_id")
    return navigation.lookup_parents(tracks, TRACKS, dataset, lookup_columns)


def collect_children(spark: SparkSession, folder: str) -> DataFrame:
    """List all enrolment codes of each academic year, in pages of about a thousand."""
    dataset = Dataset(spark, folder)
    years = dataset[YEARS.name].select(YEARS.key)
    enrolments = dataset[ENROLMENTS.name]
    foreign_key = "annee_universitaire"
    return navigation.paged_children(
        years, YEARS.key, enrolments, foreign_key, col(_ENROLMENT_KEY), 1000
    )


def prepare_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and cast the structure sheet without writing it."""
    return staging.prepare_sheet(
        Dataset(spark, folder).sheet(STRUCTURE_SHEET), STRUCTURE_SHEET
    )


def prepare_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and cast the enrolment sheet without writing it, keeping each row's `received_at`."""
    return staging.prepare_sheet(_read_enrolment_sheet(spark, folder), ENROLMENT_SHEET)


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the eight stored tables into a new warehouse in one commit and return row counts."""
    dataset = Dataset(spark, folder)
    target = dataset.trial_warehouse([])
    target.write_tables({name: dataset[name] for name in TABLES})
    return tables.table_sizes(target)


def load_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Load the two structure sheets and count their rows per entity and outcome."""
    dataset = Dataset(spark, folder)
    target = dataset.trial_warehouse()
    imports.load_structure(dataset.sheets(INSTITUTION_SHEET, STRUCTURE_SHEET), target)
    return target[imports.LOAD_REPORT]


def _load_enrolment_sheet(spark: SparkSession, folder: str) -> Warehouse:
    dataset = Dataset(spark, folder)
    target = dataset.trial_warehouse()
    imports.load_enrolments(dataset.sheet(ENROLMENT_SHEET), target)
    return target


def load_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the enrolment sheet and count its rows per entity and outcome."""
    return _load_enrolment_sheet(spark, folder)[imports.LOAD_REPORT]


def write_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the enrolment sheet and return its reject log."""
    return _load_enrolment_sheet(spark, folder)[imports.REJECTS].drop(
        *outcomes.RUN_METADATA_COLUMNS
    )


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the enrolment sheet and quarantine the rejected enrolments with their values."""
    target = _load_enrolment_sheet(spark, folder)
    quarantine.quarantine_enrolments(target)
    return target[quarantine.ENROLMENT_QUARANTINE]


def load_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three sheets into existing tables, skipping setup, and return table row counts."""
    dataset = Dataset(spark, folder)
    target = dataset.trial_warehouse()
    imports.load_all(dataset.sheets(), target)
    return tables.table_sizes(target)
