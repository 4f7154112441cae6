"""Queries over the dataset's workbook archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.model import ENROLMENT_SHEET
from rollbook.plans.imports import decode_and_quarantine, decode_sheets
from rollbook.sources.dataset import Dataset
from rollbook.sources.drop_folder import read_drop_folder
from rollbook.sources.workbooks import (
    decode_workbooks,
    build_header_report,
    explode_workbook_cells,
)


def check_workbook_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each workbook is readable and has the required columns for its sheet kind."""
    return build_header_report(decode_workbooks(Dataset(spark, folder).workbooks()))


def read_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read cell text from workbooks of any layout, reporting and skipping unreadable files."""
    dataset = Dataset(spark, folder)
    return explode_workbook_cells(
        decode_and_quarantine(dataset.workbooks(), dataset.trial_warehouse([]))
    )


def read_enrolment_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of enrolment workbooks into one DataFrame, quarantining invalid files."""
    dataset = Dataset(spark, folder)
    kind = ENROLMENT_SHEET.kind
    files = read_drop_folder(spark, dataset.drop_folder()).where(
        col("sheet_kind") == kind
    )
    return decode_sheets(files, [kind], dataset.trial_warehouse([]))[kind]
