"""A dataset folder: raw sheets, a workbook archive and stored tables, each as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rollbook.model import SHEETS, TABLES, SheetSpec, TableSpec
from rollbook.operators.sizing import repartition_small_input
from rollbook.sources.drop_folder import unpack_archive
from rollbook.sources.scratch import create_scratch_folder
from rollbook.sources.sheets import read_sheets
from rollbook.sources.warehouse import Warehouse

ARCHIVE_SCHEMA = (
    "src_file string, sheet_kind string, received_at timestamp_ntz, content binary"
)


class Dataset:
    """Read-only access to a dataset folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table in the dataset."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name].schema).parquet(self.path(name))

    def sheet_paths(self, *sheets: SheetSpec) -> dict[str, str]:
        """Return the paths of the given sheets (all three by default), keyed by kind."""
        return {
            sheet.kind: self.path(sheet.raw_table)
            for sheet in sheets or SHEETS.values()
        }

    def sheets(self, *sheets: SheetSpec) -> dict[str, DataFrame]:
        """Read the given sheets (all three by default), keyed by kind, validating their headers."""
        return read_sheets(self.spark, self.sheet_paths(*sheets))

    def sheet(self, sheet: SheetSpec) -> DataFrame:
        """Read a single sheet and validate its headers."""
        return self.sheets(sheet)[sheet.kind]

    def workbooks(self) -> DataFrame:
        """Read the archive of delivered workbooks, one row per file."""
        archive_df = self.spark.read.schema(ARCHIVE_SCHEMA).parquet(
            self.path("workbooks")
        )
        return repartition_small_input(archive_df, ["src_file"])

    def drop_folder(self) -> str:
        """Unpack the archived workbooks into a new drop folder in scratch space."""
        folder = create_scratch_folder(self.spark)
        unpack_archive(self.workbooks(), folder)
        return folder

    def trial_warehouse(
        self, tables: Iterable[TableSpec] = TABLES.values()
    ) -> Warehouse:
        """Create a scratch warehouse seeded with the stored tables, without copying their data."""
        warehouse = Warehouse(self.spark, create_scratch_folder(self.spark))
        warehouse.commit(
            {
                t.name: warehouse.stage_existing(self.path(t.name), t.schema)
                for t in tables
            }
        )
        return warehouse
