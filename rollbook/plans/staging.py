"""Stage cleaned, typed copies of the sheets without dropping any rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame

from rollbook.functions.cells import is_bad_integer
from rollbook.model import INTEGER, SOURCE_POSITION_COLUMNS, SheetSpec
from rollbook.operators.columns import clean_cells, convert_cells
from rollbook.operators.sizing import repartition_small_input
from rollbook.sources.warehouse import Warehouse


def prepare_sheet(df: DataFrame, sheet: SheetSpec) -> DataFrame:
    """Clean every cell, convert dates and integers, and flag rows with an invalid integer."""
    targets = sheet.targets
    bad_integer_checks = (
        is_bad_integer(cell)
        for cell, column in targets.items()
        if column.type == INTEGER
    )
    flagged_df = df.withColumn("has_bad_integer", reduce(or_, bad_integer_checks))
    return convert_cells(clean_cells(flagged_df, sheet.cells), targets.values())


def stage_sheet(df: DataFrame, sheet: SheetSpec, target: Warehouse) -> DataFrame:
    """Write the prepared sheet as the table `staged_<kind>`, and return that table."""
    table_name = f"staged_{sheet.kind}"
    target.write_tables(
        {
            table_name: prepare_sheet(
                repartition_small_input(
                    df.drop("received_at"), SOURCE_POSITION_COLUMNS
                ),
                sheet,
            )
        }
    )
    return target[table_name]
