"""Parse XLSX files into cells, header reports and sheet rows, in parallel and without a shuffle.

Python only decodes each file into *parts*: chunks of up to 1,000 rows, each with a copy of the
file's header. Header validation and cell-to-column mapping are Spark expressions over the parts,
so a header is resolved once per part and rows never have to be joined back to their file.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    expr,
    map_values,
    sort_array,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.functions.sql import literal, literals
from rollbook.functions.text import normalize_header_name
from rollbook.model import SHEETS, SheetSpec
from rollbook.sources import xlsx

cloudpickle.register_pickle_by_value(xlsx)

_PART_FIELDS = """
    error string, header map<int, string>, data_rows bigint, part int,
    rows array<struct<sheet_row: int, cells: map<int, string>>>
"""


def _case_by_sheet_kind(get_names: Callable[[SheetSpec], Sequence[str]]) -> Column:
    cases = (
        f"WHEN {literal(k)} THEN array({literals(get_names(s))})"
        for k, s in SHEETS.items()
    )
    return expr(f"CASE sheet_kind {' '.join(cases)} ELSE array() END")


def _with_header_checks(parts_df: DataFrame) -> DataFrame:
    alias_cases = " ".join(
        f"WHEN sheet_kind = {literal(kind)} AND name = {literal(alias)} THEN {literal(column)}"
        for kind, sheet in SHEETS.items()
        for alias, column in sheet.aliases
    )
    present_names = expr(f"transform(names, name -> CASE {alias_cases} ELSE name END)")
    duplicate_names = expr(
        "filter(names, (name, i) -> array_position(names, name) <= i)"
    )
    header_checks = {
        "missing": array_except(
            _case_by_sheet_kind(lambda sheet: sheet.required), present_names
        ),
        "repeated": array_distinct(duplicate_names),
        "absent_optional": array_except(
            _case_by_sheet_kind(lambda sheet: sheet.optional), present_names
        ),
        "ignored": array_except(
            present_names, _case_by_sheet_kind(lambda sheet: sheet.cells)
        ),
    }
    status = expr(
        "CASE WHEN error IS NOT NULL THEN 'unreadable' "
        "WHEN size(missing) + size(repeated) > 0 THEN 'bad_header' ELSE 'ok' END"
    )
    is_usable = col("sheet_kind").isin(*SHEETS) & (col("status") == "ok")
    return (
        parts_df.withColumn(
            "names", transform(map_values("header"), lambda h: normalize_header_name(h))
        )
        .withColumns(
            {check: sort_array(names) for check, names in header_checks.items()}
        )
        .withColumn("status", status)
        .withColumn("usable_as", when(is_usable, col("sheet_kind")))
    )


def accepted_column_names(sheets: Iterable[SheetSpec]) -> set[str]:
    """Return all header names accepted for the columns of the given sheets."""
    return {
        name
        for s in sheets
        for column in s.cells
        for name in (column, s.raw_name(column))
    }


def decode_workbooks(
    files_df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Decode each file's `content` into one or more parts, with a header validation `status`.

    Only cells in `columns` are kept (default: all). Materialize the result, partitioned by
    `usable_as`, before filtering it or reading it more than once.
    """
    metadata_schema = files_df.drop("content").schema.toNullable()
    schema = StructType([*metadata_schema, *StructType.fromDDL(_PART_FIELDS)])
    use_large_types = files_df.sparkSession.conf.get(
        "spark.sql.execution.arrow.useLargeVarTypes"
    )
    arrow_schema = to_arrow_schema(
        schema, prefers_large_types=use_large_types == "true"
    )
    decode = partial(xlsx.decode_files, schema=arrow_schema, wanted=columns)
    return _with_header_checks(files_df.mapInArrow(decode, schema))


def explode_workbook_cells(parts_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, including the header, with its sheet row and column."""
    header = "named_struct('sheet_row', 1, 'cells', header)"
    rows_df = parts_df.selectExpr(
        "src_file", f"inline(if(part = 0, array({header}) || rows, rows))"
    )
    return rows_df.selectExpr(
        "src_file", "sheet_row", "explode(cells) AS (sheet_column, cell_text)"
    )


def build_header_report(parts_df: DataFrame) -> DataFrame:
    """Report, per file, whether it is readable and has the headers its sheet kind requires."""
    check_columns = ["missing", "repeated", "absent_optional", "ignored"]
    return parts_df.where("part = 0").select(
        "src_file", "sheet_kind", "status", *check_columns, "data_rows"
    )


def get_rejected_workbooks(parts_df: DataFrame) -> DataFrame:
    """Return the files that are unreadable or have an invalid header, with the rejection reason."""
    header_errors = (
        f"if(size({check}) > 0, '{check} columns ' || array_join({check}, ', '), NULL)"
        for check in ("missing", "repeated")
    )
    reason = f"concat_ws('; ', error, {', '.join(header_errors)}) AS reason"
    rejected_df = parts_df.where("usable_as IS NULL AND part = 0 AND status != 'ok'")
    return rejected_df.selectExpr("src_file", "sheet_kind", "status", reason)


def sheet_rows(
    parts_df: DataFrame, sheet: SheetSpec, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Combine the rows of all valid files of one sheet kind, matching columns by header name."""

    def build_position_expr(column: str) -> str:
        headers = dict.fromkeys([sheet.raw_name(column), column])
        return f"coalesce({', '.join(f'columns[{literal(name)}]' for name in headers)})"

    valid_df = parts_df.where(col("usable_as") == sheet.kind)
    metadata_columns = ["src_file", *extra_columns]
    layout_expr = f"array({', '.join(map(build_position_expr, sheet.cells))}) AS layout"
    cell_exprs = (
        f"cells[layout[{index}]] AS {column}"
        for index, column in enumerate(sheet.cells)
    )
    return (
        valid_df.selectExpr(
            *metadata_columns,
            "rows",
            "map_from_arrays(names, map_keys(header)) AS columns",
        )
        .selectExpr(*metadata_columns, "rows", layout_expr)
        .selectExpr(*metadata_columns, "layout", "inline(rows)")
        .selectExpr(
            "src_file", "sheet_row - 2L AS src_row", *extra_columns, *cell_exprs
        )
    )
