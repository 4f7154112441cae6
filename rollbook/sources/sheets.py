"""Read sheets stored as Parquet tables and conform DataFrames to a sheet's schema."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial, reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rollbook.functions.cells import cast_cell_to_string
from rollbook.functions.sql import identifier, literal
from rollbook.model import ENROLMENT_SHEET, SOURCE_POSITION_COLUMNS, SHEETS, SheetSpec
from rollbook.operators.columns import (
    HeaderError,
    apply_aliases,
    conform_columns,
    normalize_headers,
    union_all,
)
from rollbook.session import run_in_parallel
from rollbook.sources import remote
from rollbook.sources.files import UNLIMITED_FILE_AGE, list_input_files

_MAX_FILES_IN_ERROR = 10
# Default value that lets a stream distinguish a column missing from a file from a null cell.
_MISSING_COLUMN_SENTINEL = "\uffff no such column"


def _build_schema(columns: Iterable[str], has_arrival: bool) -> StructType:
    fields = [StructField("src_file", StringType()), StructField("src_row", LongType())]
    if has_arrival:
        fields.append(StructField("received_at", TimestampNTZType()))
    return StructType(
        fields + [StructField(column, StringType()) for column in columns]
    )


def raw_schema(sheet: SheetSpec) -> StructType:
    """Return the declared schema of a raw table. The enrolment sheet also has `received_at`."""
    return _build_schema(
        map(sheet.raw_name, sheet.cells), has_arrival=sheet == ENROLMENT_SHEET
    )


def with_source_order(scan_df: DataFrame) -> DataFrame:
    """Set `src_file` and `src_row` from the Parquet scan's metadata, unless both already exist."""
    if set(SOURCE_POSITION_COLUMNS) <= set(scan_df.columns):
        return scan_df
    position_columns = {
        "src_file": col("_metadata.file_path"),
        "src_row": col("_metadata.row_index"),
    }
    return scan_df.withColumns(position_columns)


def conform_sheet(df: DataFrame, sheet: SheetSpec) -> DataFrame:
    """Conform a DataFrame to a sheet's schema: source position, any `received_at`, then raw cells.

    Headers may vary in case, spacing and order and may use aliases. Non-string cells are cast to
    string, missing optional columns are filled with null and extra columns are dropped. Raises
    `HeaderError` for an invalid header.
    """
    df = apply_aliases(normalize_headers(df), dict(sheet.aliases))
    df = conform_columns(
        df, [*SOURCE_POSITION_COLUMNS, *sheet.required], sheet.optional
    )
    string_casts = {
        column.name: cast_cell_to_string(column.name, column.dataType)
        for column in df.schema
        if column.name in sheet.cells and column.dataType != StringType()
    }
    return df.withColumns(string_casts).to(
        _build_schema(sheet.cells, "received_at" in df.columns)
    )


def _group_files_by_schema(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the files under a path by schema, reading the Parquet footers on the executors."""
    scan_df = spark.read.schema("src_row bigint").parquet(path)
    if len(scan_df._jdf.inputFiles()) < 2:
        return [[path]]
    read_fn = partial(remote.read_each, read=remote.column_layout, into="layout")
    groups = defaultdict(list)
    for file, schema_hash in (
        list_input_files(scan_df)
        .mapInArrow(read_fn, "path string, layout binary")
        .collect()
    ):
        groups[bytes(schema_hash)].append(file)
    return sorted(map(sorted, groups.values())) if len(groups) > 1 else [[path]]


def _read_schema_groups(
    spark: SparkSession, kind: str, path: str
) -> tuple[list[DataFrame], list[str]]:
    """Return a DataFrame for each schema group with a valid header, and errors for the rest."""
    dfs, errors = [], []
    for files in _group_files_by_schema(spark, path):
        reader = spark.read if files == [path] else spark.read.option("basePath", path)
        try:
            dfs.append(
                conform_sheet(with_source_order(reader.parquet(*files)), SHEETS[kind])
            )
        except HeaderError as error:
            suffix = (
                f" and {len(files) - _MAX_FILES_IN_ERROR} more"
                if len(files) > _MAX_FILES_IN_ERROR
                else ""
            )
            errors.append(
                f"{kind} sheet {', '.join(files[:_MAX_FILES_IN_ERROR])}{suffix}: {error}"
            )
    return dfs, errors


def read_sheets(
    spark: SparkSession, paths_by_kind: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read Parquet sheets by kind, raising a single `HeaderError` that lists all header errors.

    Headers are validated per file, so files in the same folder may differ in their aliases,
    optional columns and cell types.
    """
    results = run_in_parallel(
        spark,
        *(partial(_read_schema_groups, spark, *item) for item in paths_by_kind.items()),
    )
    if errors := [error for _, sheet_errors in results for error in sheet_errors]:
        raise HeaderError("\n".join(errors))
    return {kind: union_all(dfs) for kind, (dfs, _) in zip(paths_by_kind, results)}


def _header_variants(sheet: SheetSpec, column: str) -> list[str]:
    """Return the accepted headers for a streamed column, alias first. Spark ignores their case."""
    names = sheet.raw_name(column), column
    return list(dict.fromkeys(name.replace("_", sep) for name in names for sep in "_ "))


def _is_column_missing(header: str) -> Column:
    return col(identifier(header)).eqNullSafe(_MISSING_COLUMN_SENTINEL)


def _first_present_column(headers: list[str]) -> Column:
    if not headers:
        return lit(None).cast("string")
    first, *rest = headers
    return when(_is_column_missing(first), _first_present_column(rest)).otherwise(
        col(identifier(first))
    )


def _assert_required_columns(
    headers: Mapping[str, list[str]], sheet: SheetSpec
) -> Column:
    """Build a predicate that is true, or raises an error naming the file and its missing columns."""
    missing_exprs = (
        when(reduce(and_, map(_is_column_missing, headers[column])), column)
        for column in sorted(sheet.required)
    )
    missing_columns = concat_ws(", ", *missing_exprs)
    message = concat("_metadata.file_path", lit(": missing columns "), missing_columns)
    return when(missing_columns == "", True).otherwise(raise_error(message))


def stream_sheet(
    spark: SparkSession,
    input_path: str,
    sheet: SheetSpec,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that land under a folder, regardless of file age.

    Cells must be strings. Headers are resolved per file. A file missing a required column fails its
    micro-batch before anything is committed; replace it with a corrected file and restart.
    """
    headers = {column: _header_variants(sheet, column) for column in sheet.cells}
    metadata_schema = _build_schema([], has_arrival=sheet == ENROLMENT_SHEET)
    field_metadata = {"EXISTS_DEFAULT": literal(_MISSING_COLUMN_SENTINEL)}
    cell_fields = [
        StructField(h, StringType(), metadata=field_metadata)
        for h in chain(*headers.values())
    ]
    reader = spark.readStream.schema(StructType([*metadata_schema, *cell_fields]))
    reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream_df = reader.parquet(input_path).where(
        _assert_required_columns(headers, sheet)
    )
    return stream_df.select(
        coalesce("src_file", "_metadata.file_path").alias("src_file"),
        coalesce("src_row", "_metadata.row_index").alias("src_row"),
        *metadata_schema.names[len(SOURCE_POSITION_COLUMNS) :],
        *(
            _first_present_column(variants).alias(column)
            for column, variants in headers.items()
        ),
    )
