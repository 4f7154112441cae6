"""Read and write the drop folder, where workbooks land as `<folder>/<sheet kind>/<file path>`.

`src_file` is the path relative to the sheet kind folder, percent-encoded on storage where needed,
and `received_at` is the modification time. Copying a file loses that time, so it can instead be
given as a file name suffix, as in `list.xlsx@20261005T140148000000.xlsx`.
"""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    try_url_decode,
    when,
)

from rollbook.operators.sizing import coalesce_by_size
from rollbook.sources.files import UNLIMITED_FILE_AGE, Folder, list_input_files
from rollbook.sources.remote import resolve_filesystem
from rollbook.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[xX][lL][sS][xX]"}
_TIMESTAMP_SUFFIX_PATTERN = r"@(\d{8}T\d{12})\.xlsx\z"
# Gives each task a few seconds of XLSX parsing, which amortizes its Python decoder's startup cost.
BYTES_PER_TASK = 4 << 20


def _parse_file_metadata(files_df: DataFrame, root: str) -> DataFrame:
    kind_and_path = split(substr("path", lit(len(root) + 2)), "/", 2)
    path = regexp_replace(element_at(kind_and_path, -1), _TIMESTAMP_SUFFIX_PATTERN, "")
    decoded_path = try_url_decode(replace(path, lit("+"), lit("%2B")))
    ts_pattern = r"(....)(..)(..)T(..)(..)(..)"
    iso_format = "$1-$2-$3 $4:$5:$6."
    suffix_ts = regexp_replace(
        regexp_extract("path", _TIMESTAMP_SUFFIX_PATTERN, 1), ts_pattern, iso_format
    )
    modified_ts = col("modificationTime").cast("timestamp_ntz")
    return files_df.select(
        coalesce(decoded_path, path).alias("src_file"),
        when(size(kind_and_path) > 1, try_url_decode(kind_and_path[0])).alias(
            "sheet_kind"
        ),
        coalesce(suffix_ts.try_cast("timestamp_ntz"), modified_ts).alias("received_at"),
        "content",
    )


def _scan_binary_files(spark: SparkSession, root: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(**_READ_OPTIONS)
        .load(root)
        .where("length > 0")
    )


def _find_empty_files(scan_df: DataFrame, root: str) -> DataFrame:
    """Anti-join Spark's parallel file listing with its scan of non-empty files; opens no files."""
    empty_df = list_input_files(scan_df).join(scan_df.select("path"), "path", "anti")
    return _parse_file_metadata(
        empty_df.selectExpr("path", "now() AS modificationTime", "X'' AS content"), root
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte XLSX files, which Spark's scan skips but which must be reported."""
    root = Folder(spark, folder).path
    return _find_empty_files(_scan_binary_files(spark, root), root)


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each XLSX file under a folder as `src_file`, `sheet_kind`, `received_at`, `content`."""
    root = Folder(spark, folder).path
    scan_df = _scan_binary_files(spark, root)
    files_df = _parse_file_metadata(coalesce_by_size(scan_df, BYTES_PER_TASK), root)
    return files_df.unionByName(_find_empty_files(scan_df, root).hint("rebalance"))


def stream_drop_folder(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_drop_folder`. Skips empty files; files must land atomically."""
    root = Folder(spark, folder).path
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(**_READ_OPTIONS, maxFileAge=UNLIMITED_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _parse_file_metadata(reader.load(root), root)


def _build_file_name(file: dict) -> str:
    path = f"{quote(file['sheet_kind'], safe='')}/{quote(file['src_file'])}"
    # A leading dot, underscore or slash would hide the file from Spark or allow path traversal.
    path = re.sub(r"(?<![^/])[._/]", lambda match: f"%{ord(match[0]):02X}", path)
    return f"{path}@{file['received_at']:%Y%m%dT%H%M%S%f}.xlsx"


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        file_names = []
        for file in batch.to_pylist():
            file_names.append(_build_file_name(file))
            parent_dir = posixpath.dirname(f"{base_path}/{file_names[-1]}")
            filesystem.create_dir(parent_dir)
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(file["content"])
            filesystem.move(temp_path, f"{base_path}/{file_names[-1]}")
        paths = pa.array(
            [f"{root}/{name}" for name in file_names], batch["src_file"].type
        )
        yield batch.select(["src_file", "sheet_kind"]).append_column("path", paths)


def unpack_archive(archive_df: DataFrame, folder: str) -> DataFrame:
    """Atomically write each archived workbook to a drop folder and return each file's `path`."""
    write_fn = partial(_write_files, root=Folder(archive_df.sparkSession, folder).path)
    return materialize(
        archive_df.mapInArrow(
            write_fn, "src_file string, sheet_kind string, path string"
        )
    )
