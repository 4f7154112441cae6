"""Read workbooks from explicit paths, regardless of their location or file name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.operators.columns import union_all
from rollbook.sources import remote
from rollbook.sources.files import Folder

# Either a sequence of paths, which also serve as `src_file` and so determine file order, or a
# DataFrame with a fully qualified `path` and a `src_file`.
Paths = Sequence[str] | DataFrame

_FILES_PER_TASK = 256


def _build_paths_df(spark: SparkSession, kind: str, paths: Paths) -> DataFrame:
    if not isinstance(paths, DataFrame):
        path_rows = [(Folder(spark, path).path, path) for path in dict.fromkeys(paths)]
        paths = spark.createDataFrame(path_rows, "path string, src_file string")
    return paths.select("path", "src_file", lit(kind).alias("sheet_kind"))


def read_workbooks_from_paths(
    spark: SparkSession, paths_by_kind: Mapping[str, Paths]
) -> DataFrame:
    """Read the given files as `src_file`, `sheet_kind` and `content`. Every file must exist."""
    files_df = union_all(
        _build_paths_df(spark, kind, paths) for kind, paths in paths_by_kind.items()
    )
    n_files = files_df.count()
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = max(n_files // _FILES_PER_TASK, min(n_files, n_cores), 1)
    read_fn = partial(remote.read_each, read=remote.whole_content, into="content")
    output_schema = "path string, src_file string, sheet_kind string, content binary"
    return (
        files_df.repartition(n_tasks, "path")
        .mapInArrow(read_fn, output_schema)
        .drop("path")
    )
