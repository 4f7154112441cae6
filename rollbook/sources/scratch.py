"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing truncates lineage, protects against executor loss, enables column pruning downstream
and gives the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from rollbook.session import changed_settings
from rollbook.sources.files import Folder

# Without this, Spark keeps a finished query's shuffle files until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CURRENT_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

# Codec for full records. It compresses their repetitive text much better than Spark's default.
COMPACT_CODEC = "zstd"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that all executors can access.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    scope_path = _CURRENT_SCOPE.get()
    root = Folder(spark, scope_path or _get_checkpoint_root(spark))
    return root.path_of(root.new_folder("rollbook-", until_exit=scope_path is None))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Its results must be written elsewhere."""
    root = Folder(spark, _get_checkpoint_root(spark))
    folder_name = root.new_folder("rollbook-")
    token = _CURRENT_SCOPE.set(root.path_of(folder_name))
    try:
        yield
    finally:
        _CURRENT_SCOPE.reset(token)
        root.remove_if_made_here(folder_name)


def write_with_metrics(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    metrics: Mapping[str, Column] | None = None,
    compression: str | None = None,
) -> dict[str, Any]:
    """Write rows to an empty folder as Parquet, computing the `metrics` in the same pass."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.parquet(folder, "append", list(partition_by), compression)
    return observation.get if metrics else {}


def materialize_with_metrics(
    rows: DataFrame, metrics: Mapping[str, Column], partition_by: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and return the resulting DataFrame with the observed `metrics`."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    metric_values = write_with_metrics(rows, folder, partition_by, metrics)
    return spark.read.schema(rows.schema).parquet(folder), metric_values


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write rows to scratch space and read them back, so later steps do not recompute them."""
    return materialize_with_metrics(rows, {}, partition_by)[0]


def materialize_compressed(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize full records with stronger compression, trading a little time for much space."""
    folder = create_scratch_folder(rows.sparkSession)
    write_with_metrics(rows, folder, partition_by, compression=COMPACT_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Like `materialize_compressed`, but bucketed so grouping or joining by `keys` needs no shuffle.

    Bucketing requires a catalog table. The table is dropped immediately, but its files remain.
    """
    spark = rows.sparkSession
    table_name = f"rollbook_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(n_buckets, *keys).sortBy(*keys)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=create_scratch_folder(spark),
        compression=COMPACT_CODEC,
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows and return the resulting DataFrame with its row count."""
    rows, metric_values = materialize_with_metrics(rows, {"rows": count("*")})
    return rows, metric_values["rows"]


def materialize_and_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn`, then delete its scratch tables and shuffle files."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark), changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows = build_fn()
        write_with_metrics(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder)
