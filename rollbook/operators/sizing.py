"""Choose broadcast and partitioning strategies from Spark's file-based size estimates."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

_MIN_REPARTITION_BYTES = 1 << 20
MIN_LARGE_BYTES = 1 << 20
# A task count above this means that Spark had no reliable size estimate.
_MAX_TASKS = 1 << 16


def _size(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_conf_bytes(rows: DataFrame, conf_key: str) -> int:
    conf_value = rows.sparkSession.conf.get(conf_key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", conf_value).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a DataFrame is within the session's broadcast threshold."""
    return _size(rows) <= _get_conf_bytes(rows, "spark.sql.autoBroadcastJoinThreshold")


def is_large(rows: DataFrame) -> bool:
    """Return whether a DataFrame's size justifies extra jobs to avoid a shuffle; False for streams."""
    return (
        not rows.isStreaming
        and not is_broadcastable(rows)
        and _size(rows) >= MIN_LARGE_BYTES
    )


def tasks_for(dfs: Sequence[DataFrame], task_bytes: int) -> int:
    """Return the task count for about `task_bytes` of input per task, with at least one per core."""
    n_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(sum(map(_size, dfs)) // task_bytes, n_cores)


def coalesce_by_size(rows: DataFrame, task_bytes: int) -> DataFrame:
    """Coalesce to about `task_bytes` per task; Spark packs only a few dozen small files into each."""
    n_tasks = tasks_for([rows], task_bytes)
    return rows.coalesce(n_tasks) if n_tasks < 1 << 31 else rows


def repartition_by_size(
    rows: DataFrame, key: Sequence[str], task_bytes: int, size_from: DataFrame
) -> DataFrame:
    """Repartition by `key`, with about one partition per `task_bytes` of the files of `size_from`."""
    n_tasks = tasks_for([size_from], task_bytes)
    return (
        rows.repartition(n_tasks, *key)
        if n_tasks <= _MAX_TASKS
        else rows.repartition(*key)
    )


def repartition_small_input(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A small file is often a single row group, which only one task can read. A larger input already
    has multiple splits and is returned unchanged.
    """
    if (
        _MIN_REPARTITION_BYTES
        < _size(rows)
        <= _get_conf_bytes(rows, "spark.sql.files.maxPartitionBytes")
    ):
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *key)
    return rows
