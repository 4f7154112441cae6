"""Helpers for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single import generates over 200 classes, which streams and backfills reuse repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state has one row per student, which is too large to keep on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended configuration, which never affects results."""
    builder = SparkSession.builder.appName("rollbook")
    return builder.config(map=_DEFAULT_SPARK_CONF | (overrides or {})).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if not numeric."""
    conf_value = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(conf_value)
        if conf_value.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def run_in_parallel(spark: SparkSession, *funcs: Callable[[], T]) -> list[T]:
    """Run functions in concurrent threads so that small Spark jobs can use idle cores.

    Returns results in argument order. If a call fails, its error is raised after the others finish.
    """
    if len(funcs) < 2:
        return [func() for func in funcs]
    with ThreadPoolExecutor(len(funcs)) as pool:
        thread_targets = (inheritable_thread_target(spark)(func) for func in funcs)
        futures = [pool.submit(copy_context().run, func) for func in thread_targets]
    return [future.result() for future in futures]
