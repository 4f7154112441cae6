"""Copy-on-write updates to warehouse tables, rewriting only the files that contain changed rows.

The new table version references the other files in place, so the amount a load writes scales with
the incoming data rather than the table size.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, isnotnull, struct, when

from rollbook.functions.sql import identifier
from rollbook.operators.buckets import bucket_by_keys
from rollbook.operators.membership import (
    split_by_bloom_filter,
    bloom_semi_join,
    without_keys,
)
from rollbook.operators.sizing import is_large
from rollbook.session import run_in_parallel
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import TableVersion, Warehouse

_FILE_PATH_EXPR = "_metadata.file_path AS file"
SMALL_FILE_BYTES = 32 << 20
MAX_SMALL_FILES = 64


def _stage_rewrite(
    warehouse: Warehouse,
    table_name: str,
    files: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> list[str]:
    """Stage a rewrite of `files` through `transform` and return all paths of the resulting table."""
    if not files:
        return warehouse.version(table_name).folders
    affected, unaffected = warehouse.split(warehouse.version(table_name), files)
    return (
        unaffected.folders
        + warehouse.stage(table_name, transform(warehouse.read(affected))).folders
    )


def stage_upsert(
    warehouse: Warehouse,
    table_name: str,
    key: str,
    incoming_df: DataFrame,
    scope: DataFrame | None = None,
) -> TableVersion:
    """Stage an upsert (see `operators.joins.upsert`). Unchanged rows trigger no file rewrites.

    `scope` contains every key in `incoming_df`, plus any keys whose stored rows should be deleted.
    """
    target_df = warehouse[table_name]
    current_version = warehouse.version(table_name)
    observation = Observation()
    keys = incoming_df.select(key) if scope is None else scope
    old_df = target_df.selectExpr("*", "_metadata.file_path AS _file")
    if not (is_bulk := is_large(incoming_df) and is_large(target_df)):
        old_df = old_df.join(keys, key, "semi")
    elif scope is None:
        old_df, incoming_df = bucket_by_keys(
            [key], split_by_bloom_filter(old_df, keys, [key])[0], incoming_df
        )
    else:
        old_df, incoming_df, scope = bucket_by_keys(
            [key], split_by_bloom_filter(old_df, keys, [key])[0], incoming_df, scope
        )
        old_df = old_df.join(scope, key, "semi")
    before_expr = f"struct({', '.join(map(identifier, target_df.columns))}) AS before"
    old_df = old_df.selectExpr(key, before_expr, "_file AS file")
    new_df = incoming_df.selectExpr(key, "struct(*) AS supplied")
    merged_columns = (
        f"{'supplied' if c in incoming_df.columns else 'before'}.{c}"
        for c in target_df.columns
    )
    after_col = when(isnotnull("supplied"), struct(*merged_columns))
    changes_df = (
        new_df.join(old_df, key, "left" if scope is None else "full")
        .withColumn("after", after_col)
        .where("after IS DISTINCT FROM before")
        .observe(observation, count("*").alias("n"), collect_set("file").alias("files"))
    )
    staged = warehouse.stage(
        table_name, changes_df.where("after IS NOT NULL").select("after.*")
    )
    if not observation.get["n"]:
        warehouse.discard(staged)
        return current_version

    keys_to_remove = warehouse.read(staged).select(key)
    if scope is not None:
        keys_to_remove = keys_to_remove.union(scope.join(incoming_df, key, "anti"))
    affected_files = observation.get["files"]
    if is_bulk and affected_files:
        keys_to_remove = materialize(
            old_df.select(key).join(keys_to_remove, key, "semi")
        )
    retained_paths = _stage_rewrite(
        warehouse,
        table_name,
        affected_files,
        partial(without_keys, keys=keys_to_remove),
    )
    return TableVersion(retained_paths + staged.folders, current_version.schema)


def stage_replacement(
    warehouse: Warehouse, table_name: str, keys: DataFrame, rows: DataFrame
) -> TableVersion:
    """Stage a table version that deletes all rows matching `keys` and inserts `rows`."""
    if table_name not in warehouse:
        return warehouse.stage(table_name, rows)

    def find_affected_files() -> list[str]:
        key_locations_df = warehouse[table_name].selectExpr(
            *keys.columns, _FILE_PATH_EXPR, "_metadata.row_index"
        )
        files_df = bloom_semi_join(key_locations_df, keys).select("file").distinct()
        return [file for (file,) in files_df.collect()]

    affected_files, staged = run_in_parallel(
        warehouse.spark, find_affected_files, partial(warehouse.stage, table_name, rows)
    )
    retained_paths = _stage_rewrite(
        warehouse, table_name, affected_files, partial(without_keys, keys=keys)
    )
    return TableVersion(retained_paths + staged.folders, staged.schema)


def compact_small_files(warehouse: Warehouse, table_names: Collection[str]) -> None:
    """Compact the small files that repeated loads leave in these tables, without changing data."""
    for table_name in table_names:
        version = warehouse.version(table_name)
        if len(version.folders) <= MAX_SMALL_FILES:
            continue
        sizes_df = warehouse[table_name].selectExpr(
            _FILE_PATH_EXPR, "_metadata.file_size AS size"
        )
        small_files = dict(
            sizes_df.where(col("size") < SMALL_FILE_BYTES).distinct().collect()
        )
        if len(small_files) > MAX_SMALL_FILES // 2:
            n_files = sum(small_files.values()) // (4 * SMALL_FILE_BYTES) + 1
            compacted_paths = _stage_rewrite(
                warehouse,
                table_name,
                small_files,
                lambda rows, n=n_files: rows.coalesce(n),
            )
            warehouse.commit(
                {
                    table_name: TableVersion(
                        compacted_paths, version.schema, version.notes
                    )
                }
            )
