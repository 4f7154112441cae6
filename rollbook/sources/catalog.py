"""External catalog tables that expose a warehouse to SQL users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rollbook.functions.sql import identifier, literal


def register_external_table(
    spark: SparkSession,
    namespace: str,
    table_name: str,
    schema: StructType,
    root: str,
    relative_paths: Sequence[str],
) -> None:
    """Point a catalog table at the given files and folders under `root`, creating it if needed."""
    database = identifier(namespace)
    table = f"{database}.{identifier(table_name)}"
    catalog_path = f"{root}/_catalog"
    path_glob = (
        relative_paths[0]
        if len(relative_paths) == 1
        else "{" + ",".join(relative_paths) + "}"
    )
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(catalog_path)}"
        )
        location = literal(f"{catalog_path}/{table_name}")
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )
    spark.sql(f"ALTER TABLE {table} SET LOCATION {literal(f'{root}/{path_glob}')}")
