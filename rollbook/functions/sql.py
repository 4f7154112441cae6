"""Quoting helpers for the SQL expressions that are generated for each sheet column.

Building a wide projection from SQL strings is many times faster than using nested `Column` calls,
each of which needs a round trip to the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | None) -> str:
    """Format a string, number, boolean or null as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def literals(values: Iterable[str | int | None]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def create_constant_df(
    spark: SparkSession, column_names: Sequence[str], rows: Iterable[Iterable]
) -> DataFrame:
    """Create a small DataFrame of literals, so that a report can list items absent from the data."""
    values = ", ".join(f"({literals(row)})" for row in rows)
    return spark.sql(f"VALUES {values}").toDF(*column_names)
