"""Helpers for writing small test datasets and collecting results as Python values."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.model import ENROLMENTS, SHEETS, TABLES
from rollbook.sources.sheets import raw_schema

RECEIVED_AT = datetime(2025, 10, 1, 9, 30)

SCHEMAS = {
    **{
        sheet.raw_table: to_arrow_schema(raw_schema(sheet)) for sheet in SHEETS.values()
    },
    **{name: to_arrow_schema(table.schema) for name, table in TABLES.items()},
    "workbooks": pa.schema(
        {
            "src_file": pa.string(),
            "sheet_kind": pa.string(),
            "received_at": pa.timestamp("us"),
            "content": pa.binary(),
        }
    ),
}


def write_dataset(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    assert set(tables) <= set(SCHEMAS)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple of values per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def sheet(columns: str, *values: tuple, file: str = "a.xlsx") -> list[dict]:
    """Build rows like `make_rows`, adding source file metadata and consecutive row numbers."""
    source_metadata = {"src_file": file, "received_at": RECEIVED_AT}
    return [
        source_metadata | {"src_row": n} | row
        for n, row in enumerate(make_rows(columns, *values))
    ]


def make_enrolment_dataset(
    existing: Iterable[tuple], incoming: Iterable[tuple]
) -> dict[str, list[dict]]:
    """Build a dataset of `(code, level)` enrolments that all share one student, year and track."""
    shared = ("E", "2024-2025", "P")
    columns = "code_inscription code_etudiant annee_universitaire id_parcours_caractere niveau"
    return {
        "parcours": make_rows("id_parcours", ("P",)),
        "inscriptions": make_rows(
            " ".join(ENROLMENTS.names[:5]), *((c, *shared, n) for c, n in existing)
        ),
        "raw_enrolments": sheet(
            columns, *((code, *shared, level) for code, level in incoming)
        ),
    }


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value


def to_multiset(result: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(
        map(
            _normalize_value,
            result.collect() if isinstance(result, DataFrame) else result,
        )
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a query against a dataset in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()
