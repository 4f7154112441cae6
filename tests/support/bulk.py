"""Force small inputs through the large-input code path and record the resulting shuffles."""

import io
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import SparkSession

from rollbook.operators import buckets, sizing
from tests.support.spark import NO_BROADCAST, settings

# A student data column, plus the struct columns that hold a full row in upserts and uniqueness checks.
FULL_RECORD_COLUMNS = {
    "adresse",
    "before",
    "supplied",
    "claim",
    "valueWithExtremumOrdering",
}


@contextmanager
def in_bulk(spark: SparkSession) -> Iterator[list[set[str]]]:
    """Treat every DataFrame as large and yield the input columns of each shuffle in written DataFrames."""
    df_class = type(spark.range(0))
    shuffles = []
    lock = threading.Lock()
    original_write = df_class.write.fget

    def record_shuffles_on_write(df):
        with lock, redirect_stdout(io.StringIO()) as plan:
            df.select("*").explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue()
        )
        shuffles.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch, settings(spark, NO_BROADCAST):
        patch.setattr(sizing, "MIN_LARGE_BYTES", 0)
        patch.setattr(buckets, "tasks_for", lambda frames, task_bytes: 2)
        patch.setattr(df_class, "write", property(record_shuffles_on_write))
        yield shuffles


def find_full_record_shuffles(shuffles: list[set[str]]) -> list[set[str]]:
    """Return the shuffles that contain full student or enrolment records."""
    assert shuffles
    key_columns = {"code_etudiant", "code_inscription"}
    return [
        columns
        for columns in shuffles
        if columns & FULL_RECORD_COLUMNS and columns & key_columns
    ]
