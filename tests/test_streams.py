"""Tests for streaming jobs with late data and crash recovery. All records are synthetic."""

import os
import time
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.model import ENROLMENT_SHEET, STUDENTS
from rollbook.plans.drills import Interrupted, FaultInjectingWarehouse
from rollbook.plans.imports import (
    LOAD_REPORT,
    REFUSED_WORKBOOKS,
    REJECTS,
    load_enrolments,
    load_table,
)
from rollbook.plans.outcomes import RUN_METADATA_COLUMNS
from rollbook.sources.dataset import Dataset
from rollbook.sources.sheets import read_sheets, stream_sheet
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.intake import LANDED_ENROLMENTS, start_ingestion_stream
from rollbook.streaming.monitor import (
    DAILY_QUALITY,
    compute_daily_quality,
    stream_quality,
)
from tests.support.tables import SCHEMAS, to_multiset, make_rows, sheet
from tests.support.xlsx_files import with_compression_method, build_xlsx_from_texts

ENROLMENT_COLUMNS = "code_inscription code_etudiant niveau bacc_annee"
COMMON_VALUES = {"annee_universitaire": "2024-2025", "id_parcours_caractere": "P"}

# The files arrive in the order m, a, z.
INPUT_BATCHES = [
    sheet(
        ENROLMENT_COLUMNS,
        ("I1", "NEW", "L1", "2019"),
        ("OLD", "KNOWN", "L2", "2019"),
        ("I3", "LATER", "L1", "bad"),
        ("I4", "KNOWN", "M1", None),
        ("I5", "KNOWN", "M1", None),
        (None, None, "L1", None),
        file="m",
    ),
    sheet(
        ENROLMENT_COLUMNS,
        (None, "NEW", "L1", "bad"),
        ("I2", "KNOWN", "L2", "bad"),
        (None, "LATER", "L1", "2020"),
        (None, None, "L1", None),
        file="a",
    ),
    sheet(ENROLMENT_COLUMNS, ("I4", "KNOWN", "M2", None), file="z"),
]


class CrashAfterCommitWarehouse(Warehouse):
    """Simulate a crash after a micro-batch is committed but before Spark checkpoints it as complete."""

    def discard_own_history(self):
        raise Interrupted


@pytest.fixture
def data(spark, make_data):
    enrolment_columns = (
        "code_inscription code_etudiant annee_universitaire id_parcours niveau"
    )
    data_dir = make_data(
        parcours=make_rows("id_parcours", ("P",)),
        annees_universitaires=make_rows(
            "annee description", ("2024-2025", "kept by hand")
        ),
        etudiants=make_rows("code_etudiant bacc_annee", ("KNOWN", 1999)),
        inscriptions=make_rows(
            enrolment_columns, ("OLD", "KNOWN", "2024-2025", "P", "L1")
        ),
    )
    return Dataset(spark, data_dir)


def backdate(path, years):
    """Set a file's modification time to `years` years ago.

    Moved files keep their mtime, so these tests make each batch older than the previous one.
    """
    mtime = time.time() - years * 365 * 24 * 3600
    os.utime(path, (mtime, mtime))


def deliver(input_dir, batch_index):
    rows = [row | COMMON_VALUES for row in INPUT_BATCHES[batch_index]]
    table = pa.Table.from_pylist(rows, SCHEMAS["raw_enrolments"])
    pq.write_table(table, input_dir / f"{batch_index}.parquet")
    backdate(input_dir / f"{batch_index}.parquet", years=5 * batch_index)


def process_available_files(job, input_dir, target):
    job(
        stream_sheet(target.spark, str(input_dir), ENROLMENT_SHEET), target
    ).awaitTermination()


def read_inbox_rows(spark, input_dir):
    return read_sheets(spark, {"enrolments": str(input_dir)})["enrolments"]


def run_with_crash_recovery(job, table, input_dir, data):
    """Crash just before the first batch commits and just after the second, restarting each time."""
    spark = data.spark
    root = data.trial_warehouse().root
    failing_warehouse_factories = [
        partial(FaultInjectingWarehouse, table=table),
        CrashAfterCommitWarehouse,
        None,
    ]
    for batch_index, make_failing_warehouse in enumerate(failing_warehouse_factories):
        deliver(input_dir, batch_index)
        if make_failing_warehouse:
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                process_available_files(
                    job, input_dir, make_failing_warehouse(spark, root)
                )
        process_available_files(job, input_dir, Warehouse(spark, root))
    return Warehouse(spark, root)


def test_quality_stream_counts_rows_exactly_once_across_crashes(spark, data, tmp_path):
    target = run_with_crash_recovery(stream_quality, DAILY_QUALITY, tmp_path, data)
    expected_df = compute_daily_quality(
        read_inbox_rows(spark, tmp_path), data["parcours"]
    )
    assert to_multiset(target[DAILY_QUALITY]) == to_multiset(expected_df)


def test_workbooks_are_ingested_or_rejected_exactly_once_across_crash(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    root = str(tmp_path / "target")
    (drop_dir / "enrolments").mkdir(parents=True)
    valid_xlsx = build_xlsx_from_texts([ENROLMENT_SHEET.required, ["I1"]])
    batches = [
        {"a": valid_xlsx, "empty": b"", "text": b"a;b"},
        {"b": valid_xlsx},
        {"also empty": b""},
    ]
    batches[1]["corrupt"] = with_compression_method(valid_xlsx, 12)
    for batch_index, batch in enumerate(batches):
        for name, content in batch.items():
            (drop_dir / "enrolments" / f"{name}.xlsx").write_bytes(content)
            backdate(drop_dir / "enrolments" / f"{name}.xlsx", years=5 * batch_index)
        if batch_index == 0:
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                start_ingestion_stream(
                    str(drop_dir), CrashAfterCommitWarehouse(spark, root)
                ).awaitTermination()
        start_ingestion_stream(str(drop_dir), Warehouse(spark, root)).awaitTermination()

    target = Warehouse(spark, root)
    ingested, rejected = (
        target[name].collect() for name in (LANDED_ENROLMENTS, REFUSED_WORKBOOKS)
    )
    assert sorted(row.src_file for row in ingested) == ["a.xlsx", "b.xlsx"]
    rejected_names = ("also empty", "corrupt", "empty", "text")
    assert sorted(row.src_file for row in rejected) == [
        f"{name}.xlsx" for name in rejected_names
    ]
