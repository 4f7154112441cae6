"""Ingest incoming enrolment workbooks into the landing table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rollbook.model import ENROLMENT_SHEET
from rollbook.operators.sizing import coalesce_by_size
from rollbook.plans.imports import REFUSED_WORKBOOKS
from rollbook.plans.staging import prepare_sheet
from rollbook.sources.drop_folder import (
    BYTES_PER_TASK,
    list_empty_files,
    stream_drop_folder,
)
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import TableVersion, Warehouse
from rollbook.sources.workbooks import (
    accepted_column_names,
    decode_workbooks,
    get_rejected_workbooks,
    sheet_rows,
)
from rollbook.streaming.runner import start_job

LANDED_ENROLMENTS = "landed_enrolments"

_CLEANUP_INTERVAL_BATCHES = 100


def _split_landed_and_rejected(parts_df: DataFrame) -> dict[str, DataFrame]:
    enrolments_df = prepare_sheet(
        sheet_rows(parts_df, ENROLMENT_SHEET, ["received_at"]), ENROLMENT_SHEET
    )
    return {
        LANDED_ENROLMENTS: enrolments_df.drop("has_bad_integer"),
        REFUSED_WORKBOOKS: get_rejected_workbooks(parts_df),
    }


def start_ingestion_stream(
    drop_folder: str,
    target: Warehouse,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each enrolment workbook's cleaned, typed rows to `landed_enrolments`, exactly once.

    Unreadable files and files with an invalid header go to `refused_workbooks` with the reason.
    Zero-byte files never appear in a micro-batch, so they are listed separately on the first batch
    after each start and every 100 batches after that.
    """
    is_enrolment_file = col("sheet_kind") == ENROLMENT_SHEET.kind
    batch_counter = count()

    def stage_batch(batch_df: DataFrame) -> dict[str, TableVersion]:
        batch_df = coalesce_by_size(batch_df, BYTES_PER_TASK)
        if next(batch_counter) % _CLEANUP_INTERVAL_BATCHES == 0:
            empty_files_df = list_empty_files(target.spark, drop_folder).where(
                is_enrolment_file
            )
            unreported_df = empty_files_df.join(
                target[REFUSED_WORKBOOKS], "src_file", "anti"
            )
            batch_df = batch_df.unionByName(materialize(unreported_df))
        parts_df = materialize(
            decode_workbooks(batch_df, accepted_column_names([ENROLMENT_SHEET]))
        )
        return target.stage_all(_split_landed_and_rejected(parts_df))

    files_df = stream_drop_folder(target.spark, drop_folder, max_files_per_batch).where(
        is_enrolment_file
    )
    tables = _split_landed_and_rejected(decode_workbooks(files_df))
    target.create_if_absent({name: df.schema for name, df in tables.items()})
    return start_job(
        "intake", files_df, target, stage_batch, appended=tables, every=every
    )
