"""Detect resent files whose rows duplicate those of earlier files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, sha2, to_json, unhex

from rollbook.model import ENROLMENT_SHEET, SOURCE_POSITION_COLUMNS
from rollbook.operators.columns import clean_cells
from rollbook.operators.joins import lookup
from rollbook.operators.sizing import repartition_small_input
from rollbook.sources.scratch import materialize


def _distinct_row_digests(sheet_df: DataFrame) -> DataFrame:
    """Return one row per file and cleaned-row digest; the aggregation shuffles no cell values."""
    cells = ENROLMENT_SHEET.cells
    row_digest = unhex(sha2(to_json(array(*cells)), 256)).alias("content")
    grouped = clean_cells(
        repartition_small_input(sheet_df, SOURCE_POSITION_COLUMNS), cells
    ).groupBy("src_file", row_digest)
    return grouped.agg(
        count("*").alias("n_rows"), F.min("received_at").alias("received_at")
    )


def detect_resent_files(sheet_df: DataFrame) -> DataFrame:
    """Count each file's total, distinct and previously seen rows, and name the file it duplicates.

    Files are ordered by their earliest `received_at`, then by name. A duplicate has exactly the
    same distinct rows as an earlier file, in any order, based on a 128-bit digest of that set.
    """
    digests_df = materialize(_distinct_row_digests(sheet_df))
    files_df = materialize(
        digests_df.groupBy("src_file").agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_distinct"),
            expr("struct(min(received_at) AS at, src_file) AS arrival"),
            expr(
                "array(bit_xor(xxhash64(1, content)), bit_xor(xxhash64(2, content))) AS rows"
            ),
        )
    )
    arrivals_df = files_df.select("src_file", "arrival")
    digest_arrivals_df = lookup(
        digests_df.select("src_file", "content"), arrivals_df, "src_file"
    )
    first_seen_df = digest_arrivals_df.groupBy("content").agg(
        expr("min(arrival).src_file AS src_file")
    )
    new_row_counts_df = first_seen_df.groupBy("src_file").agg(count("*").alias("n_new"))
    originals_df = files_df.groupBy("rows").agg(
        expr("min(arrival).src_file AS original")
    )
    return (
        lookup(files_df, originals_df, "rows")
        .join(new_row_counts_df, "src_file", "left")
        .selectExpr(
            "src_file",
            "n_rows",
            "n_distinct",
            "n_distinct - coalesce(n_new, 0) AS n_seen",
            "nullif(original, src_file) AS copy_of",
        )
    )
