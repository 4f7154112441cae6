"""Turn raw documents into packed training sequences: filter, deduplicate, clean and pack.

Each stage reads the previous stage's full output from a Parquet table in the shared checkpoint
directory. All stages but the last preserve every input column, regardless of name or null values.
No stage truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.packing import pack_pieces
from rollbook.llm.pseudonyms import pseudonymise
from rollbook.llm.queries import (
    SEQUENCE_LENGTH,
    get_pseudonym_key,
    read_table,
    build_training_pieces,
)
from rollbook.llm.weak_supervision import drop_low_quality, fit_label_model
from rollbook.session import build_session
from rollbook.sources.scratch import materialize_and_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null, empty and very short texts.

    Each row is evaluated on its own text, including duplicate rows and rows with a null id.
    """
    return drop_low_quality(docs, fit_label_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the lowest id.

    Duplicate rows are kept once. Rows with a null id or a null or empty text are never clustered
    and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item, regardless of its id or duplicates.

    Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_values(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so that `n_chars` remains valid.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return pseudonymise(docs, get_pseudonym_key(spark))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each text, with its token ids, sequence and offset.

    A null or empty text becomes a single end token. Duplicate rows and rows with a null id are
    packed like any other row.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_values),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, freeing scratch space after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with the documents and the benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
