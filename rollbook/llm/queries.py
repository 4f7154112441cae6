"""Jobs that run the corpus operators on the `documents`, `pages`, `benchmark` and `labels` tables."""

from __future__ import annotations

import os
import warnings
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from rollbook.functions.sql import create_constant_df
from rollbook.llm import pseudonyms, url_filter, weak_supervision
from rollbook.llm.decontamination import find_leaks
from rollbook.llm.licenses import scan_licenses
from rollbook.llm.likelihood import score_texts
from rollbook.llm.near_duplicates import near_duplicate_groups
from rollbook.llm.packing import pack_pieces
from rollbook.llm.ppm import train_ppm
from rollbook.llm.repeated_passages import find_repeated_passages
from rollbook.llm.tokens import tokenize_into_pieces
from rollbook.llm.toxicity import (
    find_duplicate_clusters,
    fit_toxicity,
    score_toxicity,
    estimate_toxic_prior,
)
from rollbook.llm.unigrams import train_unigrams
from rollbook.session import run_in_parallel

SECRET_CONFIG_KEY = "spark.rollbook.pseudonyms.secret"
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_INSECURE_DEFAULT_SECRET = "public key for trial runs"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table_name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the configured pseudonymisation key, or warn and use an insecure trial-run default."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        message = f"{SECRET_CONFIG_KEY} is not set: anyone can reverse the pseudonyms"
        warnings.warn(message, stacklevel=2)
    return (secret or _INSECURE_DEFAULT_SECRET).encode()


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into pieces with `TOKENIZER_FILE`, read from `$TOKENIZER_DIR` by default."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID, by_word=True
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return a deterministic fold predicate that hashes `doc_id`; null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each text's log10 probability under unigram and PPM models, holding out 1/7."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _is_in_fold(2, 7)
    train_df = docs.where(~held_out)
    unigram_model, ppm_model = run_in_parallel(
        spark, partial(train_unigrams, train_df), partial(train_ppm, train_df)
    )
    return score_texts(docs, {"words": unigram_model, "ppm": ppm_model}).select(
        "doc_id",
        held_out.alias("held_out"),
        col("words_n_events").alias("n_tokens"),
        col("words_n_known").alias("n_known"),
        lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
        col("words_log10_prob").alias("base_score"),
        col("ppm_log10_prob").alias("score"),
        expr("-ppm_log10_prob * log2(10) / ppm_n_events AS bits_per_byte"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to rules that match its aliases."""
    rules_df = create_constant_df(spark, ["host", "path", "verdict"], URL_RULES)
    return url_filter.evaluate_url_rules(
        read_table(spark, corpus_dir, "pages"), rules_df
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, returning the item and its position."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of their three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), width=3, percent=85
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each text's toxicity, holding out 1/5; non-toxic labels are used only for the prior."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _is_in_fold(0, 5)
    labels_df = read_table(spark, corpus_dir, "labels").where(~held_out)
    train_df = docs.where(~held_out)
    duplicate_clusters = find_duplicate_clusters(train_df)
    prior = estimate_toxic_prior(labels_df, duplicate_clusters)
    model = fit_toxicity(
        train_df, labels_df.where("toxic = 1"), prior, families=duplicate_clusters
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive terms."""
    return scan_licenses(read_table(spark, corpus_dir, "documents"))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find passages of 50 or more words repeated from an earlier document, with their sources."""
    return find_repeated_passages(read_table(spark, corpus_dir, "documents"))


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = build_training_pieces(read_table(spark, corpus_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def pseudonymised_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, along with the replaced spans."""
    return pseudonyms.pseudonym_report(
        read_table(spark, corpus_dir, "documents"), get_pseudonym_key(spark)
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's main quality metrics and whether the weighted rule votes keep it."""
    scored_df = weak_supervision.score_quality(
        read_table(spark, corpus_dir, "documents")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.selectExpr(
        "doc_id", *metric_columns, "unusable AS base_failed", "kept", "p_good"
    )
