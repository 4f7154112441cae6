"""Score texts with count-based language models of any size, without shuffling the texts.

A model converts a text into events identified by 64-bit keys. A bounded set of the most frequent
keys is broadcast and resolves nearly all events during the scan. Only rare events are joined with
the full model, so the result is exact and frequent words never cause join skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, monotonically_increasing_id

from rollbook.llm.arrays import RaggedArray
from rollbook.llm.corpus import (
    iter_chunk_slices,
    select_frequent_keys,
    select_id_and_text,
)
from rollbook.operators.columns import union_all
from rollbook.operators.joins import lookup
from rollbook.session import run_in_parallel
from rollbook.sources.scratch import materialize

_PARTIAL_SCORE_SCHEMA = (
    "struct<n_events bigint, n_known bigint, log10_prob double, rare array<bigint>>"
)


class LanguageModel(Protocol):
    """Interface required for scoring: training `counts` (`key`, `n`), `keys_of` and `predict`."""

    counts: DataFrame
    keys_of: Callable[[pa.Array], RaggedArray]

    def predict(self, keys: DataFrame) -> DataFrame:
        """Return `key`, `log10_prob` and `known` for distinct keys, including unseen ones."""


def _collect_frequent_predictions(model: LanguageModel, limit: int) -> list[np.ndarray]:
    table = model.predict(select_frequent_keys(model.counts, limit)).toArrow()
    return [table[name].to_numpy() for name in ("key", "log10_prob", "known")]


class _FrequentEventLookup:
    """Per-task lookup table. Missing keys map to index -1, a sentinel entry that contributes zero."""

    def __init__(self, keys: np.ndarray, log10_probs: np.ndarray, known: np.ndarray):
        self._index = pd.Index(keys.view(np.uint64))
        self._log10_probs = np.append(log10_probs, 0.0)
        self._known = np.append(known, False)

    def score(self, events: RaggedArray) -> pa.StructArray:
        indices = self._index.get_indexer(events.values)
        columns = {
            "n_events": events.sizes,
            "n_known": events.sums(self._known[indices]),
            "log10_prob": events.sums(self._log10_probs[indices]),
            "rare": events.where(indices < 0).to_arrow(),
        }
        return pa.record_batch(columns).to_struct_array()


def _compute_partial_scores(
    docs: DataFrame, models: Mapping[str, LanguageModel], limit: int
) -> DataFrame:
    spark = docs.sparkSession
    tasks = (
        partial(_collect_frequent_predictions, model, limit)
        for model in models.values()
    )
    broadcast_predictions = spark.sparkContext.broadcast(
        dict(zip(models, run_in_parallel(spark, *tasks)))
    )
    key_extractors = {name: model.keys_of for name, model in models.items()}

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {
            name: _FrequentEventLookup(*columns)
            for name, columns in broadcast_predictions.value.items()
        }
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"]):
                texts = batch["text"][row_slice]
                scores = {
                    name: table.score(key_extractors[name](texts))
                    for name, table in tables.items()
                }
                yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], **scores})

    schema = ", ".join(
        ["doc_id bigint", *(f"{name} {_PARTIAL_SCORE_SCHEMA}" for name in models)]
    )
    scores = select_id_and_text(docs).mapInArrow(score_batches, schema)
    return materialize(scores.withColumn("row_id", monotonically_increasing_id()))


def _build_score_terms(scores: DataFrame, name: str, model: LanguageModel) -> DataFrame:
    """Return the terms that sum to one model's scores: one row per text and one per rare event."""
    rare_events = scores.select(
        "row_id", "doc_id", explode(f"{name}.rare").alias("key")
    )
    predictions = lookup(
        rare_events,
        materialize(model.predict(rare_events.select("key").distinct())),
        "key",
    )
    rare_terms = predictions.selectExpr(
        "row_id", "doc_id", "0L", "bigint(known)", "log10_prob"
    )
    terms = (
        scores.select("row_id", "doc_id", f"{name}.*").drop("rare").union(rare_terms)
    )
    return terms.withColumnsRenamed(
        {column: f"{name}_{column}" for column in terms.columns[2:]}
    )


def score_texts(
    docs: DataFrame,
    models: Mapping[str, LanguageModel],
    broadcast_keys: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id` and each model's `<name>_n_events`, `_n_known` and `_log10_prob` per row.

    Texts are never truncated. A null text is treated as empty and has only the end-of-text event.
    Rows are scored independently, including duplicates and rows with null ids. Empty input produces
    empty output, and extra columns are ignored. A model trained on no data still returns finite
    scores. `broadcast_keys` affects performance only, not the result.
    """
    scores = _compute_partial_scores(docs, models, broadcast_keys)
    tasks = (
        partial(_build_score_terms, scores, name, model)
        for name, model in models.items()
    )
    terms = union_all(run_in_parallel(docs.sparkSession, *tasks))
    totals = (F.sum(name).alias(name) for name in terms.columns[2:])
    return terms.groupBy("row_id", "doc_id").agg(*totals).drop("row_id")
