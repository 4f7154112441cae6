"""A baseline unigram language model with add-one smoothing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull, log10

from rollbook.llm import arrays
from rollbook.llm.arrays import RaggedArray
from rollbook.llm.corpus import count_keys
from rollbook.sources.scratch import materialize_with_metrics

_END_TOKEN = 0


def _tokenize(texts: pa.Array) -> RaggedArray:
    """Hash each word, with A-Z lower-cased, and append an end token to each text."""
    words = arrays.split_words(arrays.encode_utf8(texts, lower=True)).hashes()
    tokens = np.insert(words.values, words.bounds[1:], _END_TOKEN)
    return RaggedArray(tokens, arrays.sizes_to_bounds(words.sizes + 1))


@dataclass(frozen=True)
class UnigramModel:
    """Token `counts` over `n_tokens` training tokens, with a vocabulary size of `n_distinct`."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    keys_of = staticmethod(_tokenize)

    def predict(self, keys: DataFrame) -> DataFrame:
        """Score distinct tokens, returning `key`, `log10_prob` and `known` (seen in training)."""
        log10_prob = log10(
            expr("coalesce(n, 0) + 1") / (self.n_tokens + self.n_distinct + 1)
        )
        with_counts = keys.select("key").join(self.counts, "key", "left")
        return with_counts.withColumns(
            {"log10_prob": log10_prob, "known": isnotnull("n")}
        ).drop("n")


def train_unigrams(docs: DataFrame) -> UnigramModel:
    """Train a unigram model on words split at ASCII whitespace, plus one end token per text."""
    metric_exprs = {"n_tokens": expr("coalesce(sum(n), 0)"), "n_distinct": count("*")}
    counts, metrics = materialize_with_metrics(
        count_keys(docs, _tokenize), metric_exprs
    )
    return UnigramModel(counts, **metrics)
