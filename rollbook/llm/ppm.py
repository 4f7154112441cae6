"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion.

Each byte is predicted from its longest known context. If it never followed that context, the model
applies an escape probability and backs off to the next shorter one, excluding bytes already ruled
out (Cleary and Witten, 1984; Moffat, 1990). The final fallback is uniform over all unseen bytes.

The trie is stored as a DataFrame. Each n-gram packs a context and the next byte into one integer,
with that byte least significant, so masking off high bytes shortens the context. The trie is
partitioned into subtrees by the last two context bytes, and only the two levels above them are
shared by all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rollbook.llm import arrays
from rollbook.llm.arrays import RaggedArray
from rollbook.llm.corpus import count_keys
from rollbook.sources.scratch import materialize

# This byte never occurs in UTF-8. It pads the context at the start of a text and marks its end.
_BOUNDARY_BYTE = b"\xff"


class _TrieLevel(NamedTuple):
    """The edges at one depth of the trie: sorted n-grams and their counts."""

    grams: np.ndarray
    counts: np.ndarray

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        prefix_sums = arrays.sizes_to_bounds(self.counts)
        start, stop = (
            np.searchsorted(self.grams, ngrams, side) for side in ("left", "right")
        )
        return prefix_sums[stop] - prefix_sums[start]


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (256 ** (order + 1) - 1)


def _build_trie_level(ngrams: np.ndarray, counts: np.ndarray) -> _TrieLevel:
    unique_ngrams, inverse = np.unique(ngrams[counts > 0], return_inverse=True)
    totals = np.zeros(len(unique_ngrams), np.int64)
    np.add.at(totals, inverse, counts[counts > 0])
    return _TrieLevel(unique_ngrams, totals)


def _compute_log10_probabilities(
    levels: Sequence[_TrieLevel], ngrams: np.ndarray
) -> np.ndarray:
    log10_probs = np.zeros(len(ngrams))
    unresolved = np.ones(len(ngrams), bool)
    n_excluded_symbols = excluded_count = 0
    for order, level in reversed(list(enumerate(levels))):
        truncated = _truncate_ngrams(ngrams, order)
        start = np.searchsorted(level.grams, truncated & ~0xFF)
        stop = np.searchsorted(level.grams, truncated | 0xFF, "right")
        prefix_sums = arrays.sizes_to_bounds(level.counts)
        counts = level.count(truncated)
        n_symbols = stop - start - n_excluded_symbols
        total = prefix_sums[stop] - prefix_sums[start] - excluded_count + n_symbols
        active = unresolved & (n_symbols > 0)
        log10_probs[active] += np.log10(
            np.where(counts > 0, counts, n_symbols)[active] / total[active]
        )
        unresolved &= counts == 0

        # Any byte that follows a context also follows its suffix, so this excludes the symbols of
        # all longer contexts too.
        n_excluded_symbols = stop - start
        if order:
            prefix_sums = arrays.sizes_to_bounds(
                levels[order - 1].count(_truncate_ngrams(level.grams, order - 1))
            )
            excluded_count = prefix_sums[stop] - prefix_sums[start]
    log10_probs[unresolved] -= np.log10(256 - n_excluded_symbols[unresolved])
    return log10_probs


def _extract_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Return one n-gram per byte of each text, with A-Z lower-cased, plus one for end of text."""
    encoded = arrays.encode_utf8(texts, lower=True, end=_BOUNDARY_BYTE * order)
    padded = np.concatenate(
        [np.frombuffer(_BOUNDARY_BYTE * order, np.uint8), encoded.values]
    )
    ngrams = arrays.sliding_uint64_view(padded)[:-order].view(">u8") >> 8 * (7 - order)
    padding_indices = (encoded.bounds[1:, None] - np.arange(1, order)).ravel()
    return RaggedArray(
        np.delete(ngrams, padding_indices),
        arrays.sizes_to_bounds(encoded.sizes - order + 1),
    )


@dataclass(frozen=True)
class PpmModel:
    """A PPM model: `counts` of n-grams with `order` context bytes, and bigram counts (`pairs`)."""

    order: int
    counts: DataFrame
    pairs: np.ndarray

    @property
    def keys_of(self) -> Callable[[pa.Array], RaggedArray]:
        """The function that extracts n-gram keys from texts."""
        return partial(_extract_ngrams, order=self.order)

    def predict(self, keys: DataFrame) -> DataFrame:
        """Score distinct n-grams, returning `key`, `log10_prob` and `known` (no escape needed)."""
        order, bigram_counts = self.order, self.pairs

        def score_subtree(table: pa.Table) -> pa.Table:
            ngrams = table["key"].to_numpy()
            counts = table["n"].to_numpy()
            symbols = np.arange(256)
            last_byte = ngrams[0] >> 8 & 0xFF
            levels = [
                _build_trie_level(symbols, bigram_counts.sum(axis=0)),
                _build_trie_level(last_byte << 8 | symbols, bigram_counts[last_byte]),
                *(
                    _build_trie_level(_truncate_ngrams(ngrams, depth), counts)
                    for depth in range(2, order + 1)
                ),
            ]
            query_keys = ngrams[counts == 0]
            log10_prob = _compute_log10_probabilities(levels, query_keys)
            known = levels[-1].count(query_keys) > 0
            return pa.table(
                {"key": query_keys, "log10_prob": log10_prob, "known": known}
            )

        combined_df = self.counts.unionByName(keys.selectExpr("key", "0L AS n"))
        subtrees = combined_df.withColumn("suffix", expr("key >> 8 & 65535")).groupBy(
            "suffix"
        )
        return subtrees.applyInArrow(
            score_subtree, "key bigint, log10_prob double, known boolean"
        )


def train_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model by counting every byte with its `order` preceding context bytes.

    Up to order 4, a subtree has at most 256 ** 3 leaves regardless of corpus size.
    """
    if not 2 <= order <= 4:
        raise ValueError("the order must be 2, 3 or 4")
    counts_df = materialize(count_keys(docs, partial(_extract_ngrams, order=order)))
    bigrams_df = counts_df.groupBy(expr("key & 65535").alias("pair")).agg(
        F.sum("n").alias("n")
    )
    bigrams, totals = (column.to_numpy() for column in bigrams_df.toArrow().columns)
    bigram_counts = np.zeros((256, 256), np.int64)
    bigram_counts.flat[bigrams] = totals
    return PpmModel(order, counts_df, bigram_counts)
