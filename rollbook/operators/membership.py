"""Exact joins on key sets too large to broadcast, with a Bloom filter to reduce the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

from rollbook.operators.buckets import BUCKET_BYTES, bucket_by_keys
from rollbook.operators.columns import union_all
from rollbook.operators.joins import dominant_key_condition, key_hash, lookup
from rollbook.operators.sizing import is_large, is_broadcastable, tasks_for
from rollbook.sources.scratch import materialize

# Caps the Bloom filter at 8 MB. More keys only send more false positives to the exact join.
MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 6


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches of `keys` and definite non-matches.

    The Bloom filter is skipped, and every row is a possible match, if there are at least half as
    many keys as rows or if the key types differ, since their hashes would differ too.
    """
    n_keys = keys.count()
    if 2 * n_keys >= rows.count() or rows.select(*on).dtypes != keys.select(*on).dtypes:
        return rows, rows.limit(0)
    hash_sql = key_hash(on)
    n_words = min(n_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = expr(f"shiftrightunsigned({hash_sql}, 24) % {n_words}")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in range(0, 24, 6)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    bloom_filter = broadcast(materialize(bloom_filter))
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(bloom_filter, might_contain, "semi"), rows.join(
        bloom_filter, might_contain, "anti"
    )


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    on = keys.columns
    if is_broadcastable(keys) or not is_large(rows):
        return lookup(rows, keys, on, how)
    candidates, unmatched = split_by_bloom_filter(rows, keys, on)
    results = [unmatched] if how == "anti" else []
    is_dominant = dominant_key_condition(
        rows, on, share=0.5 / tasks_for([rows, keys], BUCKET_BYTES)
    )
    if is_dominant is not None:
        dominant_keys = broadcast(keys.where(is_dominant).distinct())
        results.append(candidates.where(is_dominant).join(dominant_keys, on, how))
        candidates = candidates.where(~is_dominant)
    candidates, keys = bucket_by_keys(on, candidates, keys)
    return union_all([candidates.join(keys, on, how), *results])


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on all columns of `keys`. Both inputs are scanned several times."""
    return _filter_by_keys(rows, keys, "semi")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on all columns of `keys`. Both inputs are scanned several times."""
    return _filter_by_keys(rows, keys, "anti")


def lookup_exceptions(
    rows: DataFrame,
    exceptions: DataFrame,
    on: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join `rows` to a table that only a few of them are expected to match."""
    exceptions = materialize(exceptions)
    if is_broadcastable(exceptions):
        return lookup(rows, exceptions, on)
    candidates, unmatched = split_by_bloom_filter(rows, exceptions, on)
    return union_all(
        [lookup(candidates, exceptions, on, keys_from=keys_from), unmatched]
    )
