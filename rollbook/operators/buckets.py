"""Co-locate rows by key using bucketed scratch tables instead of a shuffle.

Spark aggregates and joins bucketed tables without shuffling, and their compressed columnar files
use a fraction of the disk space of the equivalent shuffle files. Both strategies give the same
results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rollbook.operators.joins import dominant_key_condition
from rollbook.operators.sizing import is_large, tasks_for
from rollbook.session import run_in_parallel
from rollbook.sources.scratch import materialize_bucketed

BUCKET_BYTES = 32 << 20
# Every task writes one file per bucket, so a shuffle is cheaper above this bucket count.
MAX_BUCKETS = 512


def bucket_by_keys(keys: Sequence[str], *dfs: DataFrame) -> list[DataFrame]:
    """Bucket the DataFrames for a join on `keys`; each should have few rows per key."""
    n_buckets = tasks_for(dfs, BUCKET_BYTES)
    if n_buckets > MAX_BUCKETS:
        return list(dfs)
    write_jobs = (partial(materialize_bucketed, df, keys, n_buckets) for df in dfs)
    # Force a sort-merge join: sorted keys compress so well that Spark would otherwise broadcast
    # millions of them.
    return [
        df.hint("merge") for df in run_in_parallel(dfs[0].sparkSession, *write_jobs)
    ]


def bucketed_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join two DataFrames that have few rows per key, bucketing them first if both are large."""
    if is_large(left) and is_large(right):
        left, right = bucket_by_keys(on, left, right)
    return left.join(right, list(on), how)


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Compute `agg_fn(rows)`, bucketing large inputs; `agg_fn` must group by at least `keys`.

    Hot keys that would skew a bucket are still shuffled, after map-side partial aggregation.
    `keys_from` is a proxy DataFrame of similar size and key distribution that is cheaper to scan.
    """
    stats_df = rows if keys_from is None else keys_from
    if (
        not is_large(stats_df)
        or (n_buckets := tasks_for([stats_df], BUCKET_BYTES)) > MAX_BUCKETS
    ):
        return agg_fn(rows)
    is_hot_key = dominant_key_condition(stats_df, keys, share=0.5 / n_buckets)
    if is_hot_key is None:
        return agg_fn(materialize_bucketed(rows, keys, n_buckets))
    non_skewed_df = materialize_bucketed(rows.where(~is_hot_key), keys, n_buckets)
    return agg_fn(non_skewed_df).unionByName(agg_fn(rows.where(is_hot_key)))
