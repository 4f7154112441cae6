"""Skew-tolerant joins, upserts and change detection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from rollbook.functions.sql import identifier, literals
from rollbook.operators.sizing import is_broadcastable
from rollbook.session import get_shuffle_partitions

# The most frequent keys in a sample are salted into parts small enough to hash-partition evenly.
# Any other key holds less than 1/256 of the rows; adaptive execution splits oversized partitions.
_MAX_HOT_KEYS = 256
_PARTS_PER_TASK = 64
_SAMPLE_FRACTION = 0.01

# Maps the hash of each hot key to its number of salt values.
HotKeys = dict[int, int]


def key_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression for the 64-bit hash of the key columns."""
    return f"xxhash64({', '.join(map(identifier, keys))})"


def find_hot_keys(rows: DataFrame, key_sets: Sequence[Sequence[str]]) -> list[HotKeys]:
    """Find the keys too frequent for one task, using a single sample for all sets of join keys."""
    key_counts: list[dict] = [{} for _ in key_sets]
    if not key_sets or is_broadcastable(rows):
        return key_counts
    hashes = rows.selectExpr(f"array({', '.join(map(key_hash, key_sets))}) AS hashes")
    sample = hashes.sample(_SAMPLE_FRACTION, seed=0).selectExpr(
        "posexplode(hashes) AS (number, hash)"
    )
    repeated = (
        sample.rollup("number", "hash")
        .count()
        .where("count > 1 AND number IS NOT NULL")
    )
    top_keys = repeated.orderBy(desc("count"), "hash").take(
        len(key_sets) * (_MAX_HOT_KEYS + 1)
    )
    for set_index, key, count in top_keys:
        key_counts[set_index][key] = count
    n_parts = _PARTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    part_size = max(counts.pop(None, 0) for counts in key_counts) / n_parts
    return [
        {key: math.ceil(n / part_size) for key, n in counts.items() if n > part_size}
        for counts in key_counts
    ]


def dominant_key_condition(
    rows: DataFrame, keys: Sequence[str], share: float
) -> Column | None:
    """Return a predicate for keys that exceed `share` of the sampled rows, or None if none do."""
    (hot,) = find_hot_keys(rows, [keys])
    salt_threshold = share * _PARTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    dominant_keys = [key for key, n_salts in hot.items() if n_salts > salt_threshold]
    return (
        expr(f"{key_hash(keys)} IN ({literals(dominant_keys)})")
        if dominant_keys
        else None
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup `table` that has few rows per key.

    Equivalent to `rows.join(table, on, how)` for an inner, left, semi or anti join. A small table
    is broadcast. Otherwise hot keys are salted and their table rows are replicated for each salt
    value. The salt is a hash of the whole row, so `rows` should include an identifying column.
    Hot keys are found by sampling, which affects only partitioning, never the result. Pass
    `keys_from` to sample a cheaper DataFrame with the same keys, or `hot` to reuse the result of
    an earlier sample.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(table):
        return rows.join(broadcast(table), keys, how)

    if hot is None:
        (hot,) = find_hot_keys(rows if keys_from is None else keys_from, [keys])
    if not hot:
        return rows.join(table, keys, how)

    hash_sql = key_hash(keys)
    hot_salt_count = f"map({', '.join(map(literals, hot.items()))})[{hash_sql}]"
    salt_count = f"if({hash_sql} IN ({literals(hot)}), {hot_salt_count}, 1)"
    salted = rows.withColumn("_salt", expr(f"int(pmod(xxhash64(*), {salt_count}))"))
    replicated = table.withColumn(
        "_salt", expr(f"explode(sequence(0, {salt_count} - 1))")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def upsert(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Insert new keys and overwrite the supplied columns of existing ones, including with nulls.

    The key must be unique on both sides. Columns missing from `incoming` keep their existing
    values, and nothing is deleted. Unlike a full outer join, this avoids shuffling a large table
    when `incoming` is small.
    """
    unchanged = existing.join(incoming.select(key), key, "anti")
    missing_columns = [
        name for name in existing.columns if name not in incoming.columns
    ]
    if missing_columns:
        incoming = incoming.join(existing.select(key, *missing_columns), key, "left")
    return unchanged.unionByName(incoming).select(existing.columns)


def _join_before_after(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    row_struct = f"struct({', '.join(map(identifier, before.columns))})"
    old = before.selectExpr(key, f"{row_struct} AS before")
    new = after.selectExpr(key, f"{row_struct} AS after")
    return new.join(old, key, "left")


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return inserted and updated keys with their `before` and `after` rows as structs.

    `before` is null for an inserted key. The comparison is null-safe.
    """
    return _join_before_after(before, after, key).where("before IS DISTINCT FROM after")


def with_change_type(
    before: DataFrame, after: DataFrame, key: str, into: str = "change"
) -> DataFrame:
    """Return all rows of `after`, each labelled `inserted`, `updated` or `unchanged`."""
    change_type = "CASE WHEN before IS NULL THEN 'inserted' WHEN before <=> after THEN 'unchanged' END"
    compared = _join_before_after(before, after, key)
    return compared.selectExpr(
        "after.*", f"coalesce({change_type}, 'updated') AS {into}"
    )
