"""Keep one whole row per key, chosen by an explicit order.

These are aggregations rather than windows: each task reduces its own rows before the shuffle, so
a key on a third of all rows costs one shuffled row per task. Results can be de-duplicated again
together, and their counts then add up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, min_by, struct

from rollbook.functions.sql import identifier
from rollbook.model import SOURCE_POSITION_COLUMNS


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    pick: Callable[..., Column],
) -> DataFrame:
    values = ", ".join(
        identifier(name) for name in rows.columns if name not in (*keys, "n_others")
    )
    kept = pick(expr(f"struct({values})"), struct(*order))
    size = "sum(n_others + 1)" if "n_others" in rows.columns else "count(*)"
    groups = rows.groupBy(*keys).agg(
        kept.alias("kept"), expr(f"{size} - 1 AS n_others")
    )
    return groups.select(*keys, "kept.*", "n_others")


def dedup_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = SOURCE_POSITION_COLUMNS
) -> DataFrame:
    """The first row of each key, nulls included, with the number of its other rows (`n_others`)."""
    return _deduplicate(rows, keys, order, min_by)


def dedup_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = SOURCE_POSITION_COLUMNS
) -> DataFrame:
    """The last row of each key, nulls included, with the number of its other rows (`n_others`)."""
    return _deduplicate(rows, keys, order, max_by)


def distinct_non_null_values(rows: DataFrame, name: str) -> DataFrame:
    """The distinct non-null values of one column."""
    return rows.select(name).dropna().distinct()


def key_counts_with_first_position(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each distinct key with its number of rows (`n_rows`) and the position of the first."""
    first = dedup_first(rows.select(*keys, *SOURCE_POSITION_COLUMNS), keys)
    return first.select(*keys, expr("n_others + 1 AS n_rows"), *SOURCE_POSITION_COLUMNS)
