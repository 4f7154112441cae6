"""Global aggregates that return a value even for empty input."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.sql import create_constant_df, identifier
from rollbook.operators.columns import union_all


def ensure_grand_total(
    rollup: DataFrame, count_columns: Sequence[str], **labels: int
) -> DataFrame:
    """Ensure that a rollup has a grand total row, which Spark omits for empty input.

    That row is null in all grouping columns except those given as `labels`.
    """
    zero_row = dict.fromkeys(count_columns, 0) | labels
    padded = union_all(
        [
            rollup,
            create_constant_df(
                rollup.sparkSession, list(zero_row), [zero_row.values()]
            ),
        ]
    )
    keys = [name for name in rollup.columns if name not in count_columns]
    return padded.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def fingerprint(dfs: Iterable[DataFrame]) -> str:
    """Return a checksum of the DataFrames that ignores row order, scanning each of them once."""
    row_hashes = []
    for index, df in enumerate(dfs):
        hash_args = ", ".join(
            f"{name} IS NULL, {name}" for name in map(identifier, df.columns)
        )
        row_hashes.append(
            df.selectExpr(f"xxhash64({index}, {hash_args})::decimal(28, 0) AS hash")
        )
    n_rows, hash_sum = (
        union_all(row_hashes).selectExpr("count(*)", "coalesce(sum(hash), 0)").first()
    )
    return f"{n_rows}-{int(hash_sum) % 2**64:016x}"
