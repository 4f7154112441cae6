"""Running aggregates in source order for groups that may be too large for one task.

A plain window sends all rows of a key to one task. Here the rows are first range-partitioned into
equal *slices*, one per shuffle partition. One window runs within each key and slice, and a second
runs over the per-slice aggregates of each key, so a skewed key cannot overload either of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from rollbook.session import get_shuffle_partitions
from rollbook.sources.scratch import materialize


def with_sequence(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `seq`, which increases with `order`, and the partition ID `slice`. `order` must be unique."""
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *order
    )
    id_columns = {"slice": spark_partition_id(), "seq": monotonically_increasing_id()}
    return materialize(partitioned.sortWithinPartitions(*order).withColumns(id_columns))


def with_running_min_max(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    least: Mapping[str, Column] | None = None,
    greatest: Mapping[str, Column] | None = None,
    ahead: bool = False,
) -> DataFrame:
    """Add running minimums (`least`) and maximums (`greatest`) over the preceding rows of each key.

    With `ahead`, use the following rows instead. The current row is excluded, and an empty frame
    gives null. `rows` must come from `with_sequence` and have no null keys. It is scanned twice.
    """
    agg_specs = [(name, value, F.min, F.least) for name, value in (least or {}).items()]
    agg_specs += [
        (name, value, F.max, F.greatest) for name, value in (greatest or {}).items()
    ]
    direction = desc if ahead else asc
    frame_bounds = (Window.unboundedPreceding, -1)
    within_slice = (
        Window.partitionBy(*keys, "slice")
        .orderBy(direction("seq"))
        .rowsBetween(*frame_bounds)
    )
    across_slices = (
        Window.partitionBy(*keys).orderBy(direction("slice")).rowsBetween(*frame_bounds)
    )

    slice_aggs = (
        aggregate(value).alias(name) for name, value, aggregate, _ in agg_specs
    )
    carry_columns = {
        f"_carried_{name}": aggregate(name).over(across_slices)
        for name, _, aggregate, _ in agg_specs
    }
    slice_stats = (
        rows.groupBy(*keys, "slice").agg(*slice_aggs).withColumns(carry_columns)
    )
    running_columns = {
        name: combine(aggregate(value).over(within_slice), col(f"_carried_{name}"))
        for name, value, aggregate, combine in agg_specs
    }
    joined = rows.join(
        slice_stats.select(*keys, "slice", *carry_columns), [*keys, "slice"]
    )
    return joined.withColumns(running_columns).drop(*carry_columns)


def with_group_index(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based index in its group (`place`) and the group size (`n_rows`).

    Keys must not be null.
    """
    sequenced = with_sequence(rows, [*keys, *order])
    aggs = count("*").alias("n"), F.min("seq").alias("first")
    slice_stats = sequenced.groupBy(*keys, "slice").agg(*aggs)
    key_window = Window.partitionBy(*keys)
    n_preceding = F.sum("n").over(key_window.orderBy("slice")) - col("n")
    aggs = F.sum("n").over(key_window).alias("n_rows"), (
        n_preceding - col("first")
    ).alias("shift")
    joined = sequenced.join(slice_stats.select(*keys, "slice", *aggs), [*keys, "slice"])
    return joined.selectExpr(*rows.columns, "seq + shift AS place", "n_rows")
