"""An exact edit-distance join that avoids comparing all pairs within a block.

If a text is split into k + 1 segments, any text within k edits contains one of them unchanged at
nearly the same position. Texts are therefore only compared within *buckets* keyed by segment. An
oversized bucket, such as that of a common surname, is split recursively on what remains of its
texts once the shared segment is removed, until every bucket is small. No match is ever missed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, levenshtein, xxhash64

from rollbook.operators.columns import union_all
from rollbook.operators.joins import lookup
from rollbook.session import get_shuffle_partitions
from rollbook.sources.scratch import materialize, materialize_with_metrics

BUCKET_SIZE = 200


def _bucket_by_segments(
    entries: DataFrame, block: Sequence[str], max_edits: int
) -> DataFrame:
    """Explode each entry into one row per segment, assigned to that segment's bucket.

    `rest` is the entry's remaining text, and `size` is the length of `rest` for the left texts in
    its bucket. Left texts are split evenly. Right texts are split at every offset to which the
    edits before and after a segment could have shifted it.
    """
    n_segments = max_edits + 1
    segment_shifts = [
        f"({i}, {shift})" for i in range(n_segments) for shift in range(-i, i + 1)
    ]
    segments = entries.selectExpr(
        "*",
        "length(rest) AS length",
        f"inline(array({', '.join(segment_shifts)})) AS (piece, shift)",
    ).selectExpr(
        "*",
        f"int(size * piece DIV {n_segments}) + shift AS start",
        f"int(size * (piece + 1) DIV {n_segments} - size * piece DIV {n_segments}) AS width",
    )
    is_valid_shift = (
        f"if(is_left, shift = 0, abs(length - size - shift) <= {max_edits} - piece)"
    )
    return segments.where(
        f"{is_valid_shift} AND start >= 0 AND start + width <= length"
    ).selectExpr(
        *block,
        "text",
        "is_left",
        "xxhash64(bucket, piece, substring(rest, start + 1, width)) AS bucket",
        "left(rest, start) || substring(rest, start + width + 1) AS rest",
        "size - width AS size",
    )


def _candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    max_edits: int,
    least_growth: int,
) -> DataFrame:
    """Return a superset of the matching pairs whose right text is longer by at least `least_growth`."""
    left_lengths = f"explode(sequence(length(text) - {max_edits}, length(text) - ({least_growth})))"
    sides = [
        left.selectExpr(*block, "text", "true AS is_left", "length(text) AS size"),
        right.selectExpr(*block, "text", "false AS is_left", f"{left_lengths} AS size"),
    ]
    initial_columns = {"bucket": xxhash64(*block, "size"), "rest": col("text")}
    entries = union_all(sides).where("size >= 0").withColumns(initial_columns)

    final_segments = []
    while True:
        segments = _bucket_by_segments(entries, block, max_edits)
        bucket_stats = segments.groupBy("bucket").agg(
            expr("count(*) AS n"),
            expr("any(is_left) AND any(NOT is_left) AS has_pairs"),
            expr("max(size) AS size"),
        )
        # Stop splitting once at most k characters remain: the bucket's texts are all similar anyway.
        is_oversized = f"n > {BUCKET_SIZE} AND (size > {max_edits} OR NOT has_pairs)"
        oversized, metrics = materialize_with_metrics(
            bucket_stats.where(is_oversized), {"to_split": count_if("has_pairs")}
        )
        final_segments.append(
            lookup(segments, oversized.select("bucket"), "bucket", "anti")
        )
        if not metrics["to_split"]:
            break
        to_split = oversized.where("has_pairs").select("bucket")
        entries = materialize(lookup(segments, to_split, "bucket", "semi").distinct())

    bucketed = union_all(final_segments)
    left_entries = bucketed.where("is_left").selectExpr(
        "bucket", *block, "text AS left_text"
    )
    right_entries = bucketed.where("NOT is_left").selectExpr(
        "bucket", *block, "text AS right_text"
    )
    # Force a sort-merge join: Spark's size estimate ignores the fan-out, so a broadcast is unsafe.
    return (
        left_entries.hint("merge")
        .join(right_entries, ["bucket", *block])
        .drop("bucket")
    )


def _verify_candidates(candidates: DataFrame, max_edits: int) -> DataFrame:
    distance = levenshtein("left_text", "right_text", max_edits)
    return candidates.withColumn("distance", distance).where("distance >= 0").distinct()


def _distinct_texts(rows: DataFrame, block: Sequence[str]) -> DataFrame:
    texts = rows.select(*block, "text").dropna().distinct()
    # Each text explodes into about a dozen entries, so use more partitions than the size suggests.
    return materialize(
        texts.repartition(get_shuffle_partitions(rows.sparkSession), *texts.columns)
    )


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_edits: int, block: Sequence[str] = ()
) -> DataFrame:
    """Find all distinct pairs of `text` values within `max_edits` that share a blocking key.

    Returns the `block` columns, `left_text`, `right_text` and the exact `distance`.
    """
    left = _distinct_texts(left, block)
    right = _distinct_texts(right, block)
    candidates = _candidate_pairs(
        left, right, block, max_edits, least_growth=-max_edits
    )
    return _verify_candidates(candidates, max_edits)


def edit_distance_self_join(
    rows: DataFrame, max_edits: int, block: Sequence[str] = ()
) -> DataFrame:
    """Self-join on edit distance, returning each unordered pair once, including self-pairs."""
    texts = _distinct_texts(rows, block)
    candidates = _candidate_pairs(texts, texts, block, max_edits, least_growth=0)
    is_ordered = "length(left_text) < length(right_text) OR left_text < right_text"
    self_pairs = texts.selectExpr(
        *block, "text AS left_text", "text AS right_text", "0 AS distance"
    )
    return _verify_candidates(candidates.where(is_ordered), max_edits).unionByName(
        self_pairs
    )
