"""Bin-pack token pieces into training sequences using best-fit decreasing and local search.

Pieces are hash-partitioned into groups of a few thousand, which are packed independently. This
wastes up to about one sequence per group, so underfull sequences are repartitioned and repacked
until they fit in one group, reach the lower bound, or stop improving. Packing uses only lengths.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from rollbook.operators.columns import union_all
from rollbook.sources.scratch import materialize_with_count, materialize_with_metrics

Bin = list[int]

_PLACEMENT_FIELDS = (
    "number bigint, length bigint, sequence_id bigint, offset bigint, underfull boolean"
)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect.bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, bin_index))
    return bins


def _list_swap_candidates(contents: Bin) -> dict[int, tuple[int, ...]]:
    """Return the subsets of up to two pieces that a bin can swap out, keyed by total length."""
    length_counts = Counter(contents)
    pairs = combinations_with_replacement(length_counts, 2)
    pairs_by_total = {a + b: (a, b) for a, b in pairs if a != b or length_counts[a] > 1}
    return pairs_by_total | {length: (length,) for length in length_counts} | {0: ()}


def _move_pieces(lengths: Sequence[int], source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)


def _run_swap_round(bins: Sequence[Bin], capacity: int) -> bool:
    """Apply the best swap for each underfull bin in place, and return whether any was made.

    Each bin takes part in at most one swap per round.
    """
    underfull = sorted((b for b in bins if sum(b) < capacity), key=sum, reverse=True)
    bin_candidates = [_list_swap_candidates(contents) for contents in underfull]
    candidates = sorted(
        (total, i) for i, subsets in enumerate(bin_candidates) for total in subsets
    )
    totals, bin_indices = np.array(candidates).T
    start_by_total = np.searchsorted(totals, np.arange(capacity + 2)).tolist()
    loads = np.array([sum(contents) for contents in underfull])

    for target, load in enumerate(loads.tolist()):
        if loads[target] == capacity:
            continue
        # Swapping with a full bin never has a positive gain, so marking a bin as full excludes it.
        loads[target], best_gain, best_swap = capacity, 0, None
        for outgoing in bin_candidates[target]:
            feasible = slice(
                start_by_total[outgoing + 1],
                start_by_total[outgoing + capacity - load + 1],
            )
            if feasible.start == feasible.stop:
                continue
            deltas = totals[feasible] - outgoing
            gains = deltas * (load + deltas - loads[bin_indices[feasible]])
            if gains[best_index := gains.argmax()] > best_gain:
                best_gain = gains[best_index]
                best_swap = (outgoing, *candidates[feasible.start + best_index])
        if best_swap:
            outgoing, incoming, source = best_swap
            _move_pieces(
                bin_candidates[source][incoming], underfull[source], underfull[target]
            )
            _move_pieces(
                bin_candidates[target][outgoing], underfull[target], underfull[source]
            )
            loads[source] = capacity
        else:
            loads[target] = load
    return bool((loads == capacity).any())


def improve_by_swaps(bins: Sequence[Bin], capacity: int) -> list[Bin]:
    """Move or swap up to two pieces per bin at a time to increase the sum of squared bin loads.

    This objective shifts load from lighter bins to fuller ones until the lighter ones are empty.
    The search stops when no swap improves it or the bin count reaches its lower bound.
    """
    bins = [list(contents) for contents in bins]
    min_bins = math.ceil(sum(map(sum, bins)) / capacity)
    while len(bins) > min_bins and _run_swap_round(bins, capacity):
        bins = [contents for contents in bins if contents]
    return bins


def _build_placements(
    pieces: pa.Table, bins: Sequence[Bin], sequence_ids: np.ndarray, capacity: int
) -> pa.Table:
    """Return each piece's sequence id and offset, independent of the input row order."""
    bin_indices = np.repeat(np.arange(len(bins)), [len(contents) for contents in bins])
    offsets = np.fromiter(
        chain(*(accumulate(b[:-1], initial=0) for b in bins)), np.int64
    )
    underfull = np.array([sum(contents) < capacity for contents in bins])
    sort_order = np.argsort(list(chain(*bins)), kind="stable")
    pieces = pieces.sort_by([("length", "ascending"), ("number", "ascending")])
    return pa.table(
        {
            "number": pieces["number"],
            "length": pieces["length"],
            "sequence_id": sequence_ids[bin_indices[sort_order]],
            "offset": offsets[sort_order],
            "underfull": underfull[bin_indices[sort_order]],
        }
    )


def _pack_group(group_id: int, pieces: pa.Table, capacity: int) -> pa.Table:
    lengths = pieces["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every length must be between 1 and {capacity}")
    bins = improve_by_swaps(best_fit_decreasing(lengths.tolist(), capacity), capacity)
    return _build_placements(
        pieces, bins, (group_id << 32) + np.arange(len(bins)), capacity
    )


def _repack_sequences(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack complete sequences, reusing their ids since the sequence count cannot increase."""
    pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    sequence_ids, starts = np.unique(
        pieces["sequence_id"].to_numpy(), return_index=True
    )
    bins = [
        lengths.tolist()
        for lengths in np.split(pieces["length"].to_numpy(), starts[1:])
    ]
    return _build_placements(
        pieces, improve_by_swaps(bins, capacity), sequence_ids, capacity
    )


def _build_packing_plan(
    pieces: DataFrame, n_pieces: int, capacity: int, group_size: int
) -> DataFrame:
    """Compute a `sequence_id` and an `offset` for each (`number`, `length`) row."""

    def pack_or_repack(key: tuple, table: pa.Table) -> pa.Table:
        if "sequence_id" in table.column_names:
            return _repack_sequences(table, capacity)
        return _pack_group(key[0].as_py(), table, capacity)

    metrics = {
        "sequences": expr("count_if(offset = 0)"),
        "open_sequences": expr("count_if(underfull AND offset = 0)"),
        "open_pieces": count_if("underfull"),
        "open_length": expr("coalesce(sum(if(underfull, length, 0)), 0)"),
    }
    completed_dfs = []
    partition_key = "number"
    prev_n_sequences = math.inf
    while True:
        n_groups = n_pieces // group_size + 1
        group_id = pmod(xxhash64(partition_key, lit(len(completed_dfs))), lit(n_groups))
        grouped = pieces.withColumn("group", group_id).groupBy("group")
        packed_df, stats = materialize_with_metrics(
            grouped.applyInArrow(pack_or_repack, _PLACEMENT_FIELDS), metrics
        )
        at_lower_bound = stats["open_sequences"] == math.ceil(
            stats["open_length"] / capacity
        )
        if n_groups == 1 or at_lower_bound or stats["sequences"] == prev_n_sequences:
            return union_all([*completed_dfs, packed_df]).select(
                "number", "sequence_id", "offset"
            )
        completed_dfs.append(packed_df.where("NOT underfull"))
        pieces = packed_df.where("underfull")
        n_pieces = stats["open_pieces"]
        partition_key = "sequence_id"
        prev_n_sequences = stats["open_sequences"]


def pack_pieces(pieces: DataFrame, capacity: int, group_size: int = 4096) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, so each sequence is contiguous from 0.

    `pieces` must have a `length` from 1 to `capacity`, as produced by `tokens.tokenize_into_pieces`.
    All columns are preserved, except that existing `sequence_id` and `offset` columns are replaced.
    Every row, including duplicates, is placed exactly once. Pieces of equal length are
    interchangeable, and empty input produces no sequences.
    """
    row_struct = struct("*").alias("row")
    indexed_df = pieces.drop("sequence_id", "offset").select(
        row_struct, monotonically_increasing_id()
    )
    indexed_df, n_pieces = materialize_with_count(indexed_df.toDF("row", "number"))
    lengths_df = indexed_df.selectExpr("number", "bigint(row.length) AS length")
    placements_df = _build_packing_plan(lengths_df, n_pieces, capacity, group_size)
    return indexed_df.join(placements_df, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces to one row per `sequence_id`, with `doc_ids`, `offsets` and `ids`."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, ids) -> joined || ids) AS ids",
        )
    )
