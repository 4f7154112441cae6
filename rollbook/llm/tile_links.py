"""Compare the full shingle sets of the texts in a bounded tile and return a spanning forest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rollbook.llm import arrays
from rollbook.llm.arrays import RaggedArray

_CELLS_PER_BLOCK = 1 << 22


def _compute_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets using binary matrix products."""
    n_sets = len(sets.sizes)
    _, shingle_idx, doc_freq = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    rows = sets.owners[is_shared[shingle_idx]]
    columns = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]

    overlaps = np.zeros((n_sets, n_sets), np.int32)
    n_columns = int(is_shared.sum())
    block_width = _CELLS_PER_BLOCK // n_sets
    for start in range(0, n_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        block = np.zeros((n_sets, min(block_width, n_columns - start)), np.float32)
        block[rows[in_block], columns[in_block] - start] = 1
        np.add(overlaps, block @ block.T, out=overlaps, casting="unsafe")
    return overlaps


def _find_component_roots(sets: RaggedArray, threshold_pct: int) -> np.ndarray:
    """Return the lowest index in each set's connected component, using flat-tree union-find."""
    sizes = sets.sizes
    roots = np.arange(len(sets.sizes))
    for row, overlaps in enumerate(_compute_intersection_sizes(sets)):
        overlaps = overlaps.astype(np.int64)
        is_similar = (overlaps > 0) & (
            100 * overlaps >= threshold_pct * (sizes + sizes[row] - overlaps)
        )
        roots_to_merge = np.append(roots[is_similar], roots[row])
        if roots_to_merge.min() < roots_to_merge.max():
            root_mapping = np.arange(len(roots))
            root_mapping[roots_to_merge] = roots_to_merge.min()
            roots = root_mapping[roots]
    return roots


def find_spanning_links(tile: pa.Table, width: int, threshold_pct: int) -> pa.Table:
    """Return edges `(a, b)` between `group` values that span each component of similar texts."""
    tile = tile.sort_by("group")
    ids = tile["group"].to_numpy()
    root_ids = ids[
        _find_component_roots(
            arrays.build_shingle_sets(tile["text"].combine_chunks(), width),
            threshold_pct,
        )
    ]
    return pa.table({"a": root_ids[root_ids != ids], "b": ids[root_ids != ids]})
