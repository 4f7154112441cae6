"""Compact windows: all passages of a text, grouped by their min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, each node is the minimum of the range covered by its
subtree. Every passage within that range that contains the node has the node's hash as its min-hash.
Passages of at least `n` tokens need only the nodes whose range is at least that long. There are
about two such nodes per `n` tokens, and together they represent a quadratic number of passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rollbook.llm import arrays
from rollbook.llm.arrays import RaggedArray

# Ties between equal tokens are broken by hashed position, which keeps the tree of a repetitive text
# shallow. The multiplier is odd and thus invertible, so the position can be recovered from the rank.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class CompactWindows(NamedTuple):
    """Token ranges `[start, end)` of a batch, each in text `owner` with its minimum at index `least`."""

    owner: np.ndarray
    start: np.ndarray
    least: np.ndarray
    end: np.ndarray
    min_hash: np.ndarray


def _build_tree_nodes(
    ranks: np.ndarray, bounds: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Build the Cartesian trees of all texts level by level, skipping ranges below `min_tokens`."""
    levels = [np.zeros((4, 0), np.int64)]
    ranges = np.column_stack([np.arange(len(bounds) - 1), bounds[:-1], bounds[1:]])
    while len(ranges := ranges[ranges[:, 2] - ranges[:, 1] >= min_tokens]):
        text_index, start, end = ranges.T
        min_rank = np.minimum.reduceat(ranks[: end[-1] + 1], ranges[:, 1:].ravel())[::2]
        min_index = bounds[text_index] + (
            min_rank * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_BITS_MASK
        ).view(np.int64)
        levels.append(np.array([text_index, start, min_index, end]))
        ranges = np.array(
            [text_index, start, min_index, text_index, min_index + 1, end]
        ).T.reshape(-1, 3)
    return np.concatenate(levels, axis=1)


def generate_compact_windows(
    tokens: RaggedArray, multipliers: np.ndarray, min_tokens: int
) -> Iterator[CompactWindows]:
    """Yield the compact windows for each hash function, defined as hashed `tokens` times a multiplier."""
    positions = arrays.concat_ranges(np.zeros_like(tokens.sizes), tokens.sizes).view(
        np.uint64
    )
    tie_breakers = positions * np.uint64(_HASH_MULTIPLIER) & _LOW_32_BITS_MASK
    padded_ranks = np.zeros(len(tie_breakers) + 1, np.uint64)
    for multiplier in multipliers:
        ranks = np.multiply(tokens.values, multiplier, out=padded_ranks[:-1])
        ranks &= ~_LOW_32_BITS_MASK
        ranks |= tie_breakers
        text_index, start, min_index, end = _build_tree_nodes(
            padded_ranks, tokens.bounds, min_tokens
        )
        yield CompactWindows(
            text_index, start, min_index, end, tokens.values[min_index] * multiplier
        )
