"""Vectorized word splitting, shingling and 64-bit hashing of text batches, on flat NumPy arrays."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


NON_WHITESPACE_MASK = ~build_byte_mask(b" \t\n\v\f\r")


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    bounds[1:] = sizes
    return np.add.accumulate(bounds)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


class RaggedArray(NamedTuple):
    """Variable-length lists, one per text: list `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return the list at `index`."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, which has one number or boolean per value, within each list."""
        totals = np.zeros(len(self.bounds) - 1, np.result_type(weights.dtype, np.int64))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list to the values where `mask` is true."""
        return RaggedArray(self.values[mask], sizes_to_bounds(self.sums(mask)))

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate each list."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return RaggedArray(values, self.bounds).where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array; uint64 becomes int64, as Spark has no unsigned type."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def rehash(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Apply the hash function that `seed` selects from a family of independent functions."""
    return mix64(hashes + np.uint64((seed + 1) * int(GOLDEN_RATIO_64) % 2**64))


def encode_utf8(
    texts: pa.Array, *, lower: bool = False, end: bytes = b"\n"
) -> RaggedArray:
    """Encode each text as UTF-8 and append `end`. Null is treated as empty; `lower` is ASCII-only."""
    texts = (
        (pc.ascii_lower(texts) if lower else texts)
        .cast(pa.large_binary())
        .fill_null(b"")
    )
    suffix, separator = (pa.scalar(part, pa.large_binary()) for part in (end, b""))
    _, offsets, data = pc.binary_join_element_wise(texts, suffix, separator).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return RaggedArray(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in eight-byte blocks."""
    blocks = sliding_uint64_view(data)
    sizes = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), n_tail_blocks)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    tail_blocks = mix64(
        mix64(tail_blocks) + offsets.astype(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_spans] += np.add.reduceat(
        tail_blocks, sizes_to_bounds(n_tail_blocks)[:-1]
    )
    return hashes


class WordSpans(NamedTuple):
    """Byte offsets of the words in a batch, with `bounds` grouping the words by text."""

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return the hash of each word."""
        return RaggedArray(
            hash_spans(self.text.values, self.starts, self.ends), self.bounds
        )


def split_words(
    text: RaggedArray, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
) -> WordSpans:
    """Split the output of `encode_utf8` into words: maximal runs of bytes in `word_byte_mask`."""
    edges = np.flatnonzero(np.diff(word_byte_mask.take(text.values), prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(text, starts, ends, np.searchsorted(starts, text.bounds))


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of `width` consecutive words, in order; shorter texts have no shingles."""
    n_windows = max(len(words.values) - width + 1, 0)
    hashes = words.values[:n_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += words.values[offset : offset + n_windows]
    sizes = np.maximum(words.sizes - width + 1, 0)
    return RaggedArray(
        mix64(hashes[concat_ranges(words.bounds[:-1], sizes)]), sizes_to_bounds(sizes)
    )


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingle hashes of each lowercased text.

    A text with at least one word but fewer than `width` is padded to form a single shingle.
    """
    words = split_words(encode_utf8(texts, lower=True)).hashes()
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    return shingles(
        RaggedArray(padded, sizes_to_bounds(words.sizes + pad_sizes)), width
    ).distinct()
