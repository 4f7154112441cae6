"""Sliding-window SimHash fingerprints and Hamming-radius join keys, using built-in expressions.

Bit `b` of a window's fingerprint is the majority of bit `b` over the 64-bit hashes of its features
(Charikar, 2002). The 64 counters are packed eight to a long, one per byte, and each window size
reuses the counts of the next smaller one, so the work compiles to a few additions per feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched, pairwise

import numpy as np
from pyspark.sql import DataFrame

from rollbook.functions.sql import literals

_NIBBLE_LSB_MASK = 0x1111111111111111
_BYTE_LSB_MASK = 0x0101010101010101
# Counts must not overflow into the sign bit: at most 7 per nibble and 127 per byte.
_FEATURES_PER_RUN = 7
_MAJORITY_BIT = 6
MAX_WINDOW_SIZE = 127


def _extract_bits_sql(value: str, shift: int, mask: int) -> str:
    return f"(shiftright({value}, {shift}) & {mask}L)"


def _run_bit_counts_sql(offsets: Sequence[int], lane: int) -> str:
    """Build SQL that counts, per byte, the features in a short run that have bit `lane` set."""
    features = (f"coalesce(get(features, start + {offset}), 0L)" for offset in offsets)
    nibble_counts = " + ".join(
        _extract_bits_sql(feature, lane % 4, _NIBBLE_LSB_MASK) for feature in features
    )
    return _extract_bits_sql(nibble_counts, lane // 4 * 4, 0x0F * _BYTE_LSB_MASK)


def _incremental_counts_sql(sizes: Sequence[int]) -> list[str]:
    """Build SQL, per size and lane, for the bit counts of features beyond the previous size."""
    return [
        " + ".join(
            _run_bit_counts_sql(run, lane)
            for run in batched(range(prev_size, size), _FEATURES_PER_RUN)
        )
        + f" AS added_{size}_{lane}"
        for prev_size, size in pairwise([0, *sizes])
        for lane in range(8)
    ]


def _total_counts_sql(sizes: Sequence[int]) -> str:
    totals = (
        " + ".join(
            f"added_{prefix_size}_{lane}"
            for prefix_size in sizes
            if prefix_size <= size
        )
        for size in sizes
        for lane in range(8)
    )
    return f"array({', '.join(totals)}) AS counts"


def _majority_bits_sql() -> str:
    """Build SQL that biases each count so a majority carries into one bit, then packs the bits."""
    bias = f"({(1 << _MAJORITY_BIT) - 1} - shiftright(size, 1)) * {_BYTE_LSB_MASK}L"
    biased_counts = (
        f"coalesce(get(counts, 8 * step + {lane}), 0L) + {bias}" for lane in range(8)
    )
    bits = (
        _extract_bits_sql(count, _MAJORITY_BIT, _BYTE_LSB_MASK)
        for count in biased_counts
    )
    return " | ".join(f"shiftleft({bit}, {lane})" for lane, bit in enumerate(bits))


def compute_window_fingerprints(
    df: DataFrame, sizes: Sequence[int], stride: int = 1
) -> DataFrame:
    """Explode the `features` array into one row per window, with `start`, `size` and `fingerprint`.

    Windows of each size start at every multiple of `stride` where they fit. The majority is taken
    after exploding the sizes into rows, which keeps the generated method small enough for the JIT.
    """
    sizes = sorted(sizes)
    passthrough_cols = [name for name in df.columns if name != "features"]
    if not 1 <= sizes[0] <= sizes[-1] <= MAX_WINDOW_SIZE:
        raise ValueError(f"window sizes must be between 1 and {MAX_WINDOW_SIZE}")
    starts_sql = f"sequence(0, greatest(size(features) - {sizes[0]}, 0), {stride})"
    return (
        df.selectExpr("*", f"explode({starts_sql}) AS start")
        .selectExpr(
            *passthrough_cols,
            "start",
            "size(features) - start AS room",
            *_incremental_counts_sql(sizes),
        )
        .selectExpr(*passthrough_cols, "start", "room", _total_counts_sql(sizes))
        .selectExpr("*", f"posexplode(array({literals(sizes)})) AS (step, size)")
        .where("size <= room")
        .selectExpr(
            *passthrough_cols, "start", "size", f"{_majority_bits_sql()} AS fingerprint"
        )
    )


def explode_block_keys(windows: DataFrame, radius: int) -> DataFrame:
    """Return a row with a `block_key` for each of `radius + 1` disjoint blocks of `fingerprint`.

    Two windows of the same size within Hamming distance `radius` match in at least one whole block,
    so a join on this key finds all such pairs (Manku, Jain and Das Sarma, 2007).
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be between 0 and 63")
    blocks = np.array_split(np.int64(1) << np.arange(64), radius + 1)
    masks = ", ".join(f"{np.bitwise_or.reduce(bits)}L" for bits in blocks)
    with_masks = windows.selectExpr("*", f"explode(array({masks})) AS mask")
    block_key_sql = "xxhash64(mask ^ size, fingerprint & mask) AS block_key"
    return with_masks.selectExpr(*windows.columns, block_key_sql)
