"""SuperMinHash signatures (Ertl, 2017) and their LSH bands.

Each set element generates its own permutation of the signature's slots and gives the slot at rank
`j` a candidate value of `j` plus a random fraction. Each slot keeps its minimum. As in MinHash, two
signatures match in a slot with probability equal to the sets' Jaccard similarity. However, one
element is unlikely to supply the minimum of several slots, which cuts the variance by up to half.
"""

from __future__ import annotations

import math

import numpy as np

from rollbook.llm import arrays
from rollbook.llm.arrays import RaggedArray

SLOTS_PER_BAND = 5

_FRACTION_BITS = 32
_FRACTION_MASK = np.uint64((1 << _FRACTION_BITS) - 1)


def compute_band_count(similarity: float, miss_rate: float) -> int:
    """Return the number of bands needed to miss at most `miss_rate` of pairs at `similarity`."""
    band_miss_prob = 1 - similarity**SLOTS_PER_BAND
    return (
        math.ceil(math.log(miss_rate) / math.log(band_miss_prob))
        if band_miss_prob
        else 1
    )


def compute_signatures(sets: RaggedArray, n_slots: int) -> np.ndarray:
    """Return one signature of `n_slots` fixed-point values per set of hashes.

    The Fisher-Yates shuffles of all elements advance together, one step at a time. A set stops
    early once all its slots are below the next rank, which takes a single step for a large set.
    """
    signatures = np.full((len(sets.sizes), n_slots), np.iinfo(np.uint64).max, np.uint64)
    elements, set_idx = sets.values, sets.owners
    permutations = rows = None
    for rank in range(n_slots):
        hashes = arrays.rehash(elements, rank)
        swap_idx = rank + ((hashes >> 32) * np.uint64(n_slots - rank) >> 32).astype(
            np.int64
        )
        slots = permutations[rows, swap_idx] if rank else swap_idx
        candidates = hashes & _FRACTION_MASK | np.uint64(rank << _FRACTION_BITS)
        np.minimum.at(signatures.reshape(-1), set_idx * n_slots + slots, candidates)

        is_active = (signatures.max(axis=1) >> _FRACTION_BITS > rank)[set_idx]
        elements = elements[is_active]
        set_idx = set_idx[is_active]
        swap_idx = swap_idx[is_active]
        if not len(elements):
            break
        if rank:
            rows = rows[is_active]
        else:
            rows = np.arange(len(elements))
            identity = np.arange(n_slots, dtype=np.min_scalar_type(n_slots))
            permutations = np.tile(identity, (len(rows), 1))
        permutations[rows, swap_idx] = permutations[rows, rank]
    return signatures


def compute_band_keys(sets: RaggedArray, n_bands: int) -> RaggedArray:
    """Return one hash per signature band for each set; different bands never share a key."""
    bands = compute_signatures(sets, n_bands * SLOTS_PER_BAND).reshape(
        -1, n_bands, SLOTS_PER_BAND
    )
    keys = arrays.rehash(np.arange(n_bands, dtype=np.uint64), 0)
    for slot in range(SLOTS_PER_BAND):
        keys = arrays.mix64(keys + bands[:, :, slot])
    return RaggedArray(keys.ravel(), n_bands * np.arange(len(sets.bounds)))
