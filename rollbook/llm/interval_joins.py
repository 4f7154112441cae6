"""Interval joins over a document's compact windows from multiple hash functions.

A window represents the passages that start between `start` and `last_start`, the last of which
ends at `end` (exclusive). A passage gets one vote from each window that represents it. The joins
use a sweep line over sorted endpoints, so their cost is linear and they need memory for only one
document.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.corpus import map_document_batches

Columns = dict[str, np.ndarray]

_EXTENT_FIELDS = "doc_id bigint, start int, end int"
_SOURCE_EXTENT_FIELDS = "source_doc_id bigint, source_start int, source_end int"


def _take_rows(columns: Columns, indexer: np.ndarray) -> Columns:
    return {name: values[indexer] for name, values in columns.items()}


def _sweep_windows(
    batch: pa.RecordBatch, keys: Sequence[str], min_votes: int
) -> Columns:
    """Sort the windows and add an `origin` offset so that different `keys` groups never overlap.

    `agreed` is true if a window's first passage has at least `min_votes` votes. In that case,
    the following passages also meet the threshold at least up to `agreed_end`.
    """
    windows = {name: batch[name].to_numpy() for name in batch.schema.names}
    windows = _take_rows(
        windows, np.lexsort([windows[name] for name in ("start", *keys)])
    )
    is_group_start = np.any(
        [np.diff(windows[key], prepend=0) != 0 for key in keys], axis=0
    )
    group_offset = np.cumsum(is_group_start) << 32

    # At the n-th start, at least `min_votes` windows are open if the window at position
    # `n - (min_votes - 1)` in closing order has not closed yet.
    last_starts = group_offset + windows["last_start"]
    closing_rank = np.arange(len(group_offset)) - (min_votes - 1)
    closing_index = last_starts.argsort(kind="stable")[closing_rank.clip(min=0)]
    has_quorum = (closing_rank >= 0) & (
        group_offset + windows["start"] <= last_starts[closing_index]
    )
    return windows | {
        "origin": group_offset,
        "agreed": has_quorum,
        "agreed_end": windows["end"][closing_index],
    }


def _merge_overlapping_windows(windows: Columns) -> Columns:
    """Merge each run of overlapping windows, taking the min of start columns and max of the rest."""
    prev_max_end = np.maximum.accumulate(
        np.append(-1, windows["origin"] + windows["end"])
    )[:-1]
    run_starts = np.flatnonzero(windows["origin"] + windows["start"] > prev_max_end)
    return {
        name: (np.minimum if name.endswith("start") else np.maximum).reduceat(
            values, run_starts
        )
        for name, values in windows.items()
    }


def _find_candidate_runs_in_batch(matches: pa.RecordBatch, min_votes: int) -> Columns:
    runs = _merge_overlapping_windows(
        _sweep_windows(matches, ["doc_id", "source_doc_id"], min_votes)
    )
    return _take_rows(runs, runs["agreed"])


def _find_quorum_extents_in_batch(windows: pa.RecordBatch, min_votes: int) -> Columns:
    sorted_windows = _sweep_windows(windows, ["doc_id"], min_votes)
    return _merge_overlapping_windows(
        _take_rows(
            sorted_windows | {"end": sorted_windows["agreed_end"]},
            sorted_windows["agreed"],
        )
    )


def find_candidate_runs(matches: DataFrame, min_votes: int) -> DataFrame:
    """Return document and source extents of single-source runs where a passage reaches `min_votes`."""
    join_batch = partial(_find_candidate_runs_in_batch, min_votes=min_votes)
    return map_document_batches(
        matches, join_batch, f"{_EXTENT_FIELDS}, {_SOURCE_EXTENT_FIELDS}"
    )


def find_quorum_extents(windows: DataFrame, min_votes: int) -> DataFrame:
    """Return the extents of only those passages that reach `min_votes`, regardless of source."""
    return map_document_batches(
        windows,
        partial(_find_quorum_extents_in_batch, min_votes=min_votes),
        _EXTENT_FIELDS,
    )
