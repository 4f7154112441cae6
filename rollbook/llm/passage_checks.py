"""Verify which parts of a candidate passage repeat its source, using shingle Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm import arrays
from rollbook.llm.corpus import parse_arrow_schema, iter_chunk_slices

_PASSAGE_FIELDS = """
    doc_id bigint, start bigint, end bigint, n_words bigint,
    source_doc_id bigint, source_start bigint, source_end bigint,
    similarity double, verbatim boolean
"""


class RepeatCriteria(NamedTuple):
    """Thresholds for a repeat: `min_words` on both sides and a minimum Jaccard `similarity`."""

    min_words: int
    width: int
    similarity: float

    @property
    def min_shingles(self) -> int:
        """The number of `width`-word shingles in the shortest allowed repeat."""
        return self.min_words - self.width + 1


class _Match(NamedTuple):
    """Passage shingles `start` to `stop - 1`, and the source span (`origin`) that they match."""

    start: int
    stop: int
    origin: slice
    similarity: float

    def shifted(self, offset: int) -> _Match:
        return _Match(
            self.start + offset, self.stop + offset, self.origin, self.similarity
        )


def _sliding_window_sums(mask: np.ndarray, window_size: int) -> np.ndarray:
    prefix_sums = arrays.sizes_to_bounds(mask)
    return prefix_sums[window_size:] - prefix_sums[:-window_size]


def _find_dense_spans(
    mask: np.ndarray, window_size: int, min_hits: int
) -> Iterator[slice]:
    """Merge windows with at least `min_hits` true values into spans, trimming false ends."""
    (starts,) = (_sliding_window_sums(mask, window_size) >= min_hits).nonzero()
    if len(starts):
        (gaps,) = (starts[1:] - starts[:-1] > window_size).nonzero()
        for prev_last, last in pairwise([-1, *gaps.tolist(), len(starts) - 1]):
            span_start = starts[prev_last + 1]
            (hits,) = mask[span_start : starts[last] + window_size].nonzero()
            yield slice(span_start + hits[0], span_start + hits[-1] + 1)


def _find_best_span(mask: np.ndarray, gap_penalty: int) -> slice:
    """Return the maximum-sum subarray, scoring 1 per true value and `-gap_penalty` per false."""
    prefix_sums = arrays.sizes_to_bounds(np.where(mask, 1, -gap_penalty))
    end = (prefix_sums - np.minimum.accumulate(prefix_sums)).argmax()
    return slice(end - prefix_sums[end::-1].argmin(), end)


class _PassageComparison:
    """Compare a passage with its candidate source, factorizing shingles so sets can be masks."""

    def __init__(
        self, passage: np.ndarray, source: np.ndarray, criteria: RepeatCriteria
    ):
        codes, uniques = pd.factorize(np.concatenate([passage, source]))
        self._passage = codes[: len(passage)]
        self._source = codes[len(passage) :]
        self._n_distinct = len(uniques)
        self._size = criteria.min_shingles
        self._threshold = criteria.similarity
        # Cache search results, since repetitive text contains the same segment many times.
        self._known: dict[bytes, list[_Match]] = {}

    def _set_of(self, shingles: np.ndarray) -> np.ndarray:
        mask = np.zeros(self._n_distinct, bool)
        mask[shingles] = True
        return mask

    def _search(self, segment: np.ndarray) -> list[_Match]:
        """Match a segment to a source span, with or without gaps, or else recurse on its halves."""
        segment_set = self._set_of(segment)
        window_size = self._size
        hit_mask = segment_set[self._source]
        # A zero gap penalty lets the span include the few shingles past an edit near either end.
        for gap_penalty in (1, len(hit_mask), 0):
            source_span = _find_best_span(hit_mask, gap_penalty)
            if source_span.stop - source_span.start < window_size:
                continue
            source_set = self._set_of(self._source[source_span])
            similarity = np.count_nonzero(segment_set & source_set) / np.count_nonzero(
                segment_set | source_set
            )
            if similarity >= self._threshold:
                return [_Match(0, len(segment), source_span, similarity)]
        if (
            len(segment) == window_size
            or _sliding_window_sums(hit_mask, window_size).max()
            < window_size * self._threshold
        ):
            return []
        # Overlap the halves so that every window lies entirely within one of them.
        half = (len(segment) + window_size) // 2
        return self._matches_in(segment, 0, half) + self._matches_in(
            segment, len(segment) - half, len(segment)
        )

    def _matches_in(self, shingles: np.ndarray, start: int, stop: int) -> list[_Match]:
        segment = shingles[start:stop]
        if (cache_key := segment.tobytes()) not in self._known:
            self._known[cache_key] = self._search(segment)
        return [match.shifted(start) for match in self._known[cache_key]]

    def matches(self) -> Iterator[_Match]:
        """Yield all segments of the passage that match the source."""
        min_hits = math.ceil(self._size * 2 * self._threshold / (1 + self._threshold))
        for span in _find_dense_spans(
            self._set_of(self._source)[self._passage], self._size, min_hits
        ):
            if span.stop - span.start >= self._size:
                yield from self._matches_in(self._passage, span.start, span.stop)


def _find_matches(
    passage: np.ndarray, source: np.ndarray, criteria: RepeatCriteria
) -> Iterable[_Match]:
    if len(passage) >= criteria.min_shingles and np.array_equal(passage, source):
        return [_Match(0, len(passage), slice(0, len(source)), 1.0)]
    return _PassageComparison(passage, source, criteria).matches()


class _ExcerptBatch:
    """A batch of excerpts, with their shingles and byte offsets in the original documents."""

    def __init__(self, excerpts: pa.Array, starts: pa.Array, width: int):
        self._words = arrays.split_words(arrays.encode_utf8(excerpts, lower=True))
        self._shift = starts.to_numpy() - self._words.text.bounds[:-1]
        self._width = width
        self.shingles = arrays.shingles(self._words.hashes(), width)

    def locate(self, row: int, span: slice) -> tuple[int, int, int]:
        """Return the start byte, exclusive end byte and word count of a span of shingles."""
        first_word = self._words.bounds[row] + span.start
        last_word = self._words.bounds[row] + span.stop + self._width - 2
        offset = self._shift[row]
        return (
            self._words.starts[first_word] + offset,
            self._words.ends[last_word] + offset,
            last_word - first_word + 1,
        )


def _verify_candidate_batch(
    candidates: pa.RecordBatch, criteria: RepeatCriteria
) -> Iterator[tuple]:
    passages = _ExcerptBatch(candidates["excerpt"], candidates["start"], criteria.width)
    sources = _ExcerptBatch(
        candidates["source_excerpt"], candidates["source_start"], criteria.width
    )
    id_pairs = zip(
        candidates["doc_id"].to_pylist(), candidates["source_doc_id"].to_pylist()
    )
    for row, (doc_id, source_id) in enumerate(id_pairs):
        passage = passages.shingles.row(row)
        source = sources.shingles.row(row)
        for start, stop, source_span, similarity in _find_matches(
            passage, source, criteria
        ):
            location = passages.locate(row, slice(start, stop))
            source_location = sources.locate(row, source_span)[:2]
            verbatim = np.array_equal(passage[start:stop], source[source_span])
            yield doc_id, *location, source_id, *source_location, similarity, verbatim


def verify_passages(candidates: DataFrame, criteria: RepeatCriteria) -> DataFrame:
    """Compare each candidate's `excerpt` and `source_excerpt`, and return the confirmed repeats."""
    struct_type = pa.struct(parse_arrow_schema(_PASSAGE_FIELDS))

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["excerpt"], batch["source_excerpt"]):
                passages = pa.array(
                    list(_verify_candidate_batch(batch[chunk], criteria)), struct_type
                )
                yield pa.RecordBatch.from_struct_array(passages)

    return candidates.mapInArrow(verify_batches, _PASSAGE_FIELDS)
