"""Find and remove long passages that are exact or near duplicates of text in an earlier document.

Tokens are word shingles. For each of a few hash functions, a text's passages are grouped into
compact windows by min-hash. Each window is joined only to the first window in the corpus with the
same min-hash, so the number of matches grows linearly rather than quadratically with the number of
copies. A passage is verified where the intervals of enough hash functions overlap for one source.

The first document with a given min-hash may share only that token and mask the true source.
Unresolved segments are therefore searched again with longer shingles, and finally with shingles
that span a whole passage. In that pass, equal tokens are exact duplicates and cannot be masked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, greatest, lit

from rollbook.llm import arrays
from rollbook.llm.compact_windows import generate_compact_windows
from rollbook.llm.corpus import (
    parse_arrow_schema,
    iter_chunk_slices,
    select_id_and_text,
    filter_by_ids,
)
from rollbook.llm.interval_joins import find_quorum_extents, find_candidate_runs
from rollbook.llm.passage_checks import RepeatCriteria, verify_passages
from rollbook.operators.columns import union_all
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import (
    materialize,
    materialize_and_cleanup,
    materialize_with_count,
)

# Byte offsets: the minimum-length passages with this min-hash begin between `start` and
# `last_start`, and the last one ends at `end` (exclusive).
_WINDOW_FIELDS = "min_hash bigint, doc_id bigint, start int, last_start int, end int"
# Prefixes of the position columns: for the passage only, or for both the source and the passage.
_OWN_SIDE, _BOTH_SIDES = ("",), ("source_", "")


class _SearchConfig(NamedTuple):
    """Settings for one search pass, using `width`-word shingles and `n_hashes` hash functions.

    A passage is verified if `min_votes` of its min-hashes match the same source. It advances to the
    next pass if `votes_to_go_on` of them are shared with any other documents.
    """

    width: int
    n_hashes: int
    min_votes: int
    votes_to_go_on: int | None


def _generate_window_columns(
    segments: pa.RecordBatch, config: _SearchConfig, min_words: int
) -> Iterator[dict]:
    words = arrays.split_words(arrays.encode_utf8(segments["text"], lower=True))
    tokens = arrays.shingles(words.hashes(), config.width)
    min_tokens = min_words - config.width + 1
    byte_offsets = segments["offset"].to_numpy() - words.text.bounds[:-1]
    multipliers = arrays.rehash(np.arange(config.n_hashes, dtype=np.uint64), 0) | 1
    for row_idx, start, min_pos, end, min_hash in generate_compact_windows(
        tokens, multipliers, min_tokens
    ):
        word_offset = (words.bounds - tokens.bounds)[row_idx]
        byte_offset = byte_offsets[row_idx]
        first_word = np.maximum(start, min_pos - min_tokens + 1) + word_offset
        last_word = np.minimum(min_pos, end - min_tokens) + word_offset
        yield {
            "min_hash": min_hash.view(np.int64),
            "doc_id": segments["doc_id"].to_numpy()[row_idx],
            "start": words.starts[first_word] + byte_offset,
            "last_start": words.starts[last_word] + byte_offset,
            "end": words.ends[last_word + min_words - 1] + byte_offset,
        }


def _find_shared_windows(
    segments: DataFrame, config: _SearchConfig, min_words: int
) -> DataFrame:
    """Return windows whose min-hash is in several documents, with the lowest id as `source_doc_id`.

    A segment is a slice of a document's `text` starting at byte `offset`. Windows are computed
    twice, which is cheaper than storing them. Both sides of the join read directly from a shuffle,
    so adaptive query execution (AQE) can split a skewed min-hash across tasks.
    """
    schema = parse_arrow_schema(_WINDOW_FIELDS)

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                for columns in _generate_window_columns(
                    batch[chunk], config, min_words
                ):
                    yield pa.RecordBatch.from_pydict(columns, schema)

    windows = segments.mapInArrow(generate_windows, _WINDOW_FIELDS)
    doc_id_ranges = windows.groupBy("min_hash").agg(
        F.min("doc_id").alias("source_doc_id"), F.max("doc_id").alias("last_doc_id")
    )
    sources = materialize(
        doc_id_ranges.where("source_doc_id < last_doc_id").drop("last_doc_id")
    )
    return materialize(windows.join(sources, "min_hash"))


def _match_source_windows(shared_windows: DataFrame) -> DataFrame:
    """Join each later window to the first window with the same min-hash in its source document.

    Source windows are materialized before the join so that AQE can split a skewed min-hash across
    tasks here too, without replicating any of them up front.
    """
    source_windows = shared_windows.where("doc_id = source_doc_id").groupBy("min_hash")
    source_windows = source_windows.agg(
        expr("min((start AS source_start, end AS source_end)) AS place")
    )
    source_windows = materialize(source_windows.select("min_hash", "place.*"))
    later_windows = shared_windows.where("doc_id > source_doc_id")
    return later_windows.join(source_windows, "min_hash").drop("min_hash")


def _add_excerpts(
    runs: DataFrame, prefixes: Sequence[str], segments: DataFrame
) -> DataFrame:
    """Add an `excerpt` column for each prefix, shuffling only the referenced documents."""
    runs = materialize(runs)
    referenced_ids = runs.select(
        explode(array(*(f"{prefix}doc_id" for prefix in prefixes))).alias("doc_id")
    )
    segments = filter_by_ids(segments, referenced_ids.distinct())
    result = runs
    for prefix in prefixes:
        id_col, start_col, end_col = (
            prefix + name for name in ("doc_id", "start", "end")
        )
        texts = segments.withColumnRenamed("doc_id", id_col)
        excerpt_sql = f"string(substr(binary(text), {start_col} - offset + 1, {end_col} - {start_col}))"
        result = (
            lookup(result, texts, id_col, "inner", keys_from=runs)
            .where(f"{start_col} < offset + octet_length(text) AND {end_col} > offset")
            .withColumn(start_col, greatest(start_col, "offset"))
            .withColumn(f"{prefix}excerpt", expr(excerpt_sql))
            .drop("offset", "text")
        )
    return result


def _find_uncovered_windows(
    shared_windows: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return matched windows not yet covered by a passage, plus all their candidate source windows.

    Windows inside a verbatim repeat are excluded, since the repeat's own source represents them.
    """
    covered_ranges = passages.selectExpr(
        "doc_id AS covered", "start AS low", "end AS high", "verbatim"
    )
    is_contained = expr("doc_id = covered AND low <= start AND end <= high")
    flagged = shared_windows.join(covered_ranges, is_contained, "left")
    is_open_sql = "covered IS NULL AND doc_id > source_doc_id AS is_open"
    window_cols = shared_windows.drop("source_doc_id").columns
    flagged = materialize(
        flagged.where("verbatim IS NOT TRUE").selectExpr(*window_cols, is_open_sql)
    )
    unresolved_hashes = materialize(
        flagged.where("is_open").select("min_hash").distinct()
    )
    return (
        flagged.select(window_cols)
        .join(unresolved_hashes, "min_hash", "semi")
        .drop("min_hash")
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another; for identical ranges, keep the earliest source."""
    sort_keys = "start", desc("end"), "source_doc_id", "source_start", "source_end"
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn("reach", F.max("end").over(preceding_rows))
    return with_max_end.where("reach IS NULL OR end > reach").drop("reach")


def _run_passage_searches(
    docs: DataFrame, criteria: RepeatCriteria, configs: Sequence[_SearchConfig]
) -> DataFrame:
    segments = docs.withColumn("offset", lit(0))
    verified_dfs = []
    for config in configs:
        shared_windows = _find_shared_windows(segments, config, criteria.min_words)
        runs = find_candidate_runs(
            _match_source_windows(shared_windows), config.min_votes
        )
        candidates = _add_excerpts(runs, _BOTH_SIDES, segments)
        verified_dfs.append(materialize(verify_passages(candidates, criteria)))
        passages = _drop_nested_passages(union_all(verified_dfs))
        if not config.votes_to_go_on:
            break
        runs = find_quorum_extents(
            _find_uncovered_windows(shared_windows, passages), config.votes_to_go_on
        )
        excerpts = _add_excerpts(runs, _OWN_SIDE, segments).select(
            "doc_id", "excerpt", "start"
        )
        segments, n_segments = materialize_with_count(
            excerpts.toDF("doc_id", "text", "offset")
        )
        if not n_segments:
            break
    return passages


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: float = 0.8,
    width: int = 5,
    n_hashes: int = 5,
    min_votes: int = 2,
) -> DataFrame:
    """Return one row per passage of at least `min_words` repeated from a document with a lower id.

    The columns are `doc_id`, `start`, `end`, `n_words`, `source_doc_id`, `source_start`,
    `source_end`, `similarity` and `verbatim`. Positions are zero-based, end-exclusive UTF-8 byte
    offsets. Passages may overlap but are never nested. `similarity` is the exact Jaccard similarity
    of the `width`-word shingles, with A-Z lower-cased, and `verbatim` means that all words match.

    Every run of `min_words` that appears verbatim in an earlier document is covered, regardless of
    the rest of the corpus. An edited passage needs `min_votes` matching min-hashes. With the
    defaults, the miss rate is 1 in 150 for minimum-length passages at the threshold, and lower for
    longer or more similar ones. An earlier document that contains most of a short edited passage
    masks the match about 30% of the time.

    Texts of any length are searched in full. Null, empty and short texts, rows with a null id, and
    empty tables produce no rows. Rows that share an id are treated as one document, which is never
    matched against itself. Other columns are ignored.
    """
    if not (0 < width <= min_words and 0 < min_votes <= n_hashes):
        raise ValueError("need 0 < width <= min_words and 0 < min_votes <= n_hashes")
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    configs = [
        _SearchConfig(width, n_hashes, min_votes, votes_to_go_on=min_votes),
        # Shingles this long rarely match by chance, even in a very large corpus. The final pass
        # can only add verbatim repeats, which share all their min-hashes.
        _SearchConfig(
            max(width, min_words // 4), n_hashes, min_votes=1, votes_to_go_on=n_hashes
        ),
        _SearchConfig(min_words, n_hashes=1, min_votes=1, votes_to_go_on=None),
    ]
    docs = select_id_and_text(docs).where("doc_id IS NOT NULL")
    run_searches = partial(
        _run_passage_searches,
        docs,
        RepeatCriteria(min_words, width, similarity),
        configs,
    )
    return materialize_and_cleanup(docs.sparkSession, run_searches)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove `passages` from the texts with matching ids, keeping all rows and columns."""
    ranges_by_doc = passages.groupBy("doc_id").agg(
        expr("sort_array(collect_set((start, end))) AS cuts")
    )
    rows = docs.selectExpr("doc_id", "binary(text) AS bytes", "struct(*) AS row")
    remove_ranges_sql = """
        aggregate(
            cuts,
            (X'' AS kept, 0L AS done),
            (so_far, cut) -> (
                so_far.kept || substr(bytes, so_far.done + 1, cut.start - so_far.done) AS kept,
                greatest(so_far.done, cut.end) AS done
            ),
            so_far -> make_valid_utf8(string(so_far.kept || substr(bytes, so_far.done + 1)))
        )
    """
    cleaned_text = expr(f"if(cuts IS NULL, row.text, {remove_ranges_sql})")
    joined = lookup(rows, materialize(ranges_by_doc), "doc_id")
    return joined.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")
