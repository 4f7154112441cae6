"""Test compact windows against brute-force enumeration and repeat detection on synthetic text."""

import re
from collections import defaultdict

import numpy as np
import pytest

from rollbook.llm import arrays, queries
from rollbook.llm.arrays import RaggedArray
from rollbook.llm.compact_windows import generate_compact_windows
from rollbook.llm.interval_joins import find_quorum_extents
from rollbook.llm.repeated_passages import find_repeated_passages, remove_passages
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    collect_ids_and_texts,
    generate_text,
    shingles,
    words,
)
from tests.support.bulk import in_bulk
from tests.support.spark import settings
from tests.support.tables import to_multiset, read_rows


def slice_bytes(text, start, end):
    return text.encode()[start:end].decode()


def assert_no_false_positives(passages, texts):
    for row in passages:
        passage_words = words(slice_bytes(texts[row.doc_id], row.start, row.end))
        source_words = words(
            slice_bytes(texts[row.source_doc_id], row.source_start, row.source_end)
        )
        passage_shingles = set(shingles(passage_words, 5))
        source_shingles = set(shingles(source_words, 5))
        assert (
            row.source_doc_id < row.doc_id and row.n_words == len(passage_words) >= 50
        )
        assert (
            row.similarity
            == len(passage_shingles & source_shingles)
            / len(passage_shingles | source_shingles)
            >= 0.8
        )
        assert row.verbatim == (passage_words == source_words)


def assert_all_verbatim_runs_are_covered(passages, texts):
    spans = defaultdict(list)
    seen = set()
    n_repeats = 0
    for row in passages:
        spans[row.doc_id].append(range(row.start, row.end))
    for doc_id, text in sorted(texts.items()):
        word_offsets = [word.start() for word in re.finditer(rb"\S+", text.encode())]
        run_hashes = list(map(hash, shingles(words(text), 50)))
        for first, last, run_hash in zip(word_offsets, word_offsets[49:], run_hashes):
            if run_hash in seen:
                n_repeats += 1
                assert any(first in span and last in span for span in spans[doc_id])
        seen.update(run_hashes)
    assert n_repeats


@pytest.mark.parametrize("n_values", [3, 10**6])
def test_each_long_passage_maps_to_exactly_one_window_with_its_min_hash(n_values):
    sizes = np.array([0, 9, 10, 80, 3, 41])
    rng = np.random.default_rng(n_values)
    values = arrays.rehash(rng.integers(n_values, size=sizes.sum(), dtype=np.uint64), 0)
    tokens = RaggedArray(values, arrays.sizes_to_bounds(sizes))
    hashes = values * arrays.GOLDEN_RATIO_64
    _, (doc_indices, start, min_pos, end, min_hash) = generate_compact_windows(
        tokens, [1, arrays.GOLDEN_RATIO_64], 10
    )
    for doc_index, (low, high) in enumerate(zip(tokens.bounds, tokens.bounds[1:])):
        for span_start in range(low, high):
            for span_end in range(span_start + 10, high + 1):
                (window,) = np.flatnonzero(
                    (start <= span_start)
                    & (span_start <= min_pos)
                    & (min_pos < span_end)
                    & (span_end <= end)
                )
                assert (doc_indices[window], min_hash[window]) == (
                    doc_index,
                    hashes[span_start:span_end].min(),
                )


@pytest.mark.parametrize("min_votes", [1, 3])
def test_sweep_line_finds_positions_covered_by_enough_intervals(spark, min_votes):
    samples = (
        np.random.default_rng(0).integers([-2, 0, 0], [3, 600, 15], (300, 3)).tolist()
    )
    rows = [(doc_id, start, start + n, start + n + 5) for doc_id, start, n in samples]
    votes = to_multiset(
        (doc_id, pos)
        for doc_id, start, last, _ in rows
        for pos in range(start, last + 1)
    )
    quorum_positions = [position for position, n in votes.items() if n >= min_votes]
    windows_df = spark.createDataFrame(
        rows, "doc_id bigint, start int, last_start int, end int"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        extents = find_quorum_extents(windows_df, min_votes).collect()
    covered = to_multiset(
        (doc_id, pos) for doc_id, start, end in extents for pos in range(start, end)
    )
    assert covered == to_multiset(
        {
            (doc_id, pos + offset)
            for doc_id, pos in quorum_positions
            for offset in range(5)
        }
    )


def test_detects_exact_and_edited_passages_and_ignores_short_ones(spark):
    min_length_text = generate_text(1, 50)
    long_text = generate_text(2, 200)
    short_text = generate_text(3, 49)
    texts = {
        0: f"{generate_text(4, 30)} {min_length_text} {generate_text(5, 60)} {long_text} {generate_text(6, 60)} {short_text}"
    }
    texts |= {
        n: f"{generate_text(n, n)} a{n} {min_length_text} b{n} {generate_text(-n * 7, 20)}"
        for n in range(10, 70)
    }
    texts[100] = (
        f"{generate_text(100, 80)} {replace_words(long_text, 60, 130)} {generate_text(101, 80)}"
    )
    texts[102] = (
        f"{generate_text(102, 80)} {replace_words(long_text, *range(0, 200, 12))}"
    )
    texts[103] = (
        f"{generate_text(103, 80)} {short_text} {generate_text(104, 70)} {generate_text(104, 70)}"
    )
    texts[105] = f"{long_text} {min_length_text}"
    passages = find_repeated_passages(
        create_documents_df(spark, list(texts.items()))
    ).collect()
    assert_no_false_positives(passages, texts)
    actual = {
        (row.doc_id, slice_bytes(texts[row.doc_id], row.start, row.end))
        for row in passages
    }
    expected = {(n, min_length_text) for n in range(10, 70)} | {
        (100, replace_words(long_text, 60, 130))
    }
    assert {passage for passage in actual if passage[0] != 105} == expected
    covered = {
        n for row in passages if row.doc_id == 105 for n in range(row.start, row.end)
    }
    assert len(covered) >= 0.95 * len(texts[105].encode())


def test_detects_short_passage_with_edit_near_end(spark):
    texts = {n: generate_text(n, 55) for n in range(45, 50)}
    texts |= {100 + n: replace_words(text, n) for n, text in texts.items()}
    passages = find_repeated_passages(
        create_documents_df(spark, list(texts.items()))
    ).collect()
    assert_no_false_positives(passages, texts)
    assert {row.doc_id for row in passages} == set(range(145, 150))


def test_partial_matches_in_earlier_documents_do_not_mask_repeats(spark):
    def build_fragment_texts(text, length):
        runs = shingles(text.split(), length)
        return [
            " ".join([generate_text(500 + n, 30), *r, generate_text(700 + n, 30)])
            for n, r in enumerate(runs)
        ]

    exact_source = generate_text(1, 55)
    edited_source = generate_text(2, 120)
    fragment_texts = [
        *build_fragment_texts(exact_source, 30),
        *build_fragment_texts(edited_source, 7),
    ]
    texts = dict(enumerate(fragment_texts))
    for n in (1000, 1001, 1002):
        texts[n] = (
            f"{generate_text(n, 70)} a{n} {exact_source} b{n} {generate_text(n + 10, 70)}"
        )
    texts |= {
        2000: f"{generate_text(2000, 60)} {edited_source}",
        2001: replace_words(edited_source, 40, 80),
    }
    passages = find_repeated_passages(
        create_documents_df(spark, list(texts.items()))
    ).collect()
    assert_no_false_positives(passages, texts)
    assert_all_verbatim_runs_are_covered(passages, texts)
    later_matches = {
        (row.doc_id, row.source_doc_id, row.n_words)
        for row in passages
        if row.doc_id >= 1000
    }
    assert later_matches == {(1001, 1000, 55), (1002, 1000, 55), (2001, 2000, 120)}


def test_removes_only_repeated_passages_from_edge_cases(spark):
    tail = " ".join(LONG_TEXT.split()[-60:])
    repetitive_text = " ".join(["ha"] * 3000)
    extra_rows = [
        (2**62 + 1, f"é {tail} ü"),
        (20, repetitive_text),
        (21, repetitive_text),
        (21, repetitive_text),
    ]
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *extra_rows, (22, generate_text(8, 60))]
    )
    passages_df = find_repeated_passages(docs_df)
    assert {(row.doc_id, row.source_doc_id) for row in passages_df.collect()} == {
        (2**62 + 1, 2**62),
        (21, 20),
    }
    deduplicated_rows = [
        (2**62 + 1, "é  ü"),
        (20, repetitive_text),
        (21, ""),
        (21, ""),
        (22, generate_text(8, 60)),
    ]
    assert to_multiset(
        collect_ids_and_texts(remove_passages(docs_df, passages_df), docs_df)
    ) == to_multiset(EDGE_CASE_ROWS + deduplicated_rows)


def test_frequent_passage_is_matched_without_salting_source_windows(spark):
    text = generate_text(3, 60)
    docs_df = create_documents_df(spark, [(n, text) for n in range(600)])
    with in_bulk(spark) as shuffles:
        passages_df = find_repeated_passages(docs_df).select(
            "doc_id", "source_doc_id", "n_words"
        )
    assert to_multiset(passages_df) == to_multiset([(n, 0, 60) for n in range(1, 600)])
    window_shuffles = [columns for columns in shuffles if "min_hash" in columns]
    assert window_shuffles and not any(
        "_salt" in columns for columns in window_shuffles
    )


def test_overlapping_passages_are_removed_once(spark):
    spans = [(1, 1, 4), (1, 2, 3), (1, 3, 6), (1, 8, 9)]
    passages_df = spark.createDataFrame(
        spans, "doc_id bigint, start bigint, end bigint"
    )
    assert (
        remove_passages(create_documents_df(spark, [(1, "0123456789")]), passages_df)
        .first()
        .text
        == "0679"
    )


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(create_documents_df(spark, [])).count() == 0


def test_job_covers_every_repeated_fifty_word_run(spark, medium_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_data, "documents")}
    passages = queries.repeated_passages(spark, medium_data).collect()
    assert_no_false_positives(passages, texts)
    assert_all_verbatim_runs_are_covered(passages, texts)
