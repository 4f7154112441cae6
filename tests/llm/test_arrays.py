"""Test vectorized text processing against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import arrays, corpus
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_ids_and_texts,
    shingles,
    words,
)
from tests.support.spark import NO_BROADCAST
from tests.support.spark import settings as session_settings
from tests.support.tables import to_multiset

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "\x00", " ", " ", "\n", "abcdefgh", "😀"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    hashes = arrays.split_words(arrays.encode_utf8(column)).hashes()
    expected_words = [words(text, lower=False) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, expected_words))
    pairs = set(zip(sum(expected_words, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_intersections_match_reference(texts, width):
    shingle_sets = arrays.build_shingle_sets(pa.array(texts, pa.large_string()), width)
    expected_sets = [
        set(shingles(w, min(width, len(w)))) if w else set() for w in map(words, texts)
    ]
    for index, expected in enumerate(expected_sets):
        assert len(shingle_sets.row(index)) == len(expected)
        assert len(np.intersect1d(shingle_sets.row(0), shingle_sets.row(index))) == len(
            expected_sets[0] & expected
        )


def test_select_frequent_keys_respects_limit(spark):
    counts_df = spark.createDataFrame(
        list(enumerate([1, 1, 2, 3, 3, 8])), "key bigint, n bigint"
    )
    selected = [
        sorted(n for _, n in corpus.select_frequent_keys(counts_df, limit).collect())
        for limit in (0, 3, 4, 6)
    ]
    assert selected == [[], [8], [2, 3, 3, 8], [1, 1, 2, 3, 3, 8]]


def test_filter_by_ids_above_broadcast_threshold(spark, monkeypatch):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    ids_df = spark.createDataFrame([(6,), (6,), (1,), (None,)], "doc_id bigint")
    monkeypatch.setattr(corpus, "_BROADCAST_IDS", 0)
    with session_settings(spark, NO_BROADCAST):
        for how, keep_matches in (("semi", True), ("anti", False)):
            selected = collect_ids_and_texts(
                corpus.filter_by_ids(docs_df, ids_df, how), docs_df
            )
            assert to_multiset(selected) == to_multiset(
                row for row in EDGE_CASE_ROWS if (row[0] in (1, 6)) == keep_matches
            )
