"""Test token chunks against the reference tokenizer and sequence packing against its bounds."""

import math
import random
import zlib
from itertools import chain, combinations, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import queries, tokens
from rollbook.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve_by_swaps,
    pack_pieces,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_contiguous_packing,
    create_documents_df,
    reference_chunks,
    get_tokenizer_path,
)
from tests.support.tables import to_multiset, read_rows


def subset_sums(items):
    return {sum(subset) for n in range(3) for subset in combinations(items, n)}


def test_swaps_use_one_bin_fewer_than_best_fit():
    bins = best_fit_decreasing([5, 4, 3, 3, 3, 2], 10)
    assert len(bins) == 3
    assert sorted(map(sorted, improve_by_swaps(bins, 10))) == [[2, 3, 5], [3, 3, 4]]


def test_swaps_at_least_halve_optimality_gap_on_exact_fit_triples():
    rng = random.Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(200)]
    bins = best_fit_decreasing(
        [n for a, b in pairs for n in (a, b, 1000 - a - b)], 1000
    )
    assert len(improve_by_swaps(bins, 1000)) - 200 <= (len(bins) - 200) / 2


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_local_search_preserves_items_and_reaches_local_optimum(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = improve_by_swaps(initial_bins, 30)
    assert sorted(chain(*bins)) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in bins) and len(bins) <= len(
        initial_bins
    )
    if len(bins) > math.ceil(sum(lengths) / 30):
        for target, source in permutations(bins, 2):
            gains = {
                added - removed
                for added in subset_sums(source)
                for removed in subset_sums(target)
            }
            assert not any(g > 0 and sum(source) < sum(target) + g <= 30 for g in gains)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_cases_round_trip_through_packed_sequences(spark, name, by_word):
    rows = [
        *EDGE_CASE_ROWS,
        (30, "It's <|endoftext|>ΟΔΟΣ \u0301a \u00a0 'll"),
        (31, "a " * 63),
    ]
    rows += [(32, "a " * 64), *[(33, "tie")] * 200]
    docs_df = create_documents_df(spark, rows)
    chunks_df = tokens.tokenize_into_pieces(
        docs_df, get_tokenizer_path(name), 64, 7, by_word=by_word
    )
    name_collision_df = chunks_df.selectExpr(
        "*", "1 AS row", "2 AS number", "3 AS group", "4 AS offset"
    )
    packed_df = pack_pieces(name_collision_df, 64, group_size=1000)
    packed_rows = packed_df.collect()
    assert_contiguous_packing(packed_rows, 64)
    assert {(row.row, row.number, row.group) for row in packed_rows} == {(1, 2, 3)}

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    unpacked_chunks = (
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_rows
    )
    assert to_multiset(unpacked_chunks) == to_multiset(
        reference_chunks(rows, name, 64, 7)
    )


def test_underfull_sequences_are_merged_across_groups(spark):
    chunks_df = spark.range(6000, numPartitions=2).selectExpr(
        "*", "pmod(hash(id), 60) + 1 AS length"
    )
    packed_rows = pack_pieces(chunks_df, 128, group_size=100).collect()
    assert to_multiset(row[:2] for row in packed_rows) == to_multiset(chunks_df)
    assert_contiguous_packing(packed_rows, 128)
    lower_bound = math.ceil(sum(row.length for row in packed_rows) / 128)
    assert len({row.sequence_id for row in packed_rows}) <= lower_bound + 1


def test_packing_terminates_when_no_chunks_fit_together(spark):
    packed_df = pack_pieces(
        spark.range(300).selectExpr("65 AS length"), 128, group_size=50
    )
    assert packed_df.select("sequence_id").distinct().count() == 300


def test_word_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 100)
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 200)
    chunks = queries.build_training_pieces(
        create_documents_df(spark, EDGE_CASE_ROWS[:-2] * 3)
    ).collect()
    expected = reference_chunks(
        EDGE_CASE_ROWS[:-2] * 3, queries.TOKENIZER_FILE, 2048, 0
    )
    assert to_multiset((*row[:4], bytes(row.ids)) for row in chunks) == to_multiset(
        expected
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            queries.build_training_pieces(create_documents_df(spark, [])), 2048
        ).count()
        == 0
    )


def test_job_packs_all_tokens_within_one_sequence_of_lower_bound(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")]
    chunks = reference_chunks(rows, queries.TOKENIZER_FILE, 2048, 0)
    packed_rows = queries.packed_sequences(spark, medium_data).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    )
    assert_contiguous_packing(packed_rows, 2048)
    lower_bound = math.ceil(sum(row.length for row in packed_rows) / 2048)
    assert len({row.sequence_id for row in packed_rows}) <= lower_bound + 1
