"""Test SuperMinHash and near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from rollbook.llm import arrays, queries, superminhash, tiling
from rollbook.llm.arrays import RaggedArray
from rollbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from rollbook.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    collect_ids_and_texts,
    generate_text,
    run_sql,
    shingles,
    words,
)
from tests.support.spark import NO_BROADCAST, settings
from tests.support.tables import to_multiset


def to_ragged_array(sets):
    return RaggedArray(
        np.concatenate(sets), arrays.sizes_to_bounds(np.array(list(map(len, sets))))
    )


def brute_force_clusters(rows, shingle_size, threshold_percent):
    tokens = [(doc_id, words(text)) for doc_id, text in rows]
    shingle_sets = [
        (n, set(shingles(w, min(shingle_size, len(w)))) if w else set())
        for n, w in tokens
    ]
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, first), (b, second) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        n_common = len(first & second)
        if 100 * n_common >= threshold_percent * (len(first) + len(second) - n_common):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: low if root == high else root
                for doc_id, root in cluster_ids.items()
            }
    return to_multiset(
        (n, len(doc_shingles), cluster_ids[n], cluster_ids[n] == n)
        for n, doc_shingles in shingle_sets
    )


def test_early_termination_matches_full_permutation_signature():
    n_slots, rng = 16, np.random.default_rng(0)
    sets = [
        rng.integers(2**64, size=size, dtype=np.uint64) for size in (1, 0, 3, 20, 200)
    ]
    for elements, signature in zip(
        sets, superminhash.compute_signatures(to_ragged_array(sets), n_slots)
    ):
        expected = [2**64 - 1] * n_slots
        for hashes in zip(
            *(arrays.rehash(elements, rank).tolist() for rank in range(n_slots))
        ):
            slots = list(range(n_slots))
            for rank, bits in enumerate(hashes):
                swap_index = rank + ((bits >> 32) * (n_slots - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(
                    expected[slots[rank]], rank << 32 | bits % 2**32
                )
        assert signature.tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    n_slots, rng = 128, np.random.default_rng(1)
    unions = rng.integers(2**64, size=(2000, 40), dtype=np.uint64)
    overlapping_sets = unions[:, :30], unions[:, 10:]
    first, second = (
        superminhash.compute_signatures(to_ragged_array(sets), n_slots)
        for sets in overlapping_sets
    )
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / n_slots


@pytest.mark.parametrize("tile_bytes", [1 << 21, 12_000])
def test_clusters_near_threshold_match_brute_force_for_any_tile_size(spark, tile_bytes):
    rng = random.Random(2)
    base = generate_text(1, 150)
    other = generate_text(2, 150)
    texts = [
        replace_words(base, *rng.sample(range(150), rng.randint(1, 5)), tag=n)
        for n in range(70)
    ]
    # The texts in each pair match only each other, although they share buckets with all variants of `base`.
    for n in range(10):
        positions = rng.sample(range(150), 6)
        texts += replace_words(base, *positions, tag=f"p{n}"), replace_words(
            base, *positions[1:], tag=f"p{n}"
        )
    texts += [replace_words(other, *range(0, 15 * step, 5)) for step in range(10)] + [
        generate_text(3, 40)
    ] * 50
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), 3, 85, tile_bytes=tile_bytes
    )
    assert to_multiset(groups_df) == brute_force_clusters(rows, 3, 85)


def test_large_cluster_and_shared_boilerplate_need_few_exhaustive_tile_assignments(
    spark, monkeypatch
):
    assignment_counts = []
    original_assign = tiling.exhaustive_seats

    def assign_and_count(members, tile_bytes):
        assignments_df = original_assign(members, tile_bytes)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(tiling, "exhaustive_seats", assign_and_count)
    base = generate_text(1, 150)
    boilerplate = generate_text(2, 100)
    texts = [replace_words(base, n % 150, tag=n) for n in range(300)]
    texts += [f"{boilerplate} {generate_text(n, 30)}" for n in range(10, 310)]
    rows = list(enumerate([*texts, replace_words(texts[-1], 115)]))
    with settings(spark, NO_BROADCAST):
        groups_df = near_duplicate_groups(
            create_documents_df(spark, rows), 3, 85, tile_bytes=60_000
        )
    assert to_multiset(groups_df) == brute_force_clusters(rows, 3, 85)
    assert sum(assignment_counts) < 50


def test_edge_cases_and_pairs_exactly_at_threshold_match_brute_force(spark):
    base_words = generate_text(9, 24).split()
    rows = [
        (20, " ".join(base_words)),
        (21, " ".join(base_words[:20])),
        (22, " ".join(base_words[5:])),
    ]
    rows += [
        (23, "ONE"),
        (24, "one one"),
        (25, "été"),
        (26, "ÉTÉ"),
        (27, generate_text(8, 60)),
    ]
    rows += [
        (28, replace_words(LONG_TEXT, 7, 100_000)),
        (29, LONG_TEXT[: len(LONG_TEXT) // 2]),
        *EDGE_CASE_ROWS,
    ]
    expected = brute_force_clusters(rows, 5, 80)
    assert {(21, 16, 20, False), (22, 15, 22, True), (23, 1, 4, False)} <= set(expected)
    assert (
        to_multiset(near_duplicate_groups(create_documents_df(spark, rows))) == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    expected = [(3, text), (5, None), (6, ""), (7, generate_text(7, 9)), (None, text)]
    duplicates = [(3, text), (4, replace_words(text, 50)), (5, None), (7, None)]
    docs_df = create_documents_df(spark, duplicates + expected)
    assert to_multiset(
        collect_ids_and_texts(drop_near_duplicates(docs_df), docs_df)
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_job_matches_all_pairs_sql_reference(spark, medium_data):
    columns, expected = run_sql(medium_data, NEAR_DUPLICATE_GROUPS)
    groups_df = queries.near_duplicates(spark, medium_data)
    assert (groups_df.columns, to_multiset(groups_df)) == (
        columns,
        to_multiset(expected),
    )
