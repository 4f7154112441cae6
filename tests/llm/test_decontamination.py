"""Test SimHash windows, the Hamming join and leak detection against brute-force references."""

import random
import re

import pytest

from rollbook.llm import decontamination, queries
from rollbook.llm.decontamination import drop_contaminated, find_leaks
from rollbook.llm.queries_sql import VERBATIM_LEAKS
from rollbook.llm.simhash import compute_window_fingerprints, explode_block_keys
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    collect_ids_and_texts,
    generate_text,
    run_sql,
)
from tests.support.spark import settings
from tests.support.tables import to_multiset

# The JVM does not JIT-compile methods with more bytes of bytecode than this.
HUGE_METHOD_LIMIT = 8000


def signed(bits):
    return bits - (bits >> 63 << 64)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").selectExpr(
        "*", "1 AS item"
    )


def test_fingerprints_match_bitwise_majority_vote(spark):
    rng, sizes = random.Random(1), [1, 4, 11, 127]
    features = [rng.getrandbits(64) for _ in range(140)] + [2**64 - 1] * 130

    def compute_simhash(window):
        bit_counts = (
            sum(feature >> bit & 1 for feature in window) for bit in range(64)
        )
        return sum((2 * n > len(window)) << bit for bit, n in enumerate(bit_counts))

    features_df = spark.createDataFrame(
        [(list(map(signed, features)),), ([],)], "features array<bigint>"
    )
    assert to_multiset(
        compute_window_fingerprints(features_df, sizes, stride=3)
    ) == to_multiset(
        (start, size, signed(compute_simhash(features[start : start + size])))
        for size in sizes
        for start in range(0, len(features) - size + 1, 3)
    )


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_fingerprints_within_hamming_radius_share_block_key(spark, radius):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = [0] + [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(300)
    ]
    rows = [
        (n, 7, signed(base_fingerprint ^ mask)) for n, mask in enumerate(flip_masks)
    ]
    windows_df = spark.createDataFrame(rows, "n int, size int, fingerprint long")
    keyed_rows = explode_block_keys(windows_df, radius).collect()
    base_keys = {row.block_key for row in keyed_rows if row.n == 0}
    assert {row.n for row in keyed_rows if row.block_key in base_keys} == set(
        range(len(flip_masks))
    )


@pytest.mark.parametrize("rows_per_scan", [10**6, 1500])
def test_finds_copies_across_lengths_and_offsets(spark, monkeypatch, rows_per_scan):
    monkeypatch.setattr(decontamination, "_INDEX_ROWS_PER_SCAN", rows_per_scan)
    items = [
        (length, generate_text(length, length))
        for length in (5, 6, 8, 10, 14, 19, 25, 33, 44, 150)
    ]
    rows = [
        (
            10 * length + offset,
            "pad " * offset + text.upper().replace(".", " ;") + " end" * (offset % 2),
        )
        for length, text in items
        for offset in range(4)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert to_multiset(leaks_df) == to_multiset(
        (doc_id, doc_id // 10, doc_id % 10, 1.0) for doc_id, _ in rows
    )


def test_finds_single_edit_copies_iff_similarity_meets_threshold(spark):
    items = [(n, generate_text(n, n)) for n in (16, 30, 57)]
    rows = []
    expected = {}
    for length, text in items:
        for position in range(length):
            rows.append(
                (
                    100 * length + position,
                    f"{generate_text(1000 + position, 9)} {replace_words(text, position)}",
                )
            )
            changed_shingles = sum(
                0 <= position - start < 5 for start in range(length - 4)
            )
            if (similarity := 1 - changed_shingles / (length - 4)) >= 0.8:
                expected[rows[-1][0]] = similarity
    leaks_df = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert dict(leaks_df.select("doc_id", "similarity").collect()) == pytest.approx(
        expected
    )


def test_finds_copies_with_max_allowed_evenly_spaced_edits(spark):
    items, rows = [(n, generate_text(n, (57, 90, 150)[n % 3])) for n in range(30)], []
    for item_id, text in items:
        tokens = text.split()
        for shingles_per_edit, edit_template in ((5, "other"), (4, "added {}")):
            n_edits = (len(tokens) - 4) // 5 // shingles_per_edit
            positions = {len(tokens) * (n + 1) // (n_edits + 1) for n in range(n_edits)}
            edited_text = " ".join(
                edit_template.format(w) if n in positions else w
                for n, w in enumerate(tokens)
            )
            rows += [
                (
                    100 * item_id + 10 * shingles_per_edit + offset,
                    "pad " * offset + edited_text,
                )
                for offset in range(3)
            ]
    leaks = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert len(leaks) == len(rows)
    assert {row[:2] for row in leaks} == {(doc_id, doc_id // 100) for doc_id, _ in rows}


def test_shared_boilerplate_is_not_a_leak(spark):
    template = generate_text(1, 45)
    items = [(n, f"{template} {generate_text(n, 8)}") for n in range(10, 30)]
    rows = [(1, f"{template} {generate_text(2, 8)}"), (2, items[3][1])]
    leaks_df = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert [row[:2] for row in leaks_df.collect()] == [(2, 13)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(50, 20)
    benchmark_df = create_benchmark_df(
        spark, [(None, item), (1, item), (1, item), (2, None), (3, ""), (4, "One")]
    )
    contaminated_rows = [
        (None, item),
        (6, f"{item} {item}"),
        (6, f"{item} {item}"),
        (30, f"{LONG_TEXT} {item}"),
    ]
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    leak_offsets = [(None, 0), (6, 0), (30, len(LONG_TEXT.split()))]
    expected = (
        (doc_id, item_id, offset, 1.0)
        for doc_id, offset in leak_offsets
        for item_id in (None, 1)
    )
    assert to_multiset(find_leaks(docs_df, benchmark_df)) == to_multiset(expected)
    assert to_multiset(
        collect_ids_and_texts(drop_contaminated(docs_df, benchmark_df), docs_df)
    ) == to_multiset(EDGE_CASE_ROWS)


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_leaks(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_job_finds_all_verbatim_leaks_with_few_extra_matches(spark, medium_data):
    verbatim = set(run_sql(medium_data, VERBATIM_LEAKS)[1])
    detected = {
        row[:2] for row in queries.benchmark_leaks(spark, medium_data).collect()
    }
    assert verbatim and verbatim <= detected and len(detected) <= 1.1 * len(verbatim)


def test_corpus_scan_is_jit_compilable_and_has_no_python_udfs(
    spark, small_data, capsys
):
    items = decontamination._prepare_benchmark_items(
        create_benchmark_df(spark, [(n, generate_text(n, n)) for n in range(5, 50)])
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        docs_df = queries.read_table(spark, small_data, "documents")
        decontamination._find_candidate_passages(docs_df, items, radius=3).explain(
            "codegen"
        )
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|InArrow|SortMergeJoin", plan
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < HUGE_METHOD_LIMIT
    )
