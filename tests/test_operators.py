"""Tests for operators that must stay correct and keep partitions balanced under key skew."""

import random
from collections import Counter
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from rollbook.operators import similarity
from rollbook.operators.dedup import dedup_first
from rollbook.operators.graphs import connected_components, topological_levels
from rollbook.operators.joins import lookup, upsert
from rollbook.operators.navigation import paged_children
from rollbook.operators.ordered import with_running_min_max, with_sequence
from tests.support.spark import NO_BROADCAST, settings
from tests.support.tables import to_multiset

NO_BROADCAST_NO_AQE = NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(0, 9000, numPartitions=4).selectExpr("id", key_expr)


def max_partition_fraction(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_keys(spark, skewed, how):
    lookup_df = spark.range(1, 4000, 2).selectExpr("id AS key", "-id AS found")
    with settings(spark, NO_BROADCAST_NO_AQE):
        salted_df = lookup(skewed, lookup_df, "key", how)
        plain_df = skewed.join(lookup_df, "key", how)
        assert to_multiset(salted_df) == to_multiset(plain_df)
        assert (
            max_partition_fraction(salted_df)
            < 0.2
            < 0.33
            < max_partition_fraction(plain_df)
        )


def test_lookup_broadcasts_only_below_threshold(spark, skewed, capsys):
    lookup_df = spark.range(1000).withColumnRenamed("id", "key")
    for threshold, is_broadcast in (("1m", True), ("1k", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            lookup(skewed, lookup_df, "key").explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_upsert_overwrites_with_nulls_and_keeps_unsupplied_columns(spark):
    existing_df = spark.sql("VALUES ('a', 1, 'note'), ('b', 2, NULL)").toDF(
        "key", "value", "note"
    )
    incoming_df = spark.sql("VALUES ('a', NULL), ('A', 3)").toDF("key", "value")
    expected = [("a", None, "note"), ("b", 2, None), ("A", 3, None)]
    assert to_multiset(upsert(existing_df, incoming_df, "key")) == to_multiset(expected)


def test_dedup_first_can_be_applied_incrementally(skewed):
    batches = [
        dedup_first(skewed.where(f"id {op} 4000"), ["key"], ["id"])
        for op in ("<", ">=")
    ]
    merged_df = dedup_first(batches[1].union(batches[0]), ["key"], ["id"])
    assert to_multiset(merged_df) == to_multiset(dedup_first(skewed, ["key"], ["id"]))
    assert merged_df.where("key = 7").collect() == [(7, 0, 3000)]


@pytest.mark.parametrize("ahead", [False, True])
def test_running_min_max_matches_window_functions(skewed, ahead):
    df = skewed.dropna()
    value = when(col("id") % 5 > 0, F.hash("id"))
    window = Window.partitionBy("key").orderBy(desc("id") if ahead else "id")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select("id", F.min(value).over(window), F.max(value).over(window))

    ordered_df = with_sequence(df, ["id"])
    aggregates = {"least": {"a": value}, "greatest": {"b": value}}
    actual_df = with_running_min_max(ordered_df, ["key"], ahead=ahead, **aggregates)
    assert to_multiset(actual_df.select("id", "a", "b")) == to_multiset(expected_df)
    assert ordered_df.select("slice").distinct().count() == 8


def test_paged_children_returns_each_child_once_in_bounded_pages(spark, skewed):
    parents_df = spark.sql("VALUES 4L, 5L, 7L").toDF("parent")
    pages = paged_children(
        parents_df, "parent", skewed, "key", col("id"), page_size=100
    ).collect()
    children = Counter(
        (page.parent, child) for page in pages for child in page.children
    )
    assert children == to_multiset(skewed.where("key IN (4, 7)").select("key", "id"))
    assert {(page.parent, page.n_children) for page in pages} == {
        (4, 1),
        (5, 0),
        (7, 3001),
    }
    assert max(len(page.children) for page in pages) < 150


def test_connected_components_of_long_path_star_and_cycle(spark):
    edges = [(n, n + 1) for n in range(499)] + [(1500, n) for n in range(1000, 1500)]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    nodes_by_component = {}
    labels_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    for node, component in labels_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [range(500), range(1000, 1501), range(2000, 2003), [3000]]
    assert sorted(map(sorted, nodes_by_component.values())) == list(map(list, expected))


@pytest.mark.parametrize("length", [3, 4, 8])
def test_topological_levels_of_chain_fork_blocked_node_and_cycle(spark, length):
    chain = [
        (f"c{n}", f"c{n + 1}" if n < length else None, True, n)
        for n in range(1, length + 1)
    ]
    others = [
        ("fork", "c3", True, 1),
        ("stuck", "x", False, None),
        ("x", None, True, None),
    ]
    cycle = [
        ("o1", "o2", True, None),
        ("o2", "o1", True, None),
        ("into", "o1", True, 1),
    ]
    nodes_df = spark.createDataFrame(
        chain + others + cycle, ["node", "next", "can_go", "expected"]
    )
    assert to_multiset(topological_levels(nodes_df)) == to_multiset(
        nodes_df.select("node", "expected")
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def generate_similar_texts(spark, seed):
    rng = random.Random(seed)
    suffixes = ("".join(rng.choices("aé😀", k=rng.randint(0, 7))) for _ in range(200))
    texts = sorted(
        sorted({rng.choice(["", "common "]) + suffix for suffix in suffixes}), key=len
    )
    rows = [(text,) for text in [*texts, *texts[:9], None]]
    return texts, spark.createDataFrame(rows, "text string")


@pytest.mark.parametrize("bucket_size", [6, 1000])
def test_edit_distance_self_join_matches_brute_force(spark, monkeypatch, bucket_size):
    monkeypatch.setattr(similarity, "BUCKET_SIZE", bucket_size)
    texts, df = generate_similar_texts(spark, seed=1)
    pairs = (
        (a, b, edit_distance(a, b)) for a, b in combinations_with_replacement(texts, 2)
    )
    assert to_multiset(similarity.edit_distance_self_join(df, 2)) == to_multiset(
        p for p in pairs if p[2] <= 2
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_edit_distance_join_matches_brute_force(spark, monkeypatch, max_edits):
    monkeypatch.setattr(similarity, "BUCKET_SIZE", 20)
    (left_texts, left_df), (right_texts, right_df) = generate_similar_texts(
        spark, seed=2
    ), generate_similar_texts(spark, seed=3)
    pairs = ((a, b, edit_distance(a, b)) for a, b in product(left_texts, right_texts))
    actual_df = similarity.edit_distance_join(left_df, right_df, max_edits)
    assert to_multiset(actual_df) == to_multiset(
        pair for pair in pairs if pair[2] <= max_edits
    )
