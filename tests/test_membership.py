"""Shuffle-avoiding joins and aggregations return the same rows as their standard equivalents."""

import pytest

from rollbook.operators import membership
from rollbook.operators.buckets import aggregate_by_key
from tests.support.bulk import in_bulk
from tests.support.tables import to_multiset


@pytest.fixture
def uneven(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id END AS key"
    return spark.range(20_000).selectExpr(key_expr, "id")


@pytest.mark.parametrize(
    "words", [1, membership.MAX_FILTER_WORDS], ids=["overfull", "roomy"]
)
def test_semi_and_anti_joins_are_exact_despite_bloom_false_positives(
    spark, uneven, monkeypatch, words
):
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", words)
    keys_df = spark.range(900).selectExpr("nullif(id % 600, 7) AS key")
    with in_bulk(spark):
        assert to_multiset(membership.bloom_semi_join(uneven, keys_df)) == to_multiset(
            uneven.join(keys_df, "key", "semi")
        )
        assert to_multiset(membership.without_keys(uneven, keys_df)) == to_multiset(
            uneven.join(keys_df, "key", "anti")
        )


def test_bloom_filter_excludes_most_unmatched_rows(spark):
    candidates_df, unmatched_df = membership.split_by_bloom_filter(
        spark.range(20_000), spark.range(600), ["id"]
    )
    assert candidates_df.where("id < 600").count() == 600
    assert 18_500 < unmatched_df.count() == 20_000 - candidates_df.count()


def test_aggregate_by_key_excludes_hot_key_from_buckets(spark, uneven):
    def count_by_key(df):
        return df.groupBy("key").count()

    tables_before = spark.catalog.listTables()
    with in_bulk(spark):
        counts_df = aggregate_by_key(uneven, ["key"], count_by_key)
    assert to_multiset(counts_df) == to_multiset(count_by_key(uneven))
    assert spark.read.parquet(*counts_df.inputFiles()).where("key = 0").isEmpty()
    assert spark.catalog.listTables() == tables_before
