"""Tests for copy-on-write upserts and small-file compaction. All records are synthetic."""

import pytest

from rollbook.model import ENROLMENT_SHEET
from rollbook.operators.joins import upsert
from rollbook.plans.imports import load_enrolments
from rollbook.sources import revisions
from rollbook.sources.warehouse import Warehouse
from tests.support.spark import NO_BROADCAST, settings
from tests.support.tables import to_multiset


@pytest.fixture
def target(spark, tmp_path):
    """Return a warehouse with one table holding keys 0 to 39 in four files."""
    warehouse = Warehouse(spark, str(tmp_path / "a 100% warehouse"))
    columns = "id", "nullif(id % 3, 0) AS n", "'own' AS note"
    df = spark.range(40, numPartitions=4).selectExpr(*columns)
    warehouse.write_tables({"t": df})
    return warehouse


def get_input_files(target, name="t"):
    return set(target[name].inputFiles())


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_upsert_rewrites_only_files_with_changed_rows(spark, target, joins):
    unchanged = [(0, None), (31, 1)]
    updated = [(12, 7), (13, None)]
    inserted = [(50, 1)]
    for rows, n_rewritten in (
        (unchanged, 0),
        (unchanged + updated + inserted, 1),
        ([(22, 5)], 1),
    ):
        incoming_df = spark.createDataFrame(rows, "id bigint, n bigint")
        files_before = get_input_files(target)
        expected = to_multiset(upsert(target["t"], incoming_df, "id"))
        with settings(spark, joins):
            target.commit({"t": revisions.stage_upsert(target, "t", "id", incoming_df)})
        target.discard_own_history(keep_commits=0)
        assert to_multiset(Warehouse(spark, target.root)["t"]) == expected
        assert len(files_before - get_input_files(target)) == n_rewritten
    assert not target.unused_folders()


def test_upsert_deletes_in_scope_keys_missing_from_source(spark, target):
    incoming_df = spark.createDataFrame([(1, 1)], "id bigint, n bigint")
    target.commit(
        {
            "t": revisions.stage_upsert(
                target, "t", "id", incoming_df, spark.range(1, 99)
            )
        }
    )
    assert to_multiset(target["t"]) == to_multiset([(0, None, "own"), (1, 1, "own")])


def test_upsert_preserves_partition_column(spark, target, tmp_path):
    target["t"].write.parquet(str(tmp_path / "outside"), partitionBy="note")
    target.commit(
        {"t": target.stage_existing(str(tmp_path / "outside"), target["t"].schema)}
    )
    incoming_df = spark.createDataFrame([(1, 9)], "id bigint, n bigint")
    target.commit({"t": revisions.stage_upsert(target, "t", "id", incoming_df)})
    assert target["t"].groupBy("note").count().collect() == [("own", 40)]


def test_small_files_are_compacted_above_threshold(spark, target, monkeypatch):
    monkeypatch.setattr(revisions, "MAX_SMALL_FILES", 4)
    for i in range(12):
        target.commit(append={"log": target.stage("log", spark.range(i, i + 1, 1, 1))})
        revisions.compact_small_files(target, ["log"])
        assert len(target.version("log").folders) <= 4
    assert to_multiset(target["log"]) == to_multiset(spark.range(12))
