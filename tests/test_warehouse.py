"""Tests for warehouse commits, table creation and scratch storage."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from rollbook.queries import imports
from rollbook.session import run_in_parallel
from rollbook.sources.scratch import (
    materialize,
    materialize_and_cleanup,
    materialize_with_count,
    create_scratch_folder,
)
from rollbook.sources.warehouse import Warehouse
from tests.support.tables import to_multiset, read_rows


def to_local_path(path):
    return Path(path.removeprefix("file:"))


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "a warehouse")


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, root):
    writer = Warehouse(spark, root)
    writer.write_tables({"numbers": spark.range(3)})
    snapshot_df = Warehouse(spark, root)["numbers"]
    writer.write_tables({"numbers": writer["numbers"].selectExpr("id + 10 AS id")})
    assert to_multiset(Warehouse(spark, root)["numbers"]) == to_multiset(
        spark.range(10, 13)
    )
    assert to_multiset(snapshot_df) == to_multiset(spark.range(3))


def test_multi_table_write_is_atomic(spark, root):
    target = Warehouse(spark, root)
    target.write_tables({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(8).selectExpr(
        "if(id = 5, raise_error('disk full'), id) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        target.write_tables({"a": spark.range(2), "b": failing_df})
    reader = Warehouse(spark, root)
    assert (reader["a"].count(), reader["b"].count(), len(reader.unused_folders())) == (
        1,
        1,
        2,
    )


def test_conflicting_concurrent_commit_is_rejected(spark, root):
    first_writer = Warehouse(spark, root)
    second_writer = Warehouse(spark, root)
    first_writer.write_tables({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.write_tables({"a": spark.range(2)})
    assert Warehouse(spark, root)["a"].count() == 1


def test_writer_deletes_only_its_own_old_versions(spark, root):
    Warehouse(spark, root).write_tables({"a": spark.range(1)})
    writer, folders = Warehouse(spark, root), []
    for _ in range(3):
        folders += writer.paths(writer.version("a"))
        writer.write_tables({"a": writer["a"]})
    writer.discard_own_history(keep_commits=1)
    assert [to_local_path(folder).exists() for folder in folders] == [True, False, True]
    assert writer["a"].count() == 1


def test_catalog_lists_existing_and_new_tables(spark, small_data):
    catalog = {
        row[:2]: row[2:] for row in imports.create_tables(spark, small_data).collect()
    }
    n_tracks = len(read_rows(small_data, "parcours"))
    assert len(catalog) == 49
    assert catalog["parcours", "mention_id"] == (
        5,
        "string",
        50,
        False,
        "mentions",
        n_tracks,
    )
    assert catalog["etudiants", "cin_date"] == (16, "date", None, False, None, 0)
    assert sum(is_required for _, _, _, is_required, _, _ in catalog.values()) == 10


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    df, n_rows = materialize_with_count(spark.range(5))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert n_rows == 5
    assert all(
        to_local_path(file).is_relative_to(to_local_path(checkpoint_dir))
        for file in df.inputFiles()
    )
    assert create_scratch_folder(spark) != create_scratch_folder(spark)


def test_cleanup_deletes_scratch_tables_from_all_threads_and_keeps_result(spark):
    scratch_files = []

    def build_result():
        dfs = run_in_parallel(spark, *[lambda: materialize(spark.range(3))] * 2)
        scratch_files.extend(
            to_local_path(file) for df in dfs for file in df.inputFiles()
        )
        return dfs[0].union(dfs[1])

    assert materialize_and_cleanup(spark, build_result).count() == 6
    assert scratch_files and not any(file.exists() for file in scratch_files)
