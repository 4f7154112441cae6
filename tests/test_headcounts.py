"""Tests that the exact headcount rollup keeps per-task data small. All records are synthetic."""

import re

from rollbook.queries import reports, reports_sql
from rollbook.reports import headcounts
from tests.support.tables import to_multiset, run_sql


def test_rollup_never_groups_by_both_student_and_depth(spark, tangled_data, capsys):
    reports.headcount_rollup(spark, tangled_data).explain()
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", capsys.readouterr().out)
    assert grouping_keys
    assert not [
        keys for keys in grouping_keys if "code_etudiant" in keys and "depth" in keys
    ]


def test_partition_count_scales_with_input_size(
    spark, tangled_data, capsys, monkeypatch
):
    monkeypatch.setattr(headcounts, "TASK_BYTES", 20)
    rollup_df = reports.headcount_rollup(spark, tangled_data)
    rollup_df.explain()
    (n_partitions,) = re.findall(
        r"partitioning\(code_etudiant#\d+, (\d+)\)", capsys.readouterr().out
    )
    assert int(n_partitions) > 50
    assert to_multiset(rollup_df) == to_multiset(
        run_sql(tangled_data, reports_sql.HEADCOUNT_ROLLUP)[1]
    )
