"""Tests for the physical plans of the core load steps."""

import re

import pytest

from rollbook.model import (
    ENROLMENT_SHEET,
    ENROLMENTS,
    SOURCE_POSITION_COLUMNS,
    STUDENTS,
    YEARS,
)
from rollbook.plans import outcomes
from rollbook.plans.staging import prepare_sheet
from rollbook.quality.estimates import estimate_profile
from rollbook.reports.listings import with_enrolment_details
from rollbook.sources.dataset import Dataset
from tests.support.spark import NO_BROADCAST, settings

# The JVM does not JIT-compile methods with more bytes of bytecode than this.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def data(spark, small_data):
    return Dataset(spark, small_data)


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode="formatted"):
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return get_plan


def scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [{field.split(":")[0] for field in schema.split(",")} for schema in schemas]


def build_core_steps(data):
    sheet_df = data.sheet(ENROLMENT_SHEET)
    parents = {link.parent: data[link.parent] for link in ENROLMENTS.links}
    prepared_df = outcomes.prepare_table_rows(ENROLMENTS, sheet_df)
    return {
        "staging": (prepare_sheet(sheet_df, ENROLMENT_SHEET), 0),
        "students": (outcomes.screen_first_rows(STUDENTS, sheet_df), 1),
        "enrolments": (
            outcomes.classify_keep_last(ENROLMENTS, prepared_df, parents),
            1,
        ),
    }


@pytest.mark.parametrize("step", ["staging", "students", "enrolments"])
def test_core_steps_are_jit_compilable_and_shuffle_at_most_once(data, explain, step):
    df, n_shuffles = build_core_steps(data)[step]
    plan = explain(df)
    assert (
        plan.count("hashpartitioning")
        == len(re.findall("partial_m.._by", plan))
        == n_shuffles
    )
    assert not re.search(
        "Python|Arrow|Window|Cartesian|NestedLoop|SinglePartition", plan
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


def test_sheet_scan_is_pruned_to_table_columns(data, explain):
    years_df = outcomes.screen_first_rows(YEARS, data.sheet(ENROLMENT_SHEET))
    assert scanned_columns(explain(years_df)) == [
        {*SOURCE_POSITION_COLUMNS, "annee_universitaire"}
    ]


def test_enrolment_details_scan_only_required_parent_tables_and_columns(data, explain):
    enrolments_df = data[ENROLMENTS.name].select("id_parcours")
    plan = explain(with_enrolment_details(enrolments_df, data, "label_mention"))
    expected = [{"id_parcours"}, {"id_parcours", "mention_id"}, {"id_mention", "label"}]
    assert scanned_columns(plan) == expected


def test_foreign_key_lookups_share_one_sample_per_sheet(spark, data, monkeypatch):
    dataframe_cls = type(spark.range(0))
    sample_calls = []
    original_sample = dataframe_cls.sample
    monkeypatch.setattr(
        dataframe_cls,
        "sample",
        lambda *a, **k: sample_calls.append(a) or original_sample(*a, **k),
    )
    with settings(spark, NO_BROADCAST):
        build_core_steps(data)
    assert len(sample_calls) == 1


def test_estimate_profile_scans_once_without_reducing_parallelism(spark, data, explain):
    with settings(spark, NO_BROADCAST):
        plan = explain(estimate_profile(data.sheet(ENROLMENT_SHEET)))
    assert len(scanned_columns(plan)) == 1
    assert not re.search("Coalesce|SinglePartition", plan)
