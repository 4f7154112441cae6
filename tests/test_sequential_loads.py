"""Compare loads with row-by-row or run-by-run semantics to sequential reference implementations."""

import pytest

from rollbook.model import ENROLMENT_SHEET
from rollbook.plans import backlog, settle
from rollbook.plans.drills import Interrupted, FaultInjectingWarehouse
from rollbook.plans.imports import REJECTS, load_enrolments
from rollbook.plans.outcomes import RUN_METADATA_COLUMNS
from rollbook.queries import loads
from rollbook.sources.dataset import Dataset
from rollbook.sources.warehouse import Warehouse
from tests.support import row_by_row
from tests.support.tables import to_multiset, make_enrolment_dataset

REFERENCE_IMPLEMENTATIONS = [
    pytest.param(
        loads.load_inscriptions_in_row_order, row_by_row.in_row_order, id="row order"
    ),
    pytest.param(loads.reload_until_stable, row_by_row.until_stable, id="until stable"),
    pytest.param(
        loads.backfill_by_arrival_year, row_by_row.year_by_year, id="backfill"
    ),
]


def _make_conflict_chains(length):
    """Build chains of enrolments that each claim the previous one's unique key: unblocked, blocked and cyclic."""
    existing = [("wall", "B-1"), ("twin a", "T"), ("twin b", "T")]
    incoming = []
    for prefix in "ABC":
        existing += [(f"{prefix}{n}", f"{prefix}{n}") for n in range(length)]
        incoming += [(f"{prefix}{n}", f"{prefix}{n - 1}") for n in range(length)]
    incoming[2 * length] = ("C0", f"C{length - 1}")
    incoming += [
        ("twin a", "T"),
        ("twin b", f"A{length - 1}"),
        ("twin a", "T"),
        ("late", "T"),
    ]
    return make_enrolment_dataset(existing, incoming)


@pytest.mark.parametrize(("query", "model"), REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_on_dirty_data(spark, tangled_data, query, model):
    assert to_multiset(query(spark, tangled_data)) == to_multiset(model(tangled_data))


@pytest.mark.parametrize(("query", "model"), REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_on_realistic_data(spark, medium_data, query, model):
    assert to_multiset(query(spark, medium_data)) == to_multiset(model(medium_data))


@pytest.mark.parametrize(("query", "model"), REFERENCE_IMPLEMENTATIONS[:2])
def test_matches_reference_on_conflict_chains_cycles_and_duplicate_keys(
    spark, make_data, query, model
):
    data_dir = make_data(**_make_conflict_chains(100))
    assert to_multiset(query(spark, data_dir)) == to_multiset(model(data_dir))


def test_row_order_load_handles_placeholder_code_and_hot_unique_key(spark, make_data):
    existing = [(f"I{n}", f"S{n}") for n in range(300)]
    incoming = [
        row
        for n in range(1, 300)
        for row in (
            (f"I{n}", "wanted"),
            (f"I{n}", f"S{n - 1}"),
            ("?", f"S{n * 7 % 300}"),
        )
    ]
    data_dir = make_data(**make_enrolment_dataset(existing, incoming))
    actual_df = loads.load_inscriptions_in_row_order(spark, data_dir)
    assert to_multiset(actual_df) == to_multiset(row_by_row.in_row_order(data_dir))


def test_reload_after_convergence_leaves_table_and_rejects_unchanged(
    spark, tangled_data
):
    data = Dataset(spark, tangled_data)
    sheet_df = data.sheet(ENROLMENT_SHEET)
    target = data.trial_warehouse()
    settle.reload_until_stable(sheet_df, target)
    snapshot = to_multiset(target["inscriptions"]), to_multiset(
        target[REJECTS].drop("detail", *RUN_METADATA_COLUMNS)
    )
    load_enrolments(sheet_df, target)
    assert (
        to_multiset(target["inscriptions"]),
        to_multiset(target[REJECTS].drop("detail", *RUN_METADATA_COLUMNS)),
    ) == snapshot


def test_backfill_resumes_from_first_incomplete_year(spark, tangled_data):
    data = Dataset(spark, tangled_data)
    sheet_df = data.sheet(ENROLMENT_SHEET)
    baseline = data.trial_warehouse()
    root = data.trial_warehouse().root
    expected = to_multiset(backlog.backfill_by_arrival_year(sheet_df, baseline))
    with pytest.raises(Interrupted):
        failing_target = FaultInjectingWarehouse(
            spark, root, "inscriptions", after_commits=1
        )
        backlog.backfill_by_arrival_year(sheet_df, failing_target)

    resumed = Warehouse(spark, root)
    assert resumed.progress("backfill") == 2023
    assert to_multiset(backlog.backfill_by_arrival_year(sheet_df, resumed)) == expected
    for name in ("annees_universitaires", "etudiants", "inscriptions", REJECTS):
        assert to_multiset(resumed[name].drop("logged_at")) == to_multiset(
            baseline[name].drop("logged_at")
        )


def test_second_backfill_loads_new_rows_for_completed_year(spark, make_data):
    first, second = (
        Dataset(spark, make_data(**make_enrolment_dataset([], [(code, code)])))
        for code in "AB"
    )
    target = first.trial_warehouse()
    backlog.backfill_by_arrival_year(first.sheet(ENROLMENT_SHEET), target)
    loaded_df = backlog.backfill_by_arrival_year(second.sheet(ENROLMENT_SHEET), target)
    assert loaded_df.collect() == [("B", 2025)]
    assert {row.code_inscription for row in target["inscriptions"].collect()} == {
        "A",
        "B",
    }
