"""Quarantining a few rejects joins only a small subset of enrolments. All records are synthetic."""

import pytest

from rollbook.model import ENROLMENT_SHEET, ENROLMENTS
from rollbook.plans import imports, quarantine
from rollbook.sources.dataset import Dataset
from tests.support.bulk import in_bulk
from tests.support.tables import to_multiset, make_enrolment_dataset


@pytest.fixture
def target(spark, make_data):
    """Load two enrolments with an unknown track (one later superseded), then 500 valid ones."""
    tables = make_enrolment_dataset(
        [], [("c7", "early"), ("lost", "L"), *((f"c{n}", f"L{n}") for n in range(500))]
    )
    for row in tables["raw_enrolments"][:2]:
        row["id_parcours_caractere"] = "Q"
    data = Dataset(spark, make_data(**tables))
    target = data.trial_warehouse()
    imports.load_enrolments(data.sheet(ENROLMENT_SHEET), target)
    return target


@pytest.fixture
def joined_sizes(monkeypatch):
    """Record the number of accepted rows passed to each join with the rejects."""
    original_lookup = quarantine.lookup
    row_counts = []

    def spy_lookup(rejected_df, accepted_df, key):
        row_counts.append(accepted_df.count())
        return original_lookup(rejected_df, accepted_df, key)

    monkeypatch.setattr(quarantine, "lookup", spy_lookup)
    return row_counts


def test_orphan_retry_avoids_joining_all_accepted_rows(spark, target, joined_sizes):
    target.write_tables({"parcours": target["parcours"].replace("P", "Q")})
    existing_rows = to_multiset(target[ENROLMENTS.name])
    with in_bulk(spark):
        quarantine.quarantine_enrolments(target)
        retried_df = quarantine.retry_orphan_enrolments(target).select(
            ENROLMENTS.key, "outcome"
        )
    assert to_multiset(retried_df) == to_multiset(
        [("c7", "stale"), ("lost", "accepted")]
    )
    inserted_rows = to_multiset([("lost", "E", "2024-2025", "Q", "L", None)])
    assert to_multiset(target[ENROLMENTS.name]) == existing_rows + inserted_rows
    assert max(joined_sizes) < 50


def test_quarantine_prefilters_accepted_rows_by_rejected_keys(
    spark, target, joined_sizes
):
    with in_bulk(spark):
        quarantine.quarantine_enrolments(target)
    quarantined_df = target[quarantine.ENROLMENT_QUARANTINE].select(
        ENROLMENTS.key, "is_stale"
    )
    assert to_multiset(quarantined_df) == to_multiset([("c7", True), ("lost", False)])
    assert max(joined_sizes) < 50
