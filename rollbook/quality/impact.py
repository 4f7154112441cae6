"""Report how overwriting parent links would reassign existing enrolments within the structure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from rollbook.model import ENROLMENTS, STUDENTS, TRACKS, TableProvider
from rollbook.operators.joins import lookup
from rollbook.reports.listings import with_enrolment_details
from rollbook.sources.scratch import materialize

_ANCESTOR_KEYS = ("id_mention", "domaine_code", "composante_code", "id_institution")


def _reparented_tracks(before: TableProvider, after: TableProvider) -> DataFrame:
    """Return one row per track and changed ancestor key; an import never deletes a track."""
    tracks_df = after[TRACKS.name].select(TRACKS.key)
    old_df, new_df = (
        with_enrolment_details(tracks_df, tables, *_ANCESTOR_KEYS)
        for tables in (before, after)
    )
    ancestor_structs = ", ".join(
        f"('{name}', old.{name} AS old, new.{name} AS new)" for name in _ANCESTOR_KEYS
    )
    joined_df = old_df.alias("old").join(new_df.alias("new"), TRACKS.key)
    unpivot_expr = (
        f"inline(array({ancestor_structs})) AS (column_name, old_key, new_key)"
    )
    links_df = joined_df.selectExpr(TRACKS.key, unpivot_expr)
    return links_df.where("old_key IS DISTINCT FROM new_key")


def structure_impact(before: TableProvider, after: TableProvider) -> DataFrame:
    """Count enrolments and distinct students per year and ancestor change between two structures.

    The structures are compared at track level, so only the affected enrolments are shuffled.
    """
    reparented_df = materialize(_reparented_tracks(before, after))
    enrolments_df = before[ENROLMENTS.name].drop("niveau", "formation")
    affected_df = lookup(enrolments_df, reparented_df, TRACKS.key, "inner")
    return affected_df.groupBy(
        "annee_universitaire", "column_name", "old_key", "new_key"
    ).agg(
        count("*").alias("enrolments"), count_distinct(STUDENTS.key).alias("students")
    )
