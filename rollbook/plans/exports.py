"""Exports for downstream consumers: rosters, the track catalogue and change sets.

Each export atomically replaces the previous export of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, translate, url_encode, when

from rollbook.model import ENROLMENTS, STRUCTURE_SHEET, TRACKS, YEARS, TableProvider
from rollbook.operators.joins import changed_rows, lookup
from rollbook.operators.navigation import lookup_parents
from rollbook.plans.outcomes import accepted_rows, classify_enrolment_sheet
from rollbook.sources.warehouse import Warehouse


def export_year_rosters(tables: TableProvider, target: Warehouse) -> DataFrame:
    """Write the enrolments of all known years, with student names, partitioned by year.

    Returns the rosters as read back, plus a row with only `annee` for each year with no enrolments.
    Rows are not repartitioned by year first, so a large year is written by all tasks in parallel.
    """
    years = tables[YEARS.name].select("annee")
    enrolments = tables[ENROLMENTS.name].withColumnRenamed(
        "annee_universitaire", "annee"
    )
    enrolments = lookup(enrolments.drop("formation"), years, "annee", "semi")
    name_columns = {"nom": "etudiants.nom", "prenoms": "etudiants.prenoms"}
    columns = [
        "annee",
        "code_inscription",
        "code_etudiant",
        "id_parcours",
        "niveau",
        *name_columns,
    ]
    # Keep the year as a data column too, since not every string round-trips through a partition path.
    encoded_year = translate(url_encode("annee"), "%", "~")
    partition_column = (
        when(col("annee") == "", "~").otherwise(encoded_year).alias("year")
    )
    rosters = lookup_parents(enrolments, ENROLMENTS, tables, name_columns).select(
        *columns, partition_column
    )
    target.commit(
        {"year_rosters": target.stage("year_rosters", rosters, partition_by=["year"])}
    )

    written = target["year_rosters"].select(columns)
    empty_years = years.join(written.select("annee").distinct(), "annee", "anti")
    return written.unionByName(empty_years, allowMissingColumns=True)


def export_track_catalogue(tables: TableProvider, target: Warehouse) -> DataFrame:
    """Denormalize the structure tables into a structure sheet that can be edited and reimported."""
    sources: dict[str, str] = {}
    for table in reversed(STRUCTURE_SHEET.tables):
        for column in table.fed:
            sources.setdefault(column.cell, f"{table.name}.{column.name}")
    track_columns = {column.name: column.cell for column in TRACKS.fed}
    ancestor_columns = {
        cell: source
        for cell, source in sources.items()
        if cell not in track_columns.values()
    }
    tracks = lookup_parents(
        tables[TRACKS.name].select(*track_columns), TRACKS, tables, ancestor_columns
    )
    catalogue = tracks.withColumnsRenamed(track_columns).select(*STRUCTURE_SHEET.cells)
    target.write_tables({"track_catalogue": catalogue})
    return target["track_catalogue"]


def export_enrolment_changes(
    sheet: DataFrame, tables: TableProvider, target: Warehouse
) -> DataFrame:
    """Write the inserts and updates that importing a sheet would make, with before and after images."""
    outcomes = classify_enrolment_sheet(sheet, tables)[ENROLMENTS.name]
    incoming = accepted_rows(ENROLMENTS, outcomes)
    images = changed_rows(tables[ENROLMENTS.name], incoming, ENROLMENTS.key).selectExpr(
        "explode(if(before IS NULL, map('insert', after), "
        "map('update_before', before, 'update_after', after))) AS (change, image)"
    )
    target.write_tables({"enrolment_changes": images.select("change", "image.*")})
    return target["enrolment_changes"]
