"""Reports that join stored records to their parent or child records."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, size, sort_array, struct

from rollbook.model import ENROLMENTS, STRUCTURE_SHEET, STUDENTS, TABLES, TableProvider
from rollbook.operators.columns import union_all
from rollbook.operators.navigation import (
    collect_children,
    lookup_parents,
    paged_children,
)
from rollbook.operators.ordered import with_group_index

# Maps each detail column available for an enrolment to its source `table.column`.
ENROLMENT_DETAILS = {
    **{name: f"etudiants.{name}" for name in STUDENTS.names[1:]},
    "annee_description": "annees_universitaires.description",
    "label_parcours": "parcours.label",
    "date_creation": "parcours.date_creation",
    "date_fin": "parcours.date_fin",
    "id_mention": "parcours.mention_id",
    "label_mention": "mentions.label",
    "domaine_code": "mentions.domaine_code",
    "label_domaine": "domaines.label",
    "composante_code": "mentions.composante_code",
    "label_composante": "composantes.label",
    "id_institution": "composantes.id_institution",
    "institution_nom": "institutions.nom",
    "type_institution": "institutions.type_institution",
}

# Column renames that align the five structure tables to a common listing schema.
_LISTING_COLUMN_MAP = {
    "institutions": {"nom": "label", "type_institution": "code"},
    "composantes": {"id_institution": "parent_key"},
    "domaines": {},
    "mentions": {"code_mention": "code", "composante_code": "parent_key"},
    "parcours": {"code_parcours": "code", "mention_id": "parent_key"},
}


def with_enrolment_details(
    enrolments: DataFrame, tables: TableProvider, *names: str
) -> DataFrame:
    """Enrich enrolments with the named `ENROLMENT_DETAILS` columns."""
    source_columns = {name: ENROLMENT_DETAILS[name] for name in names}
    return lookup_parents(enrolments, ENROLMENTS, tables, source_columns)


def structure_listing(tables: TableProvider) -> DataFrame:
    """Union the five structure tables into one schema, with nulls where a column does not apply."""
    listings = []
    for name, renames in _LISTING_COLUMN_MAP.items():
        key, *value_columns = TABLES[name].names
        value_exprs = (
            f"{column} AS {renames.get(column, column)}" for column in value_columns
        )
        id_exprs = f"'{name}' AS entity", f"{key} AS record_key"
        listings.append(tables[name].selectExpr(*id_exprs, *value_exprs))
    return union_all(listings)


def _build_student_profiles(
    tables: TableProvider, collect_fn: Callable[..., DataFrame]
) -> DataFrame:
    key = STUDENTS.key
    students = tables[STUDENTS.name].select(key, "nom", "prenoms")
    enrolment = struct(*(name for name in ENROLMENTS.names if name != key))
    profiles = collect_fn(students, key, tables[ENROLMENTS.name], key, enrolment)
    return profiles.withColumnsRenamed(
        {"children": "enrolments", "n_children": "n_enrolments"}
    )


def student_profiles(tables: TableProvider) -> DataFrame:
    """Return each student with an array of all their enrolments, sorted by code."""
    return _build_student_profiles(tables, collect_children)


def paginate_student_profiles(
    tables: TableProvider, page_size: int = 1000
) -> DataFrame:
    """Paginate `student_profiles` so that no task has to collect a long enrolment list."""
    return _build_student_profiles(tables, partial(paged_children, page_size=page_size))


def structure_children(tables: TableProvider) -> DataFrame:
    """Return each institution, faculty, field and subject with the keys of its children."""
    nested_dfs = []
    for table in STRUCTURE_SHEET.tables:
        for link in table.links:
            parent = TABLES[link.parent]
            parents = tables[parent.name].selectExpr(f"{parent.key} AS parent_key")
            children = tables[table.name]
            nested_df = collect_children(
                parents, "parent_key", children, link.name, col(table.key)
            )
            nested_dfs.append(
                nested_df.selectExpr(f"'{parent.name}' AS parent_table", "*")
            )
    return union_all(nested_dfs).withColumn(
        "n_children", size("children").cast("bigint")
    )


def paginate_structure_children(
    tables: TableProvider, page_size: int = 100
) -> DataFrame:
    """Paginate `structure_children` so that no task has to collect all children of a parent."""
    join_keys = ["parent_table", "parent_key"]
    parents = []
    children = []
    for table in STRUCTURE_SHEET.tables:
        for link in table.links:
            parent_table = lit(link.parent)
            parents.append(
                tables[link.parent]
                .select(parent_table, TABLES[link.parent].key)
                .toDF(*join_keys)
            )
            child_df = tables[table.name].select(parent_table, link.name, table.key)
            children.append(child_df.toDF(*join_keys, "child"))
    pages = (
        with_group_index(union_all(children).dropna(), join_keys, ["child"])
        .groupBy(*join_keys, expr(f"int(place DIV {page_size}) + 1 AS page"), "n_rows")
        .agg(sort_array(collect_list("child")).alias("children"))
    )
    fill_exprs = (
        "coalesce(page, 1)",
        "coalesce(children, array())",
        "coalesce(n_rows, 0)",
    )
    joined_df = union_all(parents).join(pages, join_keys, "left")
    return joined_df.selectExpr(*join_keys, *fill_exprs).toDF(
        *join_keys, "page", "children", "n_children"
    )
