"""Join tables to their parents and children along the declared foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
    sort_array,
)

from rollbook.model import TABLES, TableProvider, TableSpec
from rollbook.operators.joins import lookup


def _table_and_ancestor_names(table: TableSpec) -> set[str]:
    return {table.name}.union(
        *(_table_and_ancestor_names(TABLES[link.parent]) for link in table.links)
    )


def lookup_parents(
    rows: DataFrame, table: TableSpec, tables: TableProvider, wanted: Mapping[str, str]
) -> DataFrame:
    """Add columns from ancestor tables to `rows`. Orphaned rows are kept and get nulls.

    `wanted` maps each new column to its source, as in `{"faculty": "composantes.label"}`. The
    ancestors are joined to each other first, so the larger child table is joined only once per
    foreign key.
    """
    sources = {name: source.split(".") for name, source in wanted.items()}
    unknown_tables = {owner for owner, _ in sources.values()} - (
        _table_and_ancestor_names(table) - {table.name}
    )
    if unknown_tables:
        raise ValueError(
            f"{table.name} has no ancestor {', '.join(sorted(unknown_tables))}"
        )

    joined = rows
    for link in table.links:
        parent = TABLES[link.parent]
        reachable = [
            name
            for name, (owner, _) in sources.items()
            if owner in _table_and_ancestor_names(parent)
        ]
        if not reachable:
            continue
        # Temporarily prefix new columns with an underscore to avoid collisions with the parent's.
        parent_columns = {
            name: sources[name][1]
            for name in reachable
            if sources[name][0] == parent.name
        }
        ancestor_columns = {
            f"_{name}": wanted[name] for name in reachable if name not in parent_columns
        }
        parent_rows = tables[parent.name].selectExpr(
            parent.key,
            *(column.name for column in parent.links),
            *(f"{column} AS _{name}" for name, column in parent_columns.items()),
        )
        parent_lookup = lookup_parents(
            parent_rows, parent, tables, ancestor_columns
        ).selectExpr(
            f"{parent.key} AS {link.name}",
            *(f"_{name} AS {name}" for name in reachable),
        )
        joined = lookup(joined, parent_lookup, link.name, keys_from=rows)
    return joined.select(*rows.columns, *wanted)


def collect_children(
    parents: DataFrame, key: str, children: DataFrame, link: str, element: Column
) -> DataFrame:
    """Add a sorted `children` array to each parent, with one `element` per child (empty if none).

    Each array is a single value and must fit in memory. Use `paged_children` if a parent may have
    millions of children.
    """
    grouped = children.where(col(link).isNotNull()).groupBy(col(link).alias(key))
    child_arrays = grouped.agg(sort_array(collect_list(element)).alias("children"))
    joined = parents.join(child_arrays, key, "left")
    return joined.withColumn("children", coalesce("children", array()))


def paged_children(
    parents: DataFrame,
    key: str,
    children: DataFrame,
    link: str,
    element: Column,
    page_size: int,
) -> DataFrame:
    """Like `collect_children`, but paginate each array across multiple rows.

    Each parent gets one row per `page`, with its total child count in `n_children`. Children are
    hashed into pages of about `page_size`, so no task has to collect a large array.
    """
    child_rows = children.select(col(link).alias(key), element.alias("child")).dropna(
        subset=[key]
    )
    child_counts = child_rows.groupBy(key).agg(count("*").alias("n_children"))
    multi_page_parents = child_counts.where(col("n_children") > page_size)
    page = expr(
        f"int(coalesce(pmod(xxhash64(child), ceil(n_children / {page_size})), 0)) + 1"
    )
    pages = (
        lookup(child_rows, multi_page_parents, key)
        .groupBy(key, page.alias("page"), "n_children")
        .agg(sort_array(collect_list("child")).alias("children"))
    )
    columns = [*parents.columns, "page", "children", "n_children"]
    parent_pages = lookup(pages, parents, key, "inner", keys_from=child_rows)
    parent_pages = parent_pages.withColumn(
        "n_children", coalesce("n_children", size("children"))
    )
    empty_page = {"page": lit(1), "children": array(), "n_children": lit(0)}
    childless = parents.join(child_counts, key, "anti").withColumns(empty_page)
    return parent_pages.select(columns).unionByName(childless.select(columns))
