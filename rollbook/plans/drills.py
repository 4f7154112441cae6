"""Simulations that check on real data that an import is idempotent and recovers from failure."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from rollbook.functions.sql import create_constant_df, identifier
from rollbook.model import ENROLMENTS, TABLES, TableProvider, TableSpec
from rollbook.operators.buckets import aggregate_by_key
from rollbook.operators.columns import union_all
from rollbook.plans.imports import Sheets, load_all
from rollbook.plans.tables import create_tables
from rollbook.sources.warehouse import TableVersion, Warehouse


def _table_row_digests(
    table: TableSpec, states: Mapping[str, TableProvider]
) -> DataFrame:
    def pivot_digests(rows: DataFrame) -> DataFrame:
        columns_sql = ", ".join(
            identifier(name) for name in rows.columns if name != "_state"
        )
        digest = f"unhex(sha2(to_json(struct({columns_sql})), 256))"
        aggs = (expr(f"max(if(_state = '{s}', {digest}, NULL)) AS {s}") for s in states)
        return rows.groupBy(table.key).agg(*aggs)

    versions = union_all(
        states[s][table.name].withColumn("_state", lit(s)) for s in states
    )
    digests = aggregate_by_key(versions, [table.key], pivot_digests)
    return digests.selectExpr(
        f"{table.key} AS record_key", f"'{table.name}' AS entity", *states
    )


def row_digests_by_state(states: Mapping[str, TableProvider]) -> DataFrame:
    """Return one row per `entity` and `record_key`, with a row digest column for each state.

    The digest is null if the key is missing from that state. The states of a large table are
    bucketed together before hashing, because similar rows compress well and digests do not.
    """
    return union_all(_table_row_digests(table, states) for table in TABLES.values())


def table_changes(before: TableProvider, after: TableProvider) -> DataFrame:
    """Count each table's rows in `after`, and those inserted or updated since `before`."""
    digests = row_digests_by_state({"before": before, "after": after})
    entities = create_constant_df(
        digests.sparkSession, ["entity"], ([name] for name in TABLES)
    )
    return (
        union_all([digests, entities])
        .groupBy("entity")
        .agg(
            count("after").alias("n_rows"),
            expr("count_if(before IS NULL AND after IS NOT NULL) AS n_inserted"),
            expr("count_if(before != after) AS n_updated"),
        )
    )


def simulate_rerun(spark: SparkSession, sheets: Sheets, root: str) -> DataFrame:
    """Import the same sheets twice, and count each table's rows and changes after each run."""
    states = {"stored": Warehouse(spark, root)}
    create_tables(states["stored"])
    for run in ("first", "second"):
        states[run] = Warehouse(spark, root)
        load_all(sheets, states[run])
    entities = create_constant_df(spark, ["entity"], ([name] for name in TABLES))
    return (
        union_all([row_digests_by_state(states), entities])
        .groupBy("entity")
        .agg(
            *(count(state).alias(f"rows_{state}") for state in states),
            expr("count_if(first IS DISTINCT FROM stored) AS changed_first"),
            expr("count_if(second IS DISTINCT FROM first) AS changed_second"),
        )
    )


class Interrupted(Exception):
    """Raised to simulate a job failure."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails after a table's new files are staged but before they are committed."""

    def __init__(
        self, spark: SparkSession, root: str, table: str, after_commits: int = 0
    ):
        super().__init__(spark, root)
        self._table = table
        self._commits_left = after_commits

    def commit(
        self, replace: Mapping[str, TableVersion] | None = None, **kwargs: Mapping
    ) -> None:
        if self._table in self and self._table in (replace or {}):
            if not self._commits_left:
                raise Interrupted(f"stopped before committing {self._table}")
            self._commits_left -= 1
        super().commit(replace, **kwargs)


def simulate_restart(spark: SparkSession, sheets: Sheets, root: str) -> DataFrame:
    """Interrupt an import before its enrolments are committed, then restart it.

    The restart identifies completed steps by the fingerprint of the sheets. Returns every inserted
    or updated row, with the attempt in which it became visible to readers.
    """
    initial = Warehouse(spark, root)
    run_id = "restart drill"
    create_tables(initial)
    with suppress(Interrupted):
        load_all(sheets, FaultInjectingWarehouse(spark, root, ENROLMENTS.name), run_id)
    interrupted = Warehouse(spark, root)
    final = Warehouse(spark, root)
    load_all(sheets, final, run_id)
    digests = row_digests_by_state(
        {"stored": initial, "stopped": interrupted, "final": final}
    )
    return digests.where("final IS DISTINCT FROM stored").selectExpr(
        "entity",
        "record_key",
        "if(stored IS NULL, 'inserted', 'updated') AS change",
        "if(stopped <=> final, 1, 2) AS written_in",
    )
