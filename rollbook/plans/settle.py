"""Compute the fixed point of repeated enrolment imports without rerunning the import.

Every run has the same candidate row per code; only the stored holders of the natural keys change.
Each key therefore has one possible successor (`heir`): its stored holder if that row requests the
same key, otherwise the earliest row requesting it. The successor is accepted one run after the last
other holder releases the key. These dependencies form a forest whose depths give the run numbers.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from rollbook.model import ENROLMENTS, SOURCE_POSITION_COLUMNS, ENROLMENT_NATURAL_KEY
from rollbook.operators.buckets import aggregate_by_key, bucketed_join
from rollbook.operators.columns import drop_null_keys, union_all
from rollbook.operators.constraints import ACCEPTED, UQ, has_outcome
from rollbook.operators.dedup import dedup_first
from rollbook.operators.graphs import topological_levels
from rollbook.operators.joins import lookup
from rollbook.plans.imports import load_enrolments, outcomes_table_name
from rollbook.plans.outcomes import ParentTables, prepare_table_rows, classify_keep_last
from rollbook.sources.scratch import materialize, materialize_compressed
from rollbook.sources.warehouse import Warehouse

_ENROLMENT_KEY = ENROLMENTS.key


def _seat_successors(candidates_df: DataFrame, stored_keys_df: DataFrame) -> DataFrame:
    """Return each requested natural key with the only enrolment code that can acquire it."""
    natural_key = struct(*ENROLMENT_NATURAL_KEY)
    joined_df = bucketed_join(
        candidates_df,
        stored_keys_df.select(_ENROLMENT_KEY, natural_key.alias("held")),
        [_ENROLMENT_KEY],
        "left",
    )
    key_changed = (~col("held").eqNullSafe(natural_key)).alias("moves")
    requests_df = joined_df.select(
        *ENROLMENT_NATURAL_KEY,
        key_changed,
        *SOURCE_POSITION_COLUMNS,
        col(_ENROLMENT_KEY).alias("heir"),
    )
    keep_first = partial(
        dedup_first,
        keys=ENROLMENT_NATURAL_KEY,
        order=["moves", *SOURCE_POSITION_COLUMNS],
    )
    return aggregate_by_key(
        requests_df, ENROLMENT_NATURAL_KEY, keep_first, keys_from=candidates_df
    ).select(*ENROLMENT_NATURAL_KEY, "heir")


def _compute_acceptance_runs(
    successors_df: DataFrame, stored_keys_df: DataFrame
) -> DataFrame:
    """Return each successor's code with the run that accepts it (null if its key is never released)."""
    conflicts_df = lookup(
        stored_keys_df, successors_df, ENROLMENT_NATURAL_KEY, "inner"
    ).where(f"{_ENROLMENT_KEY} != heir")
    dependencies_df = materialize(
        conflicts_df.selectExpr(f"{_ENROLMENT_KEY} AS node", "heir AS next")
    )
    # A holder can only release its key if it is itself the successor for another key.
    blocking_df = dependencies_df.join(
        successors_df.selectExpr("heir AS node", "true AS can_go"), "node", "left"
    )
    blocked_df = dependencies_df.selectExpr("next AS node", "true AS can_go")
    by_node = union_all([blocking_df, blocked_df]).groupBy("node")
    forest_df = materialize(
        by_node.agg(F.max("next").alias("next"), F.max("can_go").alias("can_go"))
    )

    levels_df = topological_levels(forest_df).selectExpr(
        "node AS heir", "turn", "true AS has_waited"
    )
    return successors_df.join(levels_df, "heir", "left").selectExpr(
        f"heir AS {_ENROLMENT_KEY}", "int(if(has_waited, turn, 1)) AS accepted_in"
    )


def _converged_outcomes(
    sheet: DataFrame, stored: DataFrame, parents: ParentTables
) -> DataFrame:
    rows = prepare_table_rows(ENROLMENTS, sheet)
    classified_df = materialize_compressed(
        classify_keep_last(ENROLMENTS, rows, parents)
    )
    candidates_df = classified_df.where(has_outcome(ACCEPTED))
    stored_keys_df = drop_null_keys(
        stored.select(_ENROLMENT_KEY, *ENROLMENT_NATURAL_KEY), ENROLMENT_NATURAL_KEY
    )
    successors_df = materialize_compressed(
        _seat_successors(candidates_df, stored_keys_df)
    )
    acceptance_runs_df = materialize_compressed(
        _compute_acceptance_runs(successors_df, stored_keys_df)
    )
    outcome = when(col("accepted_in").isNull(), UQ).otherwise(ACCEPTED)
    converged_df = bucketed_join(
        candidates_df, acceptance_runs_df, [_ENROLMENT_KEY], "left"
    ).withColumn("outcome", outcome)
    return union_all([converged_df, classified_df.where(~has_outcome(ACCEPTED))])


def reload_until_stable(sheet: DataFrame, target: Warehouse) -> DataFrame:
    """Load the sheet, resolving chains of corrections that each wait for a key to be released.

    Returns the enrolments with `accepted_in`, the first of the repeated imports that would accept
    a row with that code. The rejects are those of the final import.
    """
    load_enrolments(sheet, target, enrolment_rule=_converged_outcomes)
    accepted_df = target[outcomes_table_name(ENROLMENTS)].where(has_outcome(ACCEPTED))
    acceptance_runs_df = accepted_df.select(_ENROLMENT_KEY, "accepted_in")
    return bucketed_join(
        target[ENROLMENTS.name], acceptance_runs_df, [_ENROLMENT_KEY], "left"
    )
