"""Graph algorithms that handle paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by, xxhash64

from rollbook.operators.columns import union_all
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_UNREACHABLE = 1 << 60


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node of the undirected edges `(a, b)`.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours. Ranks
    are rehashed each time, so the graph is expected to shrink by a constant fraction whatever its
    shape. The first iteration ranks by value, which resolves stars centred on their smallest node.
    """
    edges, n_edges = materialize_with_count(edges.select("a", "b"))
    mappings: list[DataFrame] = []
    while n_edges:
        rank = xxhash64("b", lit(len(mappings))) if mappings else col("b")
        neighbours = _symmetrize_edges(edges).selectExpr(
            "a AS node", "explode(array(a, b)) AS b"
        )
        mapping = materialize(
            neighbours.groupBy("node").agg(min_by("b", rank).alias("component"))
        )
        mappings.append(mapping)
        relabelled = lookup(edges, mapping.toDF("a", "new_a"), "a")
        relabelled = lookup(
            relabelled, mapping.toDF("b", "new_b"), "b", keys_from=edges
        )
        contracted = relabelled.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges, n_edges = materialize_with_count(contracted.where("a != b").distinct())

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = lookup(mapping, labels.toDF("component", "final"), "component")
        labels = materialize(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def topological_levels(nodes: DataFrame) -> DataFrame:
    """Return the 1-based topological level of each `node` in the column `turn`.

    `nodes` has one row per node: `node`, `next` (its only dependent, or null) and `can_go`. The
    level is null if the node is blocked (not `can_go`), depends on a blocked node, or is in a cycle.
    Uses pointer jumping: each iteration propagates a node's level to `next`, then doubles the stride.
    """
    state = nodes.selectExpr("node", "next", f"if(can_go, 1L, {_UNREACHABLE}) AS turn")
    stride, may_have_more_levels = 1, True
    while may_have_more_levels:
        jumped = lookup(
            state, state.selectExpr("node AS next", "next AS beyond"), "next"
        )
        messages = state.where("next IS NOT NULL").selectExpr(
            "next AS node", f"turn + {stride} AS turn"
        )
        updates = union_all(
            [jumped.selectExpr("node", "beyond AS next", "turn"), messages]
        )
        stride *= 2
        # Levels below the stride are final. Levels are contiguous, so stop if the last one is empty.
        state, metrics = materialize_with_metrics(
            updates.groupBy("node").agg(
                F.max("next").alias("next"), F.max("turn").alias("turn")
            ),
            {"last_final": count_if(col("turn") == stride - 1)},
        )
        may_have_more_levels = metrics["last_final"] > 0
    return state.selectExpr("node", f"if(turn < {stride}, turn, NULL) AS turn")
