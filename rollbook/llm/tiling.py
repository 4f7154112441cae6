"""Assign texts to tiles: partitions small enough for one task to compare pairwise.

A `circle` is a candidate set: the documents of buckets that share a member or a group, keyed by
that member or group. The planners read only ids and weights, and return tile assignments with the
columns `doc_id`, `group` (the document's known group), `circle` and `tile`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, greatest

from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize

# Weight is the size in bytes plus a fixed overhead, which also bounds the number of texts per tile.
WEIGHT_EXPR = "octet_length(text) + 2048L AS weight"
# Cost is quadratic in the texts per tile, and small tiles connect a duplicate cluster just as well.
_TEXTS_PER_RANDOM_TILE = 48


def _partition_count(partition_bytes: int) -> Column:
    return expr(f"least(bigint(ceil(sum(weight) / {partition_bytes})), count(*))")


def assign_random_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign each member to a random tile in each of its `circles`, at linear cost.

    Every tile also includes its candidate set's lowest-id member. Members assigned twice make the
    tiles overlap, which keeps a large duplicate cluster connected.
    """
    memberships = members.selectExpr(
        "doc_id", "weight", "posexplode(circles) AS (turn, circle)"
    )
    n_tiles = greatest(
        _partition_count(tile_bytes), ceil(count("*") / _TEXTS_PER_RANDOM_TILE)
    )
    tile_counts = materialize(
        memberships.groupBy("circle").agg(n_tiles.alias("n_tiles"))
    )
    tile_sql = "pmod(xxhash64(turn, doc_id), n_tiles) AS tile"
    member_tiles = lookup(memberships, tile_counts, "circle").selectExpr(
        "doc_id", "circle", tile_sql
    )
    anchor_tiles = tile_counts.selectExpr(
        "circle AS doc_id", "circle", "explode(sequence(0, n_tiles - 1))"
    )
    return (
        member_tiles.union(anchor_tiles).distinct().withColumn("group", col("doc_id"))
    )


def exhaustive_seats(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign tiles covering every pair in a `circle`, except pairs within its largest `group`.

    Members outside the largest group are flagged as `stray`. Each block of those members shares a
    tile with every other block.
    """
    group_weights = members.groupBy("circle", "group").agg(
        F.sum("weight").alias("weight")
    )
    largest_groups = group_weights.groupBy("circle").agg(
        expr("max_by(group, (weight, group)) AS core")
    )
    members = lookup(members, materialize(largest_groups), "circle")
    members = members.withColumn("stray", expr("group != core"))
    block_counts = (
        members.groupBy("circle", "stray")
        .agg(_partition_count(tile_bytes).alias("n"))
        .groupBy("circle")
        .agg(expr("sum(if(stray, n, 0)) AS n_stray"), expr("sum(n) AS n_blocks"))
    )
    with_counts = lookup(
        members, materialize(block_counts.where("n_stray > 0")), "circle", "inner"
    )
    hash_sql = "xxhash64(doc_id)"
    own_block_sql = f"if(stray, pmod({hash_sql}, n_stray), n_stray + pmod({hash_sql}, n_blocks - n_stray)) AS own"
    other_blocks_sql = "explode(sequence(0, if(stray, n_blocks, n_stray) - 1)) AS other"
    block_pairs = (
        with_counts.selectExpr("*", own_block_sql)
        .selectExpr("*", other_blocks_sql)
        .where("own != other")
    )
    tile_sql = "least(own, other) * n_blocks + greatest(own, other) AS tile"
    return block_pairs.selectExpr("doc_id", "circle", tile_sql, "group")
