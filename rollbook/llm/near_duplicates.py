"""Group near-duplicate documents using SuperMinHash, LSH banding, exact verification and union-find.

Exact duplicates are collapsed first. The remaining documents are bucketed by their signature bands.
Texts are compared in tiles of bounded size, and each tile returns a spanning forest rather than
all matching pairs.

The first pass assigns each text to at most two tiles and merges nearly all duplicates. The second
pass handles buckets that still contain multiple groups. It prunes texts with too many unique
shingles to match any other text, which empties buckets caused by boilerplate, and compares the rest
exhaustively. No link within a bucket is missed, regardless of bucket size.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from rollbook.llm import arrays, superminhash, tiling
from rollbook.llm.corpus import select_id_and_text, map_text_batches, filter_by_ids
from rollbook.llm.tile_links import find_spanning_links
from rollbook.operators.graphs import connected_components
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import (
    materialize,
    materialize_and_cleanup,
    materialize_with_count,
)


class _SimilarityConfig(NamedTuple):
    """Shingle `width` in words, and the minimum Jaccard similarity (`percent`) to link two texts."""

    width: int
    percent: int


def _compute_sketches(docs: DataFrame, width: int, n_bands: int) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> dict:
        shingle_sets = arrays.build_shingle_sets(texts, width)
        buckets = superminhash.compute_band_keys(shingle_sets, n_bands)
        return {"n_shingles": shingle_sets.sizes, "buckets": buckets.to_arrow()}

    sketches = docs.select(
        "doc_id",
        unhex(sha2("text", 256)).alias("digest"),
        expr(tiling.WEIGHT_EXPR),
        map_text_batches(
            sketch_batch, "n_shingles bigint, buckets array<bigint>"
        ).alias("sketch"),
    )
    return materialize(sketches.select("doc_id", "digest", "weight", "sketch.*"))


def _deduplicate_exact(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per distinct text, and links `(a, b)` to its exact duplicates."""
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize(
        eligible.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_copies"),
            *(first(name).alias(name) for name in ("weight", "buckets")),
        )
    )
    duplicated = representatives.where("n_copies > 1").selectExpr(
        "digest", "doc_id AS a"
    )
    exact_links = lookup(
        eligible.selectExpr("digest", "doc_id AS b"), duplicated, "digest", "inner"
    )
    return representatives, exact_links.select("a", "b").where("a != b")


def _filter_multi_group_buckets(docs: DataFrame, blocking_key: Column) -> DataFrame:
    """Return a row per document and multi-`group` bucket, with `blocking_key` aliased as `circle`."""
    exploded = docs.withColumn("bucket", explode("buckets")).drop("buckets")
    has_multiple_groups = expr("min(group) < max(group) AS mixed")
    multi_group_buckets = (
        exploded.groupBy("bucket")
        .agg(blocking_key.alias("circle"), has_multiple_groups)
        .where("mixed")
    )
    members = exploded.select("doc_id", "group", "weight", "bucket")
    return lookup(
        members, materialize(multi_group_buckets.drop("mixed")), "bucket", "inner"
    )


def _find_lsh_candidates(representatives: DataFrame) -> DataFrame:
    """Return documents with shared `buckets`, sampling up to two lower-id blocking keys (`circles`)."""
    sample_exprs = (
        f"min_by(circle, xxhash64({seed}, doc_id, bucket)) FILTER (WHERE circle < doc_id)"
        for seed in range(2)
    )
    bucket_members = _filter_multi_group_buckets(
        representatives.withColumn("group", col("doc_id")), F.min("group")
    )
    return bucket_members.groupBy("doc_id").agg(
        F.max("weight").alias("weight"),
        collect_set("bucket").alias("buckets"),
        expr(f"array_compact(array({', '.join(sample_exprs)})) AS circles"),
    )


def _filter_by_shingle_overlap(
    texts: DataFrame, config: _SimilarityConfig
) -> DataFrame:
    """Return ids of texts that share enough shingles with all other texts combined to allow a match."""

    def shingle_batch(batch: pa.Array) -> dict:
        return {"shingles": arrays.build_shingle_sets(batch, config.width).to_arrow()}

    shingle_sets = texts.select(
        "number", map_text_batches(shingle_batch, "shingles array<bigint>").alias("set")
    )
    shingles = shingle_sets.selectExpr(
        "number", "size(set.shingles) AS size", "explode(set.shingles) AS key"
    )
    owner_aggs = (F.min(name).alias(name) for name in ("number", "size"))
    unique_shingles = (
        shingles.groupBy("key").agg(count("*").alias("n"), *owner_aggs).where("n = 1")
    )
    below_threshold = f"100 * (size - count) < {config.percent}L * size"
    unmatchable = (
        unique_shingles.groupBy("number", "size").count().where(below_threshold)
    )
    return texts.join(unmatchable, "number", "anti").select("doc_id")


def _verify_candidate_links(
    assignments: DataFrame, texts: DataFrame, config: _SimilarityConfig
) -> DataFrame:
    """Return links `(a, b)` connecting groups that have similar texts in the same tile."""
    assigned_texts = lookup(
        materialize(assignments), texts.select("doc_id", "text"), "doc_id", "inner"
    )
    tiles = assigned_texts.drop("doc_id").groupBy("circle", "tile")
    return tiles.applyInArrow(
        lambda tile: find_spanning_links(tile, *config), "a bigint, b bigint"
    )


def _find_unresolved_candidates(
    candidates: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: _SimilarityConfig,
) -> DataFrame:
    """Return `doc_id`, `group`, `weight` and `circle` for documents that could merge two groups."""
    labeled = candidates.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labeled = materialize(labeled.withColumn("group", coalesce("component", "doc_id")))
    # Key each bucket by its first linked document's component, so related buckets share a `circle`.
    first_component = expr(
        "min_by(component, doc_id) FILTER (WHERE component IS NOT NULL)"
    )
    bucket_members = _filter_multi_group_buckets(
        labeled, coalesce(first_component, F.min("group"))
    )
    members = materialize(bucket_members.drop("bucket").distinct())
    return members.join(
        _filter_by_shingle_overlap(filter_by_ids(texts, members), config),
        "doc_id",
        "semi",
    )


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, config: _SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Return `node` and `component` for every document id that is linked to another."""
    representatives, exact_links = _deduplicate_exact(sketches)
    candidates = materialize(_find_lsh_candidates(representatives))
    texts = filter_by_ids(docs, candidates).distinct()
    texts = materialize(texts.withColumn("number", monotonically_increasing_id()))

    assignments = tiling.assign_random_tiles(candidates, tile_bytes)
    components = connected_components(
        _verify_candidate_links(assignments, texts, config).union(exact_links)
    )
    unresolved, n_unresolved = materialize_with_count(
        _find_unresolved_candidates(candidates, components, texts, config)
    )
    if not n_unresolved:
        return components

    assignments = tiling.exhaustive_seats(unresolved, tile_bytes)
    merged = connected_components(_verify_candidate_links(assignments, texts, config))
    relabeled = lookup(components, merged.toDF("component", "merged"), "component")
    relabeled = relabeled.selectExpr("node", "coalesce(merged, component) AS component")
    return materialize(relabeled.union(merged).distinct())


def _assign_duplicate_groups(
    docs: DataFrame, config: _SimilarityConfig, miss_rate: float, tile_bytes: int
) -> DataFrame:
    n_bands = superminhash.compute_band_count(config.percent / 100, miss_rate)
    sketches = _compute_sketches(docs, config.width, n_bands)
    components = _find_duplicate_components(docs, sketches, config, tile_bytes)
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    labels = lookup(components, min_ids, "component").selectExpr(
        "node AS doc_id", "least"
    )
    return (
        sketches.join(labels, "doc_id", "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(least, doc_id) AS component_id")
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
    tile_bytes: int = 1 << 21,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the group's lowest id) and `kept` per row.

    Two documents are linked if the Jaccard similarity of their `width`-word shingle sets, after
    ASCII lowercasing, is at least `percent`. Every link is verified on the complete shingle sets of
    the full texts. The false negative rate is `miss_rate` at the threshold and lower above it.

    A text shorter than `width` words is a single shingle. Null texts and texts with no words are
    never linked. Rows with the same id count as one document, and all of them are returned. Rows
    with a null id are never linked, have a null component and are kept. Empty input produces empty
    output, and extra columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "the width must be positive, and the percentage between 1 and 100"
        )
    build_groups = partial(
        _assign_duplicate_groups,
        select_id_and_text(docs),
        _SimilarityConfig(width, percent),
        miss_rate,
        tile_bytes,
    )
    return materialize_and_cleanup(docs.sparkSession, build_groups)


def _deduplicate_by_text(docs: DataFrame) -> DataFrame:
    rows = docs.select(
        "doc_id", sha2("text", 256).alias("digest"), struct("*").alias("row")
    )
    min_hash_row = expr("min_by(row, xxhash64(to_json(row))) AS row")
    deduplicated = rows.groupBy("doc_id", "digest").agg(min_hash_row)
    with_text = deduplicated.where("digest IS NOT NULL")
    without_text = deduplicated.join(
        with_text.select("doc_id").distinct(), "doc_id", "anti"
    )
    return with_text.union(without_text).select("row.*")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the lowest-id document in each group from `near_duplicate_groups`, with all its columns.

    If that id appears on multiple rows, one row is kept per distinct text, and a row with null text
    is kept only if the id has no other text. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, width, percent)
    duplicate_ids = materialize(
        groups.groupBy("doc_id", "kept").count().where("count > 1 OR NOT kept")
    )
    retained_docs = filter_by_ids(docs, duplicate_ids, "anti")
    repeated_ids = duplicate_ids.where("kept")
    if repeated_ids.isEmpty():
        return retained_docs
    return retained_docs.union(_deduplicate_by_text(filter_by_ids(docs, repeated_ids)))
