"""Detect benchmark contamination in documents using only built-in Spark functions.

Each benchmark item is indexed by the SimHash of sliding windows of three sizes: about its full
length, about half of it, and a size that fits between the most edits the similarity threshold
allows. Documents are fingerprinted with the same window sizes and broadcast-joined to that index,
so the corpus is never shuffled. Every fingerprint pair within the Hamming radius is found. Each
match gives the item's likely start offset, and the item-sized passage there is verified exactly.

A copy that meets the threshold contains at least one unchanged window, wherever words are replaced,
inserted or deleted. It is always detected, provided that insertions lengthen it by at most 10%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from rollbook.functions.sql import literals
from rollbook.functions.text import lower_case
from rollbook.llm.corpus import select_id_and_text, filter_by_ids
from rollbook.llm.simhash import compute_window_fingerprints, explode_block_keys
from rollbook.operators.columns import union_all
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize, materialize_with_count

# Lengths are rounded down to these sizes, in bigrams, so items of similar length share window sizes.
_WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 21, 29, 41)
# Document windows start at every third word. Item windows start at every word, so one always aligns.
_STRIDE = 3
_MIN_HALF_WINDOW_SIZE = 7
_SHINGLE_WORDS = 5
_INDEX_ROWS_PER_SCAN = 4_000_000


def _tokenize_with_features(rows: DataFrame, label: str) -> DataFrame:
    """Return the `label` column, the lowercased `words`, and their bigram hashes as `features`."""
    words = regexp_extract_all(lower_case("text"), lit(r"[\p{L}\p{N}]+"), 0)
    bigram_hashes = (
        "transform(slice(words, 2, size(words)), (word, i) -> xxhash64(words[i], word))"
    )
    return rows.select(label, words.alias("words")).selectExpr(
        "*", f"{bigram_hashes} AS features"
    )


def _explode_shingles_sql(words: str) -> str:
    last_words = f"slice({words}, {_SHINGLE_WORDS}, size({words}))"
    shingle = f"array_join(slice({words}, i + 1, {_SHINGLE_WORDS}), ' ')"
    return f"explode(array_distinct(transform({last_words}, (last, i) -> {shingle}))) AS shingle"


def _largest_window_size_sql(limit: str) -> str:
    return f"array_max(filter(array({literals(_WINDOW_SIZES)}), s -> s <= {limit}))"


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return distinct items with at least one shingle, adding an `item` key and two window `sizes`."""
    full_size = f"size(features) - {_STRIDE - 1}"
    half_size = f"greatest((size(features) - 1) div 2 - {_STRIDE - 1}, least({full_size}, {_MIN_HALF_WINDOW_SIZE}))"
    items = _tokenize_with_features(
        benchmark.select("item_id", "text").where("text IS NOT NULL"), "item_id"
    )
    items = items.where(f"size(words) >= {_SHINGLE_WORDS}").distinct()
    sizes = f"array({_largest_window_size_sql(full_size)}, {_largest_window_size_sql(half_size)}) AS sizes"
    return items.selectExpr("*", "xxhash64(item_id, words) AS item", sizes)


def _index(items: DataFrame, sizes: list[int], radius: int) -> DataFrame:
    item_features = items.selectExpr(
        "item", "size(words) AS n_words", "sizes", "features"
    )
    windows = compute_window_fingerprints(item_features, sizes).where(
        "array_contains(sizes, size)"
    )
    return explode_block_keys(windows, radius).selectExpr(
        "block_key",
        "fingerprint AS item_fingerprint",
        "item",
        "start AS item_start",
        "n_words",
    )


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Return `doc_id`, `item`, Hamming `distance`, `first_word` and `passage` for each candidate.

    Passages are padded by 10% on each side. An index too large for a single broadcast is
    partitioned, and the corpus is scanned once per partition.
    """
    size_rows = items.select(explode("sizes")).distinct().collect()
    sizes = [size for (size,) in size_rows] or [_WINDOW_SIZES[0]]
    index, n_rows = materialize_with_count(_index(items, sizes, radius))
    windows = compute_window_fingerprints(
        _tokenize_with_features(select_id_and_text(docs), "doc_id"), sizes, _STRIDE
    )
    probes = explode_block_keys(windows, radius)

    n_scans = n_rows // _INDEX_ROWS_PER_SCAN + 1
    margin = "(n_words div 10 + 1)"
    partition_id = pmod(xxhash64("item", "item_start"), lit(n_scans))
    partitions = (index.where(partition_id == scan) for scan in range(n_scans))
    matches = union_all(
        probes.join(broadcast(partition), "block_key") for partition in partitions
    )
    matches = matches.withColumn(
        "distance", expr("bit_count(fingerprint ^ item_fingerprint)")
    )
    passage_start = f"int(greatest(start - item_start - {margin}, 0))"
    passages = matches.where(col("distance") <= radius).selectExpr(
        "doc_id",
        "item",
        "distance",
        "greatest(start - item_start, 0) AS first_word",
        f"slice(words, {passage_start} + 1, int(n_words + 2 * {margin})) AS passage",
    )
    grouped = passages.groupBy("doc_id", "item", "first_word", "passage")
    return grouped.agg(F.min("distance").alias("distance"))


def _compute_shingle_weights(items: DataFrame, n_items: int) -> DataFrame:
    """Return each item's shingles with integer IDF weights computed across all items."""
    shingles = items.selectExpr("item", "item_id", _explode_shingles_sql("words"))
    weight = expr(f"bigint(1000 * ln(1 + {n_items} / count(*))) AS weight")
    return materialize(
        lookup(shingles, shingles.groupBy("shingle").agg(weight), "shingle")
    )


def _add_guaranteed_window_size(
    items: DataFrame, weights: DataFrame, similarity: float
) -> DataFrame:
    """Append to `sizes` a window size at which every copy meeting `similarity` has an exact match.

    Such a copy retains at least as many shingles as are needed to reach the threshold using the
    highest-weighted ones. Each break between retained shingles loses at least the shingles that
    span it, which bounds the number of contiguous runs.
    """
    item_window = Window.partitionBy("item")
    preceding_window = item_window.orderBy(desc("weight")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_share = F.sum("weight").over(preceding_window) / F.sum("weight").over(
        item_window
    )
    n_kept = (count_if(col("share") < similarity) + 1).alias("n_kept")
    min_shingle_counts = (
        weights.withColumn("share", cumulative_share).groupBy("item").agg(n_kept)
    )

    n_breaks = f"(size(words) - {_SHINGLE_WORDS - 1} - n_kept) div {_SHINGLE_WORDS - 1}"
    run_length = f"ceil(n_kept / ({n_breaks} + 1)) + {_SHINGLE_WORDS - 2}"
    sizes = array_append(
        "sizes", expr(_largest_window_size_sql(f"{run_length} - {_STRIDE - 1}"))
    )
    return materialize(
        items.join(min_shingle_counts, "item").withColumn("sizes", sizes).drop("n_kept")
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 3
) -> DataFrame:
    """Return `doc_id`, `item_id`, `first_word` and `similarity` per matching document-item pair.

    `benchmark` must have `item_id` and `text` columns. Words are lowercased runs of letters and
    digits. Similarity is the weighted fraction of the item's five-word shingles found in a single
    passage; shingles common to many items get lower weights. If several passages match, the best
    is reported, with ties going to the earliest. `first_word` is its word offset in the document.

    Texts are never truncated. Null or empty texts, items with fewer than five words and empty
    inputs produce no matches. Rows with the same id, including null, are reported together. Extra
    columns in either input are ignored.
    """
    items, n_items = materialize_with_count(_prepare_benchmark_items(benchmark))
    weights = _compute_shingle_weights(items, n_items)
    total_weights = materialize(
        weights.groupBy("item", "item_id").agg(F.sum("weight").alias("total"))
    )

    key_cols = ["doc_id", "item", "first_word", "distance"]
    candidates = materialize(
        _find_candidate_passages(
            docs, _add_guaranteed_window_size(items, weights, similarity), radius
        )
    )
    shingles = candidates.selectExpr(
        *key_cols, "xxhash64(passage) AS wording", "passage"
    )
    shingles = shingles.selectExpr(
        *key_cols, "wording", _explode_shingles_sql("passage")
    )
    matched = lookup(shingles, weights.drop("item_id"), ["item", "shingle"], "inner")
    matched = materialize(
        matched.groupBy(*key_cols, "wording").agg(F.sum("weight").alias("weight"))
    )
    scored = lookup(matched, total_weights, "item").withColumn(
        "similarity", expr("weight / total")
    )
    return (
        scored.where(col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(
            expr(
                "min_by(first_word, (-similarity, distance, first_word)) AS first_word"
            ),
            F.max("similarity").alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 3
) -> DataFrame:
    """Drop rows in which `find_leaks` detects a benchmark item, preserving all columns.

    Rows are keyed by a hash of their text, so null and duplicate ids are handled correctly.
    """
    keyed_by_text = docs.select(
        xxhash64("text").alias("doc_id"), "text", struct("*").alias("row")
    )
    leaks = find_leaks(keyed_by_text, benchmark, similarity, radius)
    return filter_by_ids(keyed_by_text.drop("text"), leaks, "anti").select("row.*")
