"""Run NumPy code over a corpus in chunks of bounded size, and filter documents by id."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.arrays import RaggedArray
from rollbook.operators.joins import lookup
from rollbook.operators.sizing import repartition_small_input
from rollbook.sources.scratch import materialize_with_count

# Intermediate arrays are many times larger than their text; this size keeps them in the CPU cache.
_CHUNK_BYTES = 1 << 19
_CHUNK_BYTES_PER_ROW = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"
_KEYS_PER_TASK = 1 << 21
_BROADCAST_IDS = 2_000_000


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with the empty string.

    Also sets a small Arrow batch size on the session if none is configured. With text data, Spark's
    default batches and their copies would use over 100 MB of off-heap memory per core.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    projected = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return repartition_small_input(projected, ["doc_id"])


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Keep documents whose `doc_id` is (`semi`) or is not (`anti`) in `ids`; null ids never match.

    The ids are counted first. Up to two million are broadcast to avoid shuffling the texts; larger
    sets fall back to a regular join.
    """
    ids, n_ids = materialize_with_count(ids.select("doc_id"))
    if n_ids <= _BROADCAST_IDS:
        return docs.join(broadcast(ids), docs["doc_id"] == ids["doc_id"], how)
    nested_docs = docs.select("doc_id", struct("*").alias("document"))
    return lookup(nested_docs, ids.distinct(), "doc_id", how).select("document.*")


def parse_arrow_schema(schema_ddl: str) -> pa.Schema:
    """Parse a DDL schema string into an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def iter_chunk_slices(
    *columns: pa.Array, n_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices that each cover about `n_bytes` of text, without ever splitting a text."""
    sizes = sum(pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns)
    chunk_ids = np.cumsum(sizes + _CHUNK_BYTES_PER_ROW, dtype=np.int64) // n_bytes
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(chunk_ids)]
    return (slice(start, end) for start, end in pairwise(bounds))


def map_text_batches(
    batch_fn: Callable[[pa.Array], Mapping[str, Any]], schema_ddl: str
) -> Column:
    """Apply `batch_fn` to chunks of `text`, returning its columns as a struct of type `schema_ddl`."""
    schema = parse_arrow_schema(schema_ddl)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.RecordBatch.from_pydict(batch_fn(texts[chunk]), schema)
            for chunk in iter_chunk_slices(texts)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF as nondeterministic so the optimizer does not copy it into each filter on its result.
    return arrow_udf(process_batch, schema_ddl).asNondeterministic()(
        col("text").cast("string")
    )


def _rebatch_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        if last_doc_start := ids.searchsorted(ids[-1]):
            yield pa.concat_batches([*buffer, batch[:last_doc_start]])
            buffer = []
        buffer.append(batch[last_doc_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def map_document_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema_ddl: str,
) -> DataFrame:
    """Map batches of `rows` to `schema_ddl` with `batch_fn`, never splitting a `doc_id` across batches."""
    schema = parse_arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_document(batches):
            yield pa.RecordBatch.from_pydict(batch_fn(batch), schema)

    return (
        rows.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(process_partition, schema_ddl)
    )


def _merge_sorted_counts(partial_counts: list[pa.Table]) -> pa.Table:
    """Merge partial counts that are each sorted by key, using far less memory than hash aggregation."""
    keys, counts = (
        column.to_numpy() for column in pa.concat_tables(partial_counts).columns
    )
    order = keys.argsort(kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return pa.table(
        {"key": keys[group_starts], "n": np.add.reduceat(counts[order], group_starts)}
    )


def count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], RaggedArray]
) -> DataFrame:
    """Count the occurrences (`n`) of each 64-bit `key` returned by `extract_keys` across all texts.

    Each task pre-aggregates its counts and flushes them whenever it has buffered too many keys.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                keys, counts = np.unique(
                    extract_keys(batch["text"][chunk]).values, return_counts=True
                )
                buffer.append(pa.table({"key": keys.view(np.int64), "n": counts}))
                if sum(map(len, buffer)) > _KEYS_PER_TASK:
                    buffer = [_merge_sorted_counts(buffer)]
                    if len(buffer[0]) > _KEYS_PER_TASK // 2:
                        yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_sorted_counts(buffer).to_batches()

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_partition, "key bigint, n bigint")
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def select_frequent_keys(counts: DataFrame, limit: int) -> DataFrame:
    """Filter `counts` by the lowest power-of-two threshold on `n` that leaves at most `limit` rows."""
    bit_length = length(F.bin("n"))
    cumulative_keys, cutoff_bits = 0, 0
    for n_bits, n_keys in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_keys += n_keys
        if cumulative_keys > limit:
            cutoff_bits = n_bits
            break
    return counts.where(bit_length > cutoff_bits)
