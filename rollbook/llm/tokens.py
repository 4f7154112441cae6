"""Encode texts with a pretrained tokenizer and split the token ids to fit a sequence length."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rollbook.llm import arrays
from rollbook.llm.arrays import RaggedArray
from rollbook.llm.corpus import (
    parse_arrow_schema,
    iter_chunk_slices,
    select_id_and_text,
)

_PIECE_FIELDS = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 1_200_000
_REMEMBERED_IDS = 1 << 23
_WORDS_PER_SEQUENCE = 256


class _WordTokenCache:
    """A bounded cache of token ids per word, stored in flat arrays.

    Word hashes are kept sorted, alongside the offset and length of their ids in a shared buffer.
    The buffer is preallocated, since growing it would fragment the worker's heap.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._narrow_id = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._starts = self._sizes = np.zeros(0, np.int32)
        self._ids, self._n_ids = np.empty(2 * _REMEMBERED_IDS, self._narrow_id), 0

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.zeros(0, _TOKEN_ID_DTYPE)]
        sizes = [np.zeros(0, np.int64)]
        for batch in batched(words, _WORDS_PER_SEQUENCE):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, _TOKEN_ID_DTYPE))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return np.concatenate(ids), np.concatenate(sizes)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self._encode(words)
        insert_idx = self._hashes.searchsorted(hashes)
        bounds = self._n_ids + arrays.sizes_to_bounds(sizes)
        if bounds[-1] > len(self._ids):
            self._ids = np.resize(self._ids, bounds[-1])
        self._ids[bounds[0] : bounds[-1]] = ids
        self._n_ids = bounds[-1]
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._starts = np.insert(self._starts, insert_idx, bounds[:-1])
        self._sizes = np.insert(self._sizes, insert_idx, sizes)

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text by concatenating the ids of its words."""
        if self._n_ids > _REMEMBERED_IDS:
            self._forget()
        words = arrays.split_words(arrays.encode_utf8(texts))
        unique_hashes, inverse = np.unique(words.hashes().values, return_inverse=True)
        word_idx = np.empty(len(unique_hashes), int)
        word_idx[inverse] = np.arange(len(inverse))
        insert_idx = self._hashes.searchsorted(unique_hashes)
        is_miss = insert_idx == self._hashes.searchsorted(unique_hashes, "right")

        data = words.text.values.tobytes()
        spans = zip(
            words.starts[word_idx[is_miss]].tolist(),
            words.ends[word_idx[is_miss]].tolist(),
        )
        self._learn(
            unique_hashes[is_miss],
            [data[start:end].decode(errors="replace") for start, end in spans],
        )

        cache_idx = insert_idx + arrays.sizes_to_bounds(is_miss)[:-1]
        starts = self._starts[cache_idx][inverse]
        sizes = self._sizes[cache_idx][inverse]
        ids = self._ids[arrays.concat_ranges(starts, sizes)].astype(_TOKEN_ID_DTYPE)
        return RaggedArray(ids, arrays.sizes_to_bounds(sizes)[words.bounds])


def _encode_whole_texts(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return RaggedArray(
        np.fromiter(chain(*ids), _TOKEN_ID_DTYPE),
        arrays.sizes_to_bounds(np.array(list(map(len, ids)))),
    )


def _build_encoder(definition: str, by_word: bool) -> Callable[[pa.Array], RaggedArray]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _WordTokenCache(tokenizer).ids
        if by_word
        else partial(_encode_whole_texts, tokenizer)
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, max_length: int, eos_id: int
) -> dict:
    ids = np.insert(tokens.values, tokens.bounds[1:], eos_id)
    sizes = tokens.sizes + 1
    n_pieces = -(-sizes // max_length)
    row_idx = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_idx = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(sizes[row_idx] - piece_idx * max_length, max_length)
    return {
        "doc_id": doc_ids.take(row_idx),
        "piece": piece_idx,
        "start": piece_idx * max_length,
        "length": lengths,
        "ids": [piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])],
    }


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    *,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents into one row per piece: `doc_id`, `piece`, `start`, `length` and `ids`.

    Each text is encoded in full and followed by `eos_id`, so a null or empty text yields only that
    id. Only documents longer than `max_length` are split, into full pieces plus a remainder. `ids`
    holds little-endian uint32 values. All rows are processed, including duplicates and null ids.

    `tokenizer_path` is a file in the `tokenizers` library format, read on the driver and broadcast
    to the executors. Set `by_word` if the tokenizer drops whitespace and no token spans it: each
    Python worker then encodes a word once and caches the result, which is about ten times faster.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    schema = parse_arrow_schema(_PIECE_FIELDS)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast across tasks, so an encoder cached in it persists.
        state = broadcast_state.value
        if "encode" not in state:
            state["encode"] = _build_encoder(state["definition"], by_word)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], n_bytes=_CHUNK_BYTES):
                ids = state["encode"](batch["text"][chunk])
                pieces = _split_into_pieces(
                    batch["doc_id"][chunk], ids, max_length, eos_id
                )
                yield pa.RecordBatch.from_pydict(pieces, schema)

    return select_id_and_text(docs).mapInArrow(tokenize_batches, _PIECE_FIELDS)
