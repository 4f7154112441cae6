"""Character, word and line counts used as text quality signals."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from rollbook.llm import arrays
from rollbook.llm.arrays import RaggedArray, WordSpans, build_byte_mask
from rollbook.llm.corpus import map_text_batches

MEASURES = {
    "word_chars": "code points in words",
    "n_letters": "A-Z, a-z and all code points beyond ASCII",
    "n_capitals": "A-Z",
    "n_symbols": "characters of #*$%&|<>",
    "n_exclamations": "exclamation marks",
    "n_words": "runs of characters other than ASCII white space",
    "n_plain_words": "words that begin with a letter and end with a small one",
    "n_short_words": "plain words of up to four bytes, as function words are",
    "n_noisy_words": "words that end in a symbol or in a doubled punctuation mark",
    "n_stutters": "words equal to the word before",
    "n_repeat_words": "words in a three-word window that occurs twice or more",
    "n_lines": "lines with a word",
    "n_sentence_lines": "lines that end with one full stop, question or exclamation mark or quote",
    "n_dup_lines": "lines with a word that equal an earlier line",
}

_REPEAT_NGRAM_SIZE = 3
_NON_ASCII_MASK = np.arange(256) >= 0x80
_CHAR_START_MASK = np.arange(256) >> 6 != 0b10
_UPPERCASE_MASK = build_byte_mask(string.ascii_uppercase.encode())
_LOWERCASE_MASK = build_byte_mask(string.ascii_lowercase.encode()) | _NON_ASCII_MASK
_SYMBOL_MASK = build_byte_mask(b"#*$%&|<>")
_PUNCTUATION_MASK = build_byte_mask(string.punctuation.encode())
_SENTENCE_END_MASK = build_byte_mask(b'.?!"')
_CHARACTER_CLASS_MASKS = {
    "word_chars": arrays.NON_WHITESPACE_MASK & _CHAR_START_MASK,
    "n_letters": (_UPPERCASE_MASK | _LOWERCASE_MASK) & _CHAR_START_MASK,
    "n_capitals": _UPPERCASE_MASK,
    "n_symbols": _SYMBOL_MASK,
    "n_exclamations": build_byte_mask(b"!"),
}


def _flag_duplicates(hashes: RaggedArray, *, first_too: bool) -> np.ndarray:
    per_text_keys = (
        hashes.values + hashes.owners.astype(np.uint64) * arrays.GOLDEN_RATIO_64
    )
    return pd.Index(per_text_keys).duplicated(keep=False if first_too else "first")


def _compute_character_counts(text: RaggedArray) -> dict[str, np.ndarray]:
    bin_idx = np.repeat(256 * np.arange(len(text.sizes)), text.sizes) + text.values
    histograms = np.bincount(bin_idx, minlength=256 * len(text.sizes)).reshape(-1, 256)
    return {
        name: histograms[:, mask].sum(axis=1)
        for name, mask in _CHARACTER_CLASS_MASKS.items()
    }


def _flag_repeated_ngram_words(words: RaggedArray) -> np.ndarray:
    ngrams = arrays.shingles(words, _REPEAT_NGRAM_SIZE)
    starts = arrays.concat_ranges(words.bounds[:-1], ngrams.sizes)[
        _flag_duplicates(ngrams, first_too=True)
    ]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return is_repeated


def _compute_word_counts(words: WordSpans) -> dict[str, np.ndarray]:
    data, hashes = words.text.values, words.hashes()
    first_byte = data[words.starts]
    last_byte = data[words.ends - 1]
    is_plain = (_UPPERCASE_MASK | _LOWERCASE_MASK)[first_byte] & _LOWERCASE_MASK[
        last_byte
    ]
    has_double_punct = _PUNCTUATION_MASK[last_byte] & (
        last_byte == data[words.ends - 2]
    )
    equals_previous = np.zeros(len(first_byte) + 1, bool)
    equals_previous[1:-1] = hashes.values[1:] == hashes.values[:-1]
    equals_previous[hashes.bounds] = False
    return {
        "n_words": hashes.sizes,
        "n_plain_words": hashes.sums(is_plain),
        "n_short_words": hashes.sums(is_plain & (words.ends - words.starts <= 4)),
        "n_noisy_words": hashes.sums(_SYMBOL_MASK[last_byte] | has_double_punct),
        "n_stutters": hashes.sums(equals_previous[:-1]),
        "n_repeat_words": hashes.sums(_flag_repeated_ngram_words(hashes)),
    }


def _compute_line_counts(words: WordSpans) -> dict[str, np.ndarray]:
    data = words.text.values
    ends = np.flatnonzero(data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    words_before_end = np.searchsorted(words.starts, ends)
    has_words = np.diff(words_before_end, prepend=0) > 0
    starts = starts[has_words]
    ends = ends[has_words]
    last_pos = words.ends[words_before_end[has_words] - 1] - 1
    lines = RaggedArray(
        arrays.hash_spans(data, starts, ends), starts.searchsorted(words.text.bounds)
    )
    return {
        "n_lines": lines.sizes,
        "n_sentence_lines": lines.sums(
            _SENTENCE_END_MASK[data[last_pos]] & (data[last_pos] != data[last_pos - 1])
        ),
        "n_dup_lines": lines.sums(_flag_duplicates(lines, first_too=False)),
    }


def _compute_batch_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    words = arrays.split_words(arrays.encode_utf8(texts))
    return (
        _compute_character_counts(words.text)
        | _compute_word_counts(words)
        | _compute_line_counts(words)
    )


def compute_text_measures() -> Column:
    """Return a struct of all `MEASURES` over the full `text`; all zero if it is null or empty."""
    return map_text_batches(
        _compute_batch_measures, ", ".join(f"{name} bigint" for name in MEASURES)
    )
