"""Synthetic text, edge-case rows and pure-Python reference tokenization and shingling."""

import os
import random
import re
import string
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ke di fo gu la mé ni po ru sa te vi wo zü".split()

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    a b bucket bytes carried component_id count cuts digest document end features ids kept key
    leader length licenses measures n n_words new offset piece row row_id score sequence_id size
    sketch spans start tile votes words
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random sentences with varying word lengths, a few sentences per line."""
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))
        parts.append(word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0])
    return "".join(parts).rstrip(". \n") + "."


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"x{tag}y{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def shingles(tokens: list[str], width: int) -> list[tuple]:
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


LONG_TEXT = generate_text(0, 120_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, "One"),
    (5, "ÉTÉ\u00a0été\u2003İ 😀\x00 e\u0301\r\nline\r\nline\r\n\n\nline"),
    (6, generate_text(6, 80)),
    (6, generate_text(6, 80)),
    (7, generate_text(7, 70)),
    (7, generate_text(70, 70)),
    (None, generate_text(8, 60)),
    (None, None),
    (-9, "x" * 70_001 + " " + "x" * 70_000 + "y"),
    (2**62, LONG_TEXT),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame, adding `CONFLICTING_COLUMNS` and a null `lang` column."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS} | {
        "lang": lit(None).cast("string")
    }
    return df.withColumns(extra_columns)


def collect_ids_and_texts(result_df: DataFrame, docs_df: DataFrame) -> list[tuple]:
    """Collect `(doc_id, text)` pairs, asserting that the schema and extra columns are preserved."""
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert all(row[2:] == (*CONFLICTING_COLUMNS, None) for row in rows)
    return [row[:2] for row in rows]


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a corpus folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(
    rows: list[tuple], tokenizer_name: str, capacity: int, eos_id: int
) -> list[tuple]:
    """Tokenize each text in one pass and return its `(doc_id, piece, start, length, ids)` chunks."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def assert_contiguous_packing(packed_rows: list[Row], capacity: int) -> None:
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
