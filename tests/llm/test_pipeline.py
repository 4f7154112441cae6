"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from rollbook.llm import queries
from rollbook.llm.pseudonyms import pseudonymise
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_contiguous_packing,
    create_documents_df,
    replace_words,
    collect_ids_and_texts,
    reference_chunks,
    generate_text,
)
from tests.support.tables import to_multiset

BENCHMARK_ITEM = generate_text(1, 25)
PII_ROW = (
    104,
    f"{generate_text(104, 200)} Write to jo@example.org or call (202) 555-0143.",
)
CLEAN_ROWS = [(n, generate_text(n, 300)) for n in range(110, 130)]
EXTRA_ROWS = [
    (100, generate_text(100, 90).upper().replace(" ", "!! ")),
    (101, generate_text(101, 200)),
    (102, replace_words(generate_text(101, 200), 70)),
    (103, f"{generate_text(103, 200)} {BENCHMARK_ITEM}"),
    PII_ROW,
]


@pytest.fixture
def secret(spark):
    spark.conf.set(queries.SECRET_CONFIG_KEY, "made-up test key")
    yield b"made-up test key"
    spark.conf.unset(queries.SECRET_CONFIG_KEY)


def write_corpus(spark, data_dir, rows, benchmark_rows):
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(benchmark_rows, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, secret):
    rows = EDGE_CASE_ROWS + CLEAN_ROWS + EXTRA_ROWS
    data_dir = write_corpus(spark, tmp_path, rows, [(1, BENCHMARK_ITEM), (None, None)])
    docs_df = queries.read_table(spark, data_dir, "documents")
    affected_ids = {}
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        result_df = spark.read.parquet(f"{data_dir}/{name}")
        input_rows, rows, docs_df = (
            rows,
            collect_ids_and_texts(result_df, docs_df),
            result_df,
        )
        affected_ids[name] = to_multiset(
            doc_id
            for doc_id, _ in (to_multiset(input_rows) - to_multiset(rows)).elements()
        )
    assert affected_ids == {
        "quality_rules": to_multiset([1, 2, 3, 4, 5, None, -9, 100]),
        "near_dedup": to_multiset([6, 102]),
        "decontamination": to_multiset([103]),
        "pii": to_multiset([104]),
    }
    packed_rows = pack(spark, docs_df, data_dir).collect()
    assert_contiguous_packing(packed_rows, 2048)
    expected = reference_chunks(rows, queries.TOKENIZER_FILE, 2048, 0)
    assert to_multiset(
        (*row[:4], bytes(row.ids)) for row in packed_rows
    ) == to_multiset(expected)


def test_run_packs_retained_documents_pseudonymised_with_session_key(
    spark, tmp_path, secret
):
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, CLEAN_ROWS + EXTRA_ROWS, [(1, BENCHMARK_ITEM)]),
    )
    pseudonymised_row = pseudonymise(
        create_documents_df(spark, [PII_ROW]), secret
    ).first()[:2]
    expected = reference_chunks(
        [*CLEAN_ROWS, EXTRA_ROWS[1], pseudonymised_row], queries.TOKENIZER_FILE, 2048, 0
    )
    assert to_multiset(
        (*row[:4], bytes(row.ids)) for row in packed_df.collect()
    ) == to_multiset(expected)


def test_empty_input_returns_no_sequences(spark, tmp_path, secret):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
