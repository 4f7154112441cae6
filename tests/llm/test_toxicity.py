"""Test positive-unlabelled learning on held-out rows. The toxic words are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from rollbook.llm import arrays, queries
from rollbook.llm.arrays import RaggedArray
from rollbook.llm.positive_unlabelled import (
    SparseExamples,
    compute_corrected_risks,
    fit_classifier,
)
from rollbook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support.tables import to_multiset, read_rows

TOXIC_WORDS = ["grumblewort", "SNARK", "blÿghter"]
ROWS = [
    (n, f"{generate_text(n, 40)} {TOXIC_WORDS[n % 3] * (n % 5 == 0)}!")
    for n in range(100, 700)
]


def make_examples(feature_mask):
    features = RaggedArray(
        np.nonzero(feature_mask)[1], arrays.sizes_to_bounds(feature_mask.sum(axis=1))
    )
    return SparseExamples(features, np.ones(feature_mask.sum()))


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id bigint")


def test_negative_class_risk_does_not_fall_below_zero_when_model_can_overfit():
    rng = np.random.default_rng(0)
    positives, unlabelled = (
        make_examples(rng.random((n, 2000)) < 0.005) for n in (50, 500)
    )
    model = fit_classifier(positives, unlabelled, 2000, prior=0.4)
    assert compute_corrected_risks(model, positives, unlabelled, 0.4)[1] > -0.02


def test_detects_unlabelled_toxic_texts_and_scores_edge_cases(spark):
    docs_df = create_documents_df(spark, ROWS + EDGE_CASE_ROWS)
    positive_ids_df = ids(spark, [*range(100, 700, 10), None, 0])
    model = fit_toxicity(
        docs_df, positive_ids_df.union(positive_ids_df), prior=0.2, max_unlabelled=400
    )
    long_toxic_row = (1000, f"{LONG_TEXT} snark")
    scores = score_toxicity(
        create_documents_df(spark, [*ROWS, *EDGE_CASE_ROWS, long_toxic_row]), model
    ).collect()
    expected = [(n, n % 5 == 0) for n, _ in [*ROWS, long_toxic_row]] + [
        (n, False) for n, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (doc_id, score >= 0.5) for doc_id, score in scores
    ) == to_multiset(expected)
    assert all(0 <= score <= 1 for _, score in scores)


@pytest.mark.parametrize("nearly", [False, True], ids=["exact copies", "near copies"])
def test_heavily_duplicated_toxic_text_is_still_classified_as_toxic(
    spark, tmp_path, nearly
):
    text = dict(ROWS)[100]
    duplicates = [
        (n, replace_words(text, n % 40, tag=n) if nearly else text)
        for n in range(1000, 1300)
    ]
    labels = {n: int(n % 5 == 0 or n >= 1000) for n, _ in ROWS + duplicates}
    labels_df = spark.createDataFrame(
        list(labels.items())[::2], "doc_id bigint, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    create_documents_df(spark, ROWS + duplicates).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scored = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert len(scored) == len(labels)
    assert sum(row.predicted != labels[row.doc_id] for row in scored) == 0


@pytest.mark.parametrize("rows", [[], ROWS[:5]], ids=["no documents", "none confirmed"])
def test_scores_default_to_prior_without_positive_examples(spark, rows):
    model = fit_toxicity(create_documents_df(spark, rows), ids(spark, []), prior=0.1)
    scores = score_toxicity(create_documents_df(spark, rows), model).collect()
    assert [score for _, score in scores] == pytest.approx([0.1] * len(rows))


def test_job_meets_recall_and_precision_targets_on_held_out_documents(
    spark, large_data
):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_data, "labels")}
    scored = queries.toxicity_scores(spark, large_data).where("held_out").collect()
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted) for row in scored if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, medium_data, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, medium_data, t) for t in ("documents", "labels")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    before_df, after_df = (
        queries.toxicity_scores(spark, str(path)) for path in (medium_data, tmp_path)
    )
    assert to_multiset(before_df) == to_multiset(after_df)
