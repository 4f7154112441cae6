"""Tests that evaluate the models on held-out data."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, lit

from rollbook.learning import linkage
from rollbook.learning.fields import predict_fields
from rollbook.learning.logistic import fit_logistic
from rollbook.learning.reenrolment import predict_reenrolment
from rollbook.queries import matching
from rollbook.sources.dataset import Dataset
from tests.support.tables import to_multiset, read_rows


def test_reenrolment_model_meets_auc_threshold(spark, large_data):
    predictions = matching.predict_reenrolment(spark, large_data).toPandas()
    n_positive = predictions.reenrolled.sum()
    n_negative = (~predictions.reenrolled).sum()
    positive_rank_sum = predictions.probability.rank()[predictions.reenrolled].sum()
    assert (positive_rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.7
    assert predictions.probability.between(0, 1).all()


def test_reenrolment_scores_all_students_without_future_data_leakage(
    spark, tangled_data
):
    students_by_year = defaultdict(set)
    for row in read_rows(tangled_data, "inscriptions"):
        if row["code_etudiant"] is not None:
            students_by_year[(row["annee_universitaire"] or "")[:4]].add(
                row["code_etudiant"]
            )
    predictions = matching.predict_reenrolment(spark, tangled_data).collect()
    expected = {
        student: student in students_by_year["2023"]
        for student in students_by_year["2022"]
    }
    assert {row[0]: row.reenrolled for row in predictions} == expected

    data = Dataset(spark, tangled_data)
    history_df = data["inscriptions"].where("annee_universitaire < '2023'")
    history_only_scores = {
        row[0]: row[1]
        for row in predict_reenrolment(history_df, data["etudiants"], 2022).collect()
    }
    assert history_only_scores == pytest.approx(
        {row[0]: row.probability for row in predictions}
    )


@pytest.mark.parametrize(
    ("data", "accuracy"), [("medium_data", 0.5), ("large_data", 0.75)]
)
def test_field_prediction_meets_accuracy_threshold(spark, request, data, accuracy):
    subjects = matching.predict_missing_domaine(
        spark, request.getfixturevalue(data)
    ).collect()
    labelled = [row for row in subjects if row.domaine_code is not None]
    n_correct = sum(row.domaine_code == row.predicted_code for row in labelled)
    assert n_correct >= accuracy * len(labelled)
    assert {row.predicted_code for row in subjects} <= {
        row.domaine_code for row in labelled
    }


def test_field_prediction_has_no_target_leakage(spark):
    schema = "id_mention string, domaine_code string, label string"
    rows = [("a", "X", "one"), ("b", "Y", None), ("c", None, "One")]
    subjects_df = spark.createDataFrame(rows, schema)
    subjects_df = subjects_df.withColumns(
        {"code_mention": lit(""), "composante_code": lit(None)}
    )
    predictions_df = predict_fields(subjects_df).drop("domaine_code")
    assert dict(predictions_df.collect()) == {"a": "Y", "b": "X", "c": "X"}
    assert predict_fields(subjects_df.where("id_mention = 'c'")).collect() == [
        ("c", None, None)
    ]


def test_linkage_precision_and_recall_on_held_out_cards(spark, large_data):
    students = read_rows(large_data, "etudiants")
    card_by_student = {
        row["code_etudiant"]: re.sub("[^0-9]", "", row["cin"] or "") for row in students
    }
    card_counts = Counter(card_by_student.values())
    students_by_card = defaultdict(list)
    for code, card in sorted(card_by_student.items()):
        if card.endswith(tuple("13579")) and card_counts[card] <= 10:
            students_by_card[card].append(code)
    true_pairs = {
        pair for codes in students_by_card.values() for pair in combinations(codes, 2)
    }

    matches = matching.learn_student_matches(spark, large_data).collect()
    predicted_pairs = {
        (a, b)
        for a, b, _ in matches
        if card_by_student[a] in students_by_card
        and card_by_student[b] in students_by_card
    }
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.65 * len(predicted_pairs)
    assert all(a < b and 0 <= score <= 1 for a, b, score in matches)


def test_linkage_matches_all_pairs_in_large_duplicate_clusters(spark, medium_data):
    students_df = Dataset(spark, medium_data)["etudiants"]
    cluster_sizes = {"A": 11, "Z": 90}
    clusters = {
        name: [f"COPY {name} {n:03}" for n in range(size)]
        for name, size in cluster_sizes.items()
    }
    members = [(code, name * 9) for name, codes in clusters.items() for code in codes]
    template_row = students_df.dropna().first().asDict()
    identity_columns = ("nom", "prenoms", "mail", "naissance_lieu")
    duplicates = [
        template_row | dict.fromkeys(identity_columns, value) | {"code_etudiant": c}
        for c, value in members
    ]
    matches_df = linkage.predict_matches(
        students_df.union(spark.createDataFrame(duplicates, students_df.schema))
    )
    pairs_df = matches_df.where("code_a LIKE 'COPY%' AND code_b LIKE 'COPY%'").drop(
        "score"
    )
    assert to_multiset(pairs_df) == to_multiset(
        pair for codes in clusters.values() for pair in combinations(codes, 2)
    )


def test_adding_students_preserves_existing_candidate_pairs(spark, small_data):
    def get_candidate_pairs(df):
        return to_multiset(
            linkage._generate_candidate_pairs(linkage._build_student_profiles(df))
        ).keys()

    students_df = Dataset(spark, small_data)["etudiants"]
    near_duplicates_df = students_df.withColumn(
        "adresse", expr("explode(sequence(1, 12)::array<string>)")
    )
    assert (
        set()
        < get_candidate_pairs(students_df)
        < get_candidate_pairs(students_df.union(near_duplicates_df))
    )


def test_logistic_regression_fits_high_cardinality_feature(spark):
    training_df = spark.range(30_000).selectExpr(
        "id % 1500 AS category", "id % 2 = 0 AS label"
    )
    probability = fit_logistic(training_df, ["category"], n_weights=1 << 16)
    assert (
        training_df.where((probability > 0.5) == col("label")).count() >= 0.99 * 30_000
    )


@pytest.mark.parametrize("data", ["tangled_data", "empty_data"])
@pytest.mark.parametrize(
    "query",
    [
        matching.learn_student_matches,
        matching.predict_reenrolment,
        matching.predict_missing_domaine,
    ],
)
def test_models_handle_dirty_and_empty_input(spark, request, query, data):
    rows = query(spark, request.getfixturevalue(data)).collect()
    assert len({row[:2] for row in rows}) == len(rows)
