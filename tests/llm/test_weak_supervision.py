"""Test text metrics against plain-Python counts and the label model against ground truth."""

import re
from collections import Counter

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.weak_supervision import (
    ABSTAIN,
    BAD,
    LabellingRule,
    drop_low_quality,
    estimate_label_model,
    fit_label_model,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_ids_and_texts,
    generate_text,
    shingles,
    words,
)
from tests.support.tables import to_multiset, read_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    tokens, text = words(text, lower=False), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    trigram_counts = Counter(shingles(tokens, 3))
    repeated_positions = {
        n + k
        for n, w in enumerate(shingles(tokens, 3))
        if trigram_counts[w] > 1
        for k in range(3)
    }
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    unusable = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        unusable,
    )


def test_label_model_recovers_rule_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.9, 0.8, 0.8, 0.7, 0.55])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(rng.random((50_000, 7)) < accuracies, true_labels, ~true_labels)
    votes = np.where(rng.random(votes.shape) < 0.2, ABSTAIN, votes)
    rules = [LabellingRule(str(n), "false") for n in range(7)]
    model = estimate_label_model(rules, *np.unique(votes, axis=0, return_counts=True))
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.015)
    assert model.shares == pytest.approx([0.3, 0.7], abs=0.015)


def test_text_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a a a a\n a a a a\n \n \na a a a"),
        (21, "x y z X y z <#> x y z"),
    ]
    rows += [
        (22, generate_text(1, 49)),
        (23, generate_text(1, 50)),
        (24, f"{generate_text(1, 50)} {'ha ' * 50}"),
    ]
    docs_df = create_documents_df(spark, rows)
    scored_df = score_quality(docs_df, fit_label_model(docs_df))
    assert to_multiset(
        scored_df.select("doc_id", *COUNT_COLUMNS, "unusable")
    ) == to_multiset((doc_id, *reference_counts(text)) for doc_id, text in rows)


def test_drops_low_quality_texts_but_keeps_good_text_with_one_bad_vote(spark):
    good_rows = [(n, generate_text(n, 150)) for n in range(100, 160)] + EDGE_CASE_ROWS[
        5:10
    ]
    good_rows.append((200, generate_text(200, 150) + "\nRefrain." * 9))
    # Synthetic low-quality texts: all caps, symbol noise and a navigation menu.
    bad_rows = [
        (n, generate_text(n, 90).upper().replace(" ", "!! ")) for n in range(300, 305)
    ]
    bad_rows += [
        (n, generate_text(n, 90).replace(" ", "### ")) for n in range(305, 310)
    ]
    bad_rows += [
        (n, generate_text(n, 90).replace(" ", "ium | ")) for n in range(310, 315)
    ]
    docs_df = create_documents_df(spark, good_rows + bad_rows + EDGE_CASE_ROWS[:5])
    model = fit_label_model(docs_df)
    assert BAD in score_quality(docs_df, model).where("doc_id = 200").first().votes
    assert to_multiset(
        collect_ids_and_texts(drop_low_quality(docs_df, model), docs_df)
    ) == to_multiset(good_rows)


@pytest.mark.parametrize("n_rows", [0, 40])
def test_drops_no_rows_from_empty_or_clean_corpus(spark, n_rows):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 100)) for n in range(n_rows)]
    )
    assert drop_low_quality(docs_df, fit_label_model(docs_df)).count() == n_rows


def test_job_agrees_with_unseen_ground_truth_labels(spark, medium_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_data, "documents")}
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")}
    scored = queries.quality_verdicts(spark, medium_data).collect()
    assert to_multiset(row[:7] for row in scored) == to_multiset(
        (n, *reference_counts(t)) for n, t in texts.items()
    )
    assert not any(row.kept and row.base_failed for row in scored)
    eval_rows = [row for row in scored if row.doc_id in labels and not row.base_failed]
    is_correct = [row.kept == labels[row.doc_id] for row in eval_rows]
    assert np.mean(is_correct) >= 0.98
