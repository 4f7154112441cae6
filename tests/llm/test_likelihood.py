"""Test language model scores against a byte-level, dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, shiftright

from rollbook.llm import queries
from rollbook.llm.likelihood import score_texts
from rollbook.llm.ppm import train_ppm
from rollbook.llm.unigrams import train_unigrams
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text, words
from tests.support.tables import read_rows

TRAINING_ROWS = [(n, generate_text(n, 300)) for n in range(20, 26)] + [
    (26, "Abracadabra"),
    (27, None),
]


def count_ngrams(text, order):
    data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return Counter((data[n - order : n], data[n]) for n in range(order, len(data)))


def reference_ppm(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        for (context, symbol), n in count_ngrams(text, order).items():
            for backoff in range(order + 1):
                trie[context[backoff:]][symbol] += n

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                s: n for s, n in trie[context[backoff:]].items() if s not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        n * math.log10(probability(*ngram))
        for ngram, n in count_ngrams(text, order).items()
    )


@pytest.mark.parametrize(("order", "broadcast_keys"), [(2, 0), (3, 10**6), (4, 500)])
def test_ppm_scores_match_reference_for_any_broadcast_limit(
    spark, order, broadcast_keys
):
    rows = [*EDGE_CASE_ROWS, *TRAINING_ROWS]
    model = train_ppm(create_documents_df(spark, TRAINING_ROWS), order)
    scored = score_texts(
        create_documents_df(spark, rows), {"ppm": model}, broadcast_keys
    ).collect()
    reference_score = reference_ppm([text for _, text in TRAINING_ROWS], order)
    expected = sorted((str(doc_id), reference_score(text)) for doc_id, text in rows)
    actual = sorted((str(row.doc_id), row.ppm_log10_prob) for row in scored)
    assert actual == [(doc_id, pytest.approx(score)) for doc_id, score in expected]


def test_ppm_probabilities_sum_to_one_per_context(spark):
    contexts = [b"abra", b"zzra", b"qqqq", b"\xff" * 4, b"ba. "]
    keys = [
        (int.from_bytes(context) << 8 | s,) for context in contexts for s in range(256)
    ]
    model = train_ppm(create_documents_df(spark, TRAINING_ROWS))
    predictions_df = model.predict(spark.createDataFrame(keys, "key bigint"))
    totals_df = predictions_df.groupBy(shiftright("key", 8)).agg(
        expr("sum(pow(10, log10_prob))")
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx(
        [1] * len(contexts)
    )


def test_models_handle_empty_training_and_scoring_input(spark):
    empty_df = create_documents_df(spark, [])
    models = {"words": train_unigrams(empty_df), "ppm": train_ppm(empty_df)}
    (row,) = score_texts(create_documents_df(spark, [(1, "a b")]), models).collect()
    assert row == (1, 3, 0, 0.0, 4, 0, pytest.approx(-4 * math.log10(256)))
    assert score_texts(empty_df, models).count() == 0


def test_job_computes_exact_word_counts_and_holds_out_one_seventh(spark, small_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_data, "documents")}
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    counts = Counter(
        w for n in texts.keys() - held_out for w in [*words(texts[n]), None]
    )
    scored = queries.language_model_scores(spark, small_data).collect()
    assert len(scored) == len(texts)
    for row in scored:
        train_counts = [counts[word] for word in [*words(texts[row.doc_id]), None]]
        expected_log_prob = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in train_counts
        )
        expected_counts = (
            len(train_counts),
            sum(map(bool, train_counts)),
            counts.total(),
        )
        assert row[1:6] == (
            row.doc_id in held_out,
            *expected_counts,
            pytest.approx(expected_log_prob),
        )


def test_unseen_text_scores_higher_than_shuffled_text(spark):
    text = generate_text(99, 200)
    rows = [(1, text), (2, "".join(random.Random(0).sample(text, len(text))))]
    scored_df = score_texts(
        create_documents_df(spark, rows),
        {"ppm": train_ppm(create_documents_df(spark, TRAINING_ROWS))},
    )
    scores = dict(scored_df.select("doc_id", "ppm_log10_prob").collect())
    assert scores[2] < 2 * scores[1] < 0
