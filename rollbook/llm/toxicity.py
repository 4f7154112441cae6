"""Score toxicity from confirmed toxic examples and unlabelled text, with no negative examples.

A text's terms are its words and their prefixes. Indicator terms (`cues`) are significantly more
frequent in the confirmed examples than in the whole corpus. A linear model over them is trained on
the non-negative positive-unlabelled risk. Each has a presence feature, so a long text cannot dilute
an insult, and a density feature, so a mostly harmless word need not cause a false positive.

A text and its exact and near duplicates form a cluster (`family`), which counts once in training.
A frequently reposted insult would otherwise look like ordinary language.
"""

from __future__ import annotations

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, xxhash64

from rollbook.llm import arrays
from rollbook.llm.arrays import RaggedArray
from rollbook.llm.corpus import (
    count_keys,
    select_id_and_text,
    map_text_batches,
    filter_by_ids,
)
from rollbook.llm.near_duplicates import near_duplicate_groups
from rollbook.llm.positive_unlabelled import (
    SparseExamples,
    LinearClassifier,
    fit_classifier,
)
from rollbook.sources.scratch import materialize, materialize_with_count

_LETTER_MASK = arrays.build_byte_mask(
    string.ascii_letters.encode() + bytes(range(0x80, 0x100))
)
_STEM_BYTE_LENGTHS = (4, 5, 6, 7)
# Densities are measured per this many terms (about 100 words). It is also the smoothing constant.
_DENSITY_TERMS = 300


class ToxicityModel(NamedTuple):
    """The indicator term hashes and a classifier with two weights per term."""

    cues: np.ndarray
    classifier: LinearClassifier


def _extract_term_hashes(texts: pa.Array) -> RaggedArray:
    words = arrays.split_words(arrays.encode_utf8(texts, lower=True), _LETTER_MASK)
    first_bytes = arrays.sliding_uint64_view(words.text.values)[words.starts]
    stems = [first_bytes & np.uint64(256**size - 1) for size in _STEM_BYTE_LENGTHS]
    terms = np.column_stack([words.hashes().values, *stems])
    is_long_enough = (words.ends - words.starts)[:, None] >= (0, *_STEM_BYTE_LENGTHS)
    return RaggedArray(terms.ravel(), words.bounds * terms.shape[1]).where(
        is_long_enough.ravel()
    )


def _lookup_term_indices(texts: pa.Array, among: pd.Index) -> RaggedArray:
    """Return the distinct indices of each text's terms in the vocabulary `among`."""
    terms = _extract_term_hashes(texts)
    indices = among.get_indexer(terms.values)
    return RaggedArray(indices, terms.bounds).where(indices >= 0).distinct()


def _extract_features(texts: pa.Array, vocabulary: pd.Index) -> SparseExamples:
    """Build sparse features: `2 * n` is the presence of term `n` and `2 * n + 1` its density."""
    terms = _extract_term_hashes(texts)
    vocab_size = max(len(vocabulary), 1)
    indices = vocabulary.get_indexer(terms.values)
    matches = RaggedArray(indices, terms.bounds).where(indices >= 0)
    pairs, counts = np.unique(
        matches.owners * vocab_size + matches.values, return_counts=True
    )
    text_idx, term_idx = np.divmod(pairs, vocab_size)
    densities = counts * _DENSITY_TERMS / (terms.sizes[text_idx] + _DENSITY_TERMS)
    features = np.column_stack([2 * term_idx, 2 * term_idx + 1]).ravel()
    values = np.column_stack([np.ones(len(term_idx)), densities]).ravel()
    return SparseExamples(
        RaggedArray(features, 2 * text_idx.searchsorted(np.arange(len(texts) + 1))),
        values,
    )


def _fill_null_ids(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null ids with the hash of the text."""
    return select_id_and_text(docs).withColumn(
        "doc_id", coalesce("doc_id", xxhash64("text"))
    )


def find_duplicate_clusters(docs: DataFrame) -> DataFrame:
    """Return `n_rows` and the cluster (`family`) per `doc_id`, at 70% word trigram similarity."""
    # A duplicate has one chance to be linked for each member of its cluster.
    groups = near_duplicate_groups(
        _fill_null_ids(docs), width=3, percent=70, miss_rate=0.01
    )
    members = groups.groupBy("doc_id", col("component_id").alias("family"))
    return materialize(members.agg(count("*").alias("n_rows")))


def estimate_toxic_prior(labels: DataFrame, families: DataFrame) -> float:
    """Return the smoothed fraction of labelled clusters that have a member with `toxic = 1`."""
    cluster_labels = (
        labels.select("doc_id", "toxic").join(families, "doc_id").groupBy("family")
    )
    cluster_labels = cluster_labels.agg(F.max("toxic").alias("toxic"))
    return cluster_labels.selectExpr(
        "(count_if(toxic = 1) + 1) / (count(toxic) + 3)"
    ).first()[0]


def _select_cluster_representatives(
    docs: DataFrame, families: DataFrame, confirmed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the clusters' representative texts and ids, flagged `confirmed` if any member is."""
    confirmed_ids = confirmed.selectExpr(
        "bigint(doc_id) AS doc_id", "true AS confirmed"
    ).distinct()
    representative_sql = (
        "min_by((doc_id, n_rows, confirmed), (confirmed IS NULL, doc_id)) AS member"
    )
    members = families.join(confirmed_ids, "doc_id", "left")
    ids = materialize(
        members.groupBy("family").agg(expr(representative_sql)).select("member.*")
    )
    texts = filter_by_ids(docs, ids.where("n_rows = 1"))
    duplicate_ids = ids.where("n_rows > 1")
    if not duplicate_ids.isEmpty():
        texts = texts.union(filter_by_ids(docs, duplicate_ids).distinct())
    return texts, ids


def _sample_documents(docs: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` documents with the given ids."""
    sample_key = expr("pmod(xxhash64(doc_id), 1000000007) / 1000000007")
    ids = ids.select("doc_id").dropna()
    candidate_ids = ids.where(sample_key < 2 * limit / max(ids.count(), 1)).distinct()
    sampled = filter_by_ids(
        docs, candidate_ids.orderBy(sample_key, "doc_id").limit(limit)
    )
    return sampled.groupBy("doc_id").agg(F.max("text").alias("text"))


def _select_indicator_terms(docs: DataFrame, positives: DataFrame) -> np.ndarray:
    """Return the terms that are significantly overrepresented in the deduplicated positives."""
    unique_positives, n_positives = materialize_with_count(
        positives.dropDuplicates(["text"])
    )
    candidates = count_keys(
        unique_positives, lambda texts: _extract_term_hashes(texts).distinct()
    ).where("n > 1")
    keys, observed = (
        column.to_numpy() for column in candidates.toArrow().sort_by("key").columns
    )
    terms = keys.view(np.uint64)

    corpus_counts = count_keys(
        docs, partial(_lookup_term_indices, among=pd.Index(terms))
    )
    doc_freq = corpus_counts.toArrow().sort_by("key")["n"].to_numpy()
    expected = doc_freq * n_positives / max(docs.count(), 1)
    excess = observed - expected
    log_ratio = (observed * np.log(observed / expected) - excess) * (excess > 0)
    # The p-value of this log-likelihood ratio is roughly `exp(-log_ratio) / 10`.
    return terms[log_ratio > np.log(len(terms) / 10 + 1)]


def _collect_examples(sample: DataFrame, indicator_terms: np.ndarray) -> SparseExamples:
    vocabulary = pd.Index(indicator_terms)

    def featurize(texts: pa.Array) -> dict[str, pa.Array]:
        features, values = _extract_features(texts, vocabulary)
        values = RaggedArray(values.astype(np.float32), features.bounds)
        return {"features": features.to_arrow(), "amounts": values.to_arrow()}

    example_col = map_text_batches(
        featurize, "features array<int>, amounts array<float>"
    ).alias("example")
    table = sample.select("doc_id", example_col).select("doc_id", "example.*").toArrow()
    _, features, values = (
        column.combine_chunks() for column in table.sort_by("doc_id").columns
    )
    bounds = arrays.sizes_to_bounds(features.value_lengths().to_numpy())
    return SparseExamples(
        RaggedArray(features.flatten().to_numpy(), bounds), values.flatten().to_numpy()
    )


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = 20_000,
    max_unlabelled: int = 50_000,
    families: DataFrame | None = None,
) -> ToxicityModel:
    """Train a toxicity model on `docs`, using those with a `doc_id` in `confirmed` as positives.

    Each cluster from `find_duplicate_clusters`, which may be precomputed and passed as `families`,
    counts once, and `prior` is the fraction of clusters that are toxic. Term frequencies come from
    all clusters. The classifier is fitted on the indicator terms of random samples of at most
    `max_positives` confirmed and `max_unlabelled` arbitrary clusters. A row with a null id is never
    confirmed. If no documents are confirmed, every text's score is the prior.
    """
    families = find_duplicate_clusters(docs) if families is None else families
    docs = _fill_null_ids(docs)
    texts, ids = _select_cluster_representatives(docs, families, confirmed)
    positives = materialize(
        _sample_documents(docs, ids.where("confirmed"), max_positives)
    )
    indicator_terms = _select_indicator_terms(texts, positives)
    unlabelled = _collect_examples(
        _sample_documents(docs, ids, max_unlabelled), indicator_terms
    )
    classifier = fit_classifier(
        _collect_examples(positives, indicator_terms),
        unlabelled,
        2 * len(indicator_terms),
        prior,
    )
    return ToxicityModel(indicator_terms, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each row, where 0.5 or more means toxic.

    The score depends only on the row's full text. A null or empty text scores like any other text
    without indicator terms. Rows are scored independently, so duplicate rows and null ids are
    preserved, and empty input gives empty output. Other columns are ignored.
    """
    vocabulary = pd.Index(model.cues)
    classifier = model.classifier

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": classifier.scores(_extract_features(texts, vocabulary))}

    scores = map_text_batches(score_batch, "score double")["score"]
    return select_id_and_text(docs).select("doc_id", scores.alias("score"))
