"""Score document quality with labelling rules, weighted by their estimated accuracy on the corpus.

No ground-truth labels are needed. The label model follows Dawid and Skene (1979): each document
is good or bad, and the rules vote or abstain independently given that class. The model is fitted
by expectation-maximisation on vote pattern counts, with at most 3^n patterns for n rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, get, lit, struct, when

from rollbook.llm.corpus import select_id_and_text
from rollbook.llm.text_measures import compute_text_measures
from rollbook.sources.scratch import materialize

BAD, GOOD, ABSTAIN = 0, 1, 2

_MAX_RULES = 13
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9
# Pseudo-counts of (bad, good, abstain) votes for bad and good documents. This prior keeps every
# rule better than chance when the corpus is too small or too clean to estimate its accuracy.
_PRIOR_VOTE_COUNTS = np.array([[4.0, 3.0, 3.0], [0.2, 6.8, 3.0]])


@dataclass(frozen=True)
class LabellingRule:
    """A pair of SQL predicates on `text_measures.MEASURES`; abstains when neither is true."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to `BAD`, `GOOD` or `ABSTAIN`."""
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


QUALITY_RULES = (
    LabellingRule(
        "letters", "n_letters < 0.85 * word_chars", "n_letters > 0.92 * word_chars"
    ),
    LabellingRule("capitals", "n_capitals > 0.4 * n_letters"),
    LabellingRule("symbols", "n_symbols > 0.1 * n_words"),
    LabellingRule("exclamations", "n_exclamations > 0.2 * n_words"),
    LabellingRule(
        "plain_words", "n_plain_words < 0.55 * n_words", "n_plain_words > 0.7 * n_words"
    ),
    LabellingRule(
        "function_words",
        "n_short_words < 0.1 * n_words",
        "n_short_words > 0.2 * n_words",
    ),
    LabellingRule(
        "noisy_words", "n_noisy_words > 0.2 * n_words", "n_noisy_words < 0.02 * n_words"
    ),
    LabellingRule("stutters", "n_stutters > 0.2 * n_words"),
    LabellingRule("repeated_phrases", "n_repeat_words > 0.4 * n_words"),
    LabellingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabellingRule(
        "sentence_ends",
        "n_sentence_lines < 0.3 * n_lines",
        "n_sentence_lines > 0.8 * n_lines",
    ),
)

# Texts that are too short to score or mostly repetition are rejected regardless of the votes.
UNUSABLE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model: `shares[c]` is the prior of class `c`, and `chances[r, c, v]` is the
    probability that rule `r` casts vote `v` given class `c`."""

    rules: Sequence[LabellingRule]
    shares: np.ndarray
    chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint_probs = self.chances[:, :, :ABSTAIN] * self.shares[:, None]
        rule_accuracies = np.trace(joint_probs, axis1=1, axis2=2) / joint_probs.sum(
            axis=(1, 2)
        )
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, rule_accuracies)
        }

    def probability_good(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_likelihood_ratios = np.log(
            self.chances[:, GOOD] / self.chances[:, BAD]
        ).tolist()
        log_odds = lit(float(np.log(self.shares[GOOD] / self.shares[BAD])))
        for rule_index, vote_weights in enumerate(log_likelihood_ratios):
            log_odds += get(lit(vote_weights), votes[rule_index])
        return 1 / (1 + exp(-log_odds))


def estimate_label_model(
    rules: Sequence[LabellingRule], patterns: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the model to distinct vote patterns and their document counts.

    Documents with no `BAD` votes are fixed as good. This prevents label switching and keeps a
    clean corpus from being split into two classes on an irrelevant feature.
    """
    one_hot_votes = np.eye(3)[patterns]
    n_bad_votes = (patterns == BAD).sum(axis=1)
    p_good = 0.5**n_bad_votes
    for _ in range(_MAX_ITERATIONS):
        expected_counts = counts[:, None] * np.column_stack([1 - p_good, p_good])
        class_priors = (expected_counts.sum(axis=0) + 1) / (counts.sum() + 2)
        vote_probs = (
            np.einsum("pc,prv->rcv", expected_counts, one_hot_votes)
            + _PRIOR_VOTE_COUNTS
        )
        vote_probs /= vote_probs.sum(axis=2, keepdims=True)
        joint_probs = class_priors * np.exp(
            np.einsum("prv,rcv->pc", one_hot_votes, np.log(vote_probs))
        )
        prev_p_good = p_good
        p_good = np.where(
            n_bad_votes > 0, joint_probs[:, GOOD] / joint_probs.sum(axis=1), 1.0
        )
        if np.allclose(prev_p_good, p_good, rtol=0, atol=_TOLERANCE):
            break
    return LabelModel(rules, class_priors, vote_probs)


def _add_rule_votes(
    docs: DataFrame, passthrough: Column, rules: Sequence[LabellingRule]
) -> DataFrame:
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"give between 1 and {_MAX_RULES} rules")
    measures_df = docs.select(
        passthrough.alias("carried"), compute_text_measures().alias("measures")
    )
    votes = array(*(rule.vote() for rule in rules))
    return measures_df.select("carried", "measures.*").withColumn("votes", votes)


def _fit_from_votes(votes_df: DataFrame, rules: Sequence[LabellingRule]) -> LabelModel:
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts], int).reshape(
        -1, len(rules)
    )
    return estimate_label_model(
        rules, patterns, np.array([count for _, count in pattern_counts], float)
    )


def _add_quality_verdicts(
    votes_df: DataFrame, model: LabelModel, threshold: float
) -> DataFrame:
    return (
        votes_df.withColumn("p_good", model.probability_good(col("votes")))
        .withColumn("unusable", expr(UNUSABLE_CONDITION))
        .withColumn("kept", ~col("unusable") & (col("p_good") >= threshold))
    )


def fit_label_model(
    docs: DataFrame, rules: Sequence[LabellingRule] = QUALITY_RULES
) -> LabelModel:
    """Estimate the reliability of the rules from their votes on all documents, in one scan."""
    return _fit_from_votes(
        _add_rule_votes(select_id_and_text(docs), col("doc_id"), rules), rules
    )


def score_quality(
    docs: DataFrame, model: LabelModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the text measures, `votes`, `p_good`, `unusable` and `kept` for each row.

    If `model` is omitted, one is fitted to the votes of `QUALITY_RULES` from the same scan. A
    document is kept if it does not match `UNUSABLE_CONDITION` and `p_good` is at least
    `threshold`, even if some rules vote `BAD`.

    Texts are never truncated; null and empty texts are unusable. Rows are scored individually, so
    duplicates and null ids are preserved, and empty input produces empty output. Extra columns are
    ignored.
    """
    votes_df = _add_rule_votes(
        select_id_and_text(docs), col("doc_id"), model.rules if model else QUALITY_RULES
    )
    if model is None:
        votes_df = materialize(votes_df)
        model = _fit_from_votes(votes_df, QUALITY_RULES)
    return _add_quality_verdicts(votes_df, model, threshold).withColumnRenamed(
        "carried", "doc_id"
    )


def drop_low_quality(
    docs: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that `score_quality` keeps, preserving all columns, without a shuffle."""
    votes_df = _add_rule_votes(docs, struct("*"), model.rules)
    return (
        _add_quality_verdicts(votes_df, model, threshold)
        .where("kept")
        .select("carried.*")
    )
