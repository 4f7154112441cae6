"""Train a linear classifier by non-negative positive-unlabelled (nnPU) learning.

Unlabelled data is a mixture with a known positive fraction, the class prior. The negative-class
risk is therefore estimated as the loss from labelling the unlabelled data negative, minus the prior
times the same loss on the positives. Overfitting the positives drives this estimate below zero,
which is impossible for a true risk. When that happens, the estimator takes a gradient ascent step
on it instead (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import RaggedArray

_LEARNING_RATE = 0.2
_MOMENTUM = 0.9
_VARIANCE_DECAY = 0.999
_EPSILON = 1e-8


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class SparseExamples(NamedTuple):
    """A sparse matrix: feature indices per example (`features`) and their values (`amounts`)."""

    features: RaggedArray
    amounts: np.ndarray


class LinearClassifier(NamedTuple):
    """A linear model with one weight per feature and a bias."""

    weights: np.ndarray
    bias: float

    def scores(self, examples: SparseExamples) -> np.ndarray:
        """Return a score from 0 to 1 for each example; 0.5 or more predicts the positive class."""
        features, feature_values = examples
        return _sigmoid(
            features.sums(self.weights[features.values] * feature_values) + self.bias
        )


def _compute_negative_class_loss(
    model: LinearClassifier, examples: SparseExamples
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss against negative labels and its gradient, with the bias last.

    The loss against positive labels is one minus this loss.
    """
    (features, feature_values), scores = examples, model.scores(examples)
    logit_grad = scores * (1 - scores) / len(scores)
    weight_grad = np.bincount(
        features.values,
        logit_grad[features.owners] * feature_values,
        len(model.weights),
    )
    return scores.mean(), np.append(weight_grad, logit_grad.sum())


def compute_corrected_risks(
    model: LinearClassifier,
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
) -> tuple[float, float, np.ndarray]:
    """Return the estimated positive and negative risks, and the gradient for the next update."""
    loss_on_positives, grad_on_positives = _compute_negative_class_loss(
        model, positives
    )
    loss_on_unlabelled, grad_on_unlabelled = _compute_negative_class_loss(
        model, unlabelled
    )
    negative_risk = loss_on_unlabelled - prior * loss_on_positives
    negative_risk_grad = grad_on_unlabelled - prior * grad_on_positives
    grad = (
        negative_risk_grad - prior * grad_on_positives
        if negative_risk >= 0
        else -negative_risk_grad
    )
    return prior * (1 - loss_on_positives), negative_risk, grad


def fit_classifier(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    n_features: int,
    prior: float,
    steps: int = 300,
    weight_decay: float = 1e-6,
) -> LinearClassifier:
    """Minimise the non-negative risk with Adam, constraining feature weights to be non-negative."""
    if not 0 < prior < 1:
        raise ValueError("the class prior must lie between 0 and 1")
    params = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    momentum = np.zeros_like(params)
    variance = np.zeros_like(params)
    has_examples = len(positives.features.sizes) and len(unlabelled.features.sizes)
    for step in range(1, steps + 1 if has_examples else 0):
        model = LinearClassifier(params[:-1], params[-1])
        grad = compute_corrected_risks(model, positives, unlabelled, prior)[2]
        grad[:-1] += weight_decay * model.weights
        momentum += (1 - _MOMENTUM) * (grad - momentum)
        variance += (1 - _VARIANCE_DECAY) * (grad**2 - variance)
        grad_rms = np.sqrt(variance / (1 - _VARIANCE_DECAY**step)) + _EPSILON
        params -= (
            _LEARNING_RATE
            * (1 - step / steps)
            * momentum
            / (1 - _MOMENTUM**step)
            / grad_rms
        )
        params[:-1] = params[:-1].clip(min=0)
    return LinearClassifier(params[:-1], float(params[-1]))
