"""Logistic regression over categorical features."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, from_json, get, lit

from rollbook.functions.sql import identifier, literal
from rollbook.sources.scratch import materialize_with_metrics


def _weight_index_sql(feature: str, n_weights: int) -> str:
    """Build the SQL expression that hashes a feature's value to a weight index."""
    return f"int(pmod(xxhash64({literal(feature)}, string({identifier(feature)})), {n_weights}))"


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    penalty: float = 1.0,
    n_weights: int = 1 << 13,
) -> Column:
    """Fit a model to the boolean `label` column and return its probability as a column expression.

    Every feature value, including null, is a category hashed to one of `n_weights` weights, so no
    category is dropped at any cardinality. Identical examples are aggregated first, so each training
    iteration reads one weighted row per combination of values. The L2 `penalty` is divided by the
    number of examples. Unless both classes are present, the result is the smoothed base rate.
    """
    weight_indices = array(
        *(expr(_weight_index_sql(feature, n_weights)) for feature in features)
    )
    categories = weight_indices.cast("array<string>").alias("categories")
    weighted_examples, label_counts = materialize_with_metrics(
        examples.groupBy(categories, expr("int(label) AS label")).count(),
        {
            "all": expr("coalesce(sum(count), 0)"),
            "positive": expr("coalesce(sum(count * label), 0)"),
        },
    )
    if label_counts["positive"] in (0, label_counts["all"]):
        return lit((label_counts["positive"] + 1) / (label_counts["all"] + 2))

    vocabulary = list(map(str, range(n_weights)))
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "categories", "features")
    estimator = LogisticRegression(
        weightCol="count", regParam=penalty / label_counts["all"], tol=1e-5
    )
    model = estimator.fit(encoder.transform(weighted_examples))

    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    margin = sum(
        (get(weights, weight_indices[i]) for i in range(len(features))),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-margin))
