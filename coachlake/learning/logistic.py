"""Logistic regression with scoring implemented as a native column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.operators.staging import stage

_MAX_ITERATIONS = 50
# L2 (ridge) penalty, divided by the number of examples. Limits overfitting on small training sets.
_REGULARIZATION_STRENGTH = 2.0


@dataclass(frozen=True)
class LogisticModel:
    """Fitted model parameters: an intercept and a weight per named feature."""

    intercept: float
    weights: dict[str, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_logistic(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LogisticModel:
    """Fit a logistic regression for `label`. Features must be non-null and roughly unit scale.

    Trains on every row, using the same features that `probability` scores. Unless both classes
    are present, returns an intercept-only model that predicts the smoothed base rate.
    """
    feature_array = F.array(*(feature.cast("double") for feature in features.values()))
    train_df = stage(
        df.select(feature_array.alias("values"), label.cast("double").alias("label"))
    )
    label_counts = dict(train_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return LogisticModel(
            math.log((label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)),
            {},
        )

    reg_param = _REGULARIZATION_STRENGTH / sum(label_counts.values())
    estimator = LogisticRegression(maxIter=_MAX_ITERATIONS, regParam=reg_param)
    model = estimator.fit(train_df.withColumn("features", array_to_vector("values")))
    # Round away floating-point noise, which depends on the order in which task results are summed.
    weights = [round(weight, 6) for weight in model.coefficients.toArray().tolist()]
    return LogisticModel(round(model.intercept, 6), dict(zip(features, weights)))
