"""Fit regression models and return them as plain column expressions.

Features are non-null SQL expressions. Duplicate examples are aggregated into weighted rows first,
so low-cardinality features keep iterations cheap regardless of training set size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.runtime.scratch import materialize


def fit_probability(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression on the boolean `label`. Return the smoothed base rate if either class is missing."""
    weighted_df, num_examples, num_positive = _aggregate_examples(
        train_df, features, label
    )
    if num_positive in (0, num_examples):
        return F.lit((num_positive + 1) / (num_examples + 2))
    estimator = LogisticRegression(
        weightCol="count", regParam=1 / num_examples, maxIter=50, tol=1e-4
    )
    return 1 / (
        1 + F.exp(-_build_linear_predictor(estimator.fit(weighted_df), features))
    )


def fit_count(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a Poisson regression on the count `label`. Predict zero if no count is positive."""
    weighted_df, num_examples, label_sum = _aggregate_examples(
        train_df, features, label
    )
    if label_sum == 0:
        return F.lit(0.0)
    estimator = GeneralizedLinearRegression(
        family="poisson", weightCol="count", regParam=1 / num_examples, tol=1e-3
    )
    return F.exp(_build_linear_predictor(estimator.fit(weighted_df), features))


def _aggregate_examples(
    train_df: DataFrame, features: Sequence[str], label: str
) -> tuple[DataFrame, int, float]:
    """Return the distinct examples with their `count`, the total number of examples, and the sum of the labels."""
    feature_array = F.expr(
        f"cast(array({', '.join(features)}) as array<double>) as point"
    )
    weighted_df = materialize(
        train_df.groupBy(feature_array, F.expr(f"double({label}) as label")).count()
    )
    num_examples, label_sum = weighted_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).first()
    return (
        weighted_df.withColumn("features", array_to_vector("point")),
        num_examples,
        label_sum,
    )


def _build_linear_predictor(
    model: LogisticRegressionModel | GeneralizedLinearRegressionModel,
    features: Sequence[str],
) -> Column:
    terms = [
        f"{float(weight)!r}D * ({feature})"
        for weight, feature in zip(model.coefficients.toArray(), features)
    ]
    return F.expr(" + ".join([*terms, f"{model.intercept!r}D"]))
