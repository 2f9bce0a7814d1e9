"""Customer churn prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.habits import FEATURES, build_customer_features
from tillbook.models.regression import fit_probability
from tillbook.schema import Star

_CHURN_CONDITION = "next_visits = 0"


def predict_customer_churn(
    star: Star, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Return the churn probability and actual outcome for each customer with orders before `cutoff`.

    Churn means no orders in the next `horizon_days`. A logistic regression is trained on earlier
    snapshots whose labels were fully observed by `cutoff`.
    """
    train_df, scoring_df = build_customer_features(star, cutoff, horizon_days)
    probability = fit_probability(train_df, FEATURES, _CHURN_CONDITION)
    return scoring_df.select(
        "customer_id",
        F.expr(_CHURN_CONDITION).alias("churned"),
        probability.alias("churn_probability"),
    )
