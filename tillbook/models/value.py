"""Prediction of future customer spend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import EXACT_SUM_TYPE
from tillbook.models.habits import FEATURES, build_customer_features
from tillbook.models.regression import fit_count
from tillbook.schema import Star

# Pseudo-count for smoothing a customer's spend per visit toward the mean across customers.
_PRIOR_VISITS = 5


def predict_customer_value(
    star: Star, cutoff: date, horizon_days: int = 365
) -> DataFrame:
    """Return expected order days, expected sales and actual sales for each customer with orders before `cutoff`.

    Order days in the next `horizon_days` come from a Poisson regression trained on earlier snapshots. Spend
    per visit is the customer's historical mean, shrunk toward the mean across customers when visits are few.
    """
    train_df, scoring_df = build_customer_features(star, cutoff, horizon_days)
    expected_visits = F.least(
        fit_count(train_df, FEATURES, "next_visits"), F.lit(horizon_days)
    )
    mean_spend = scoring_df.selectExpr("avg(double(sales) / visits)").scalar()
    spend_per_visit = (F.col("sales") + mean_spend * _PRIOR_VISITS) / (
        F.col("visits") + _PRIOR_VISITS
    )
    return scoring_df.select(
        "customer_id",
        expected_visits.alias("expected_order_days"),
        (expected_visits * spend_per_visit).alias("expected_sales"),
        F.col("next_sales").cast(EXACT_SUM_TYPE).alias("actual_sales"),
    )
