"""Point-in-time features and labels built from customer order history."""

from __future__ import annotations

from datetime import date, timedelta
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.runtime.scratch import materialize
from tillbook.schema import Star

_LOOKBACK_DAYS = (90, 180, 365)
_MISSED_INTERVALS_EXPR = "recency * visits / tenure"
_MEASURES = (
    "recency",
    "tenure",
    "visits",
    *(f"visits_{days}" for days in _LOOKBACK_DAYS),
    _MISSED_INTERVALS_EXPR,
)

FEATURES = (*(f"log1p({measure})" for measure in _MEASURES), "int(is_same_season)")


class CustomerFeatures(NamedTuple):
    """Feature snapshots for customers in the customer dimension.

    `past` holds training snapshots whose labels were fully observed by the cutoff; `current` is the
    snapshot at the cutoff. A visit is a day with an order. `visits` and `sales` are lifetime totals
    before the snapshot date; `next_visits` and `next_sales` are the labels.
    """

    past: DataFrame
    current: DataFrame


def build_customer_features(
    star: Star, cutoff: date, horizon_days: int
) -> CustomerFeatures:
    """Build customer snapshots at `cutoff` and at up to two training dates at least `horizon_days` earlier.

    These are the latest eligible date and, because ordering is seasonal, the latest one at the same time of year.
    """
    same_season_date = cutoff - timedelta(365 * ceil(horizon_days / 365))
    snapshot_dates = sorted(
        {same_season_date, cutoff - timedelta(horizon_days), cutoff}
    )
    in_history = "days_ago > 0"
    in_horizon = f"days_ago between {1 - horizon_days} and 0"
    visits = (
        star.sales_orders.filter(F.col("order_date") < cutoff + timedelta(horizon_days))
        .groupBy("customer_id", "order_date")
        .agg(F.sum("sales").alias("sales"))
    )
    snapshots = materialize(
        visits.withColumn("as_of", F.explode(F.lit(snapshot_dates)))
        .withColumn("days_ago", F.datediff("as_of", "order_date"))
        .groupBy("customer_id", "as_of")
        .agg(
            F.expr(f"min(days_ago) filter (where {in_history}) as recency"),
            F.expr("max(days_ago) as tenure"),
            F.expr(f"count_if({in_history}) as visits"),
            *(
                F.expr(f"count_if(days_ago between 1 and {days}) as visits_{days}")
                for days in _LOOKBACK_DAYS
            ),
            F.expr(f"coalesce(sum(sales) filter (where {in_history}), 0) as sales"),
            F.expr(f"count_if({in_horizon}) as next_visits"),
            F.expr(
                f"coalesce(sum(sales) filter (where {in_horizon}), 0) as next_sales"
            ),
        )
        .filter("visits > 0")
        .join(star.customers, "customer_id", "left_semi")
        .withColumn("is_same_season", F.col("as_of").isin(same_season_date, cutoff))
    )
    return CustomerFeatures(
        snapshots.filter(F.col("as_of") < cutoff),
        snapshots.filter(F.col("as_of") == cutoff),
    )
