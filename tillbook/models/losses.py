"""Prediction of loss-making order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.regression import fit_probability
from tillbook.operators.lookup import lookup
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.schema import Star

# Cost ratios are averaged as the angle atan(cost / list price - 1), which is nearly linear for typical ratios.
# The largest losses still contribute most, but the transform is bounded, so data entry errors can't dominate.
_COST_ANGLE_EXPR = "if(discount < 1, atan((1 - try_divide(double(profit), double(sales))) * double(1 - discount) - 1), null)"
_PRIOR_LINES = 2
_FEATURES = (
    "direction * headroom",
    "direction * tanh(10 * headroom)",
    "direction",
    "abs(direction)",
    "int(discount is null)",
)


def predict_loss_lines(star: Star, cutoff: date) -> DataFrame:
    """Return the `loss_probability` and actual outcome for each line ordered on or after `cutoff`.

    A line makes a loss when its discounted price is below cost. Earlier lines are used to estimate each
    product's cost-to-list-price ratio and to fit a logistic regression on headroom, the share of list
    price left after discount and cost. The sign is reversed for returns.
    """
    history = star.sales_orders.filter(
        (F.col("order_date") < cutoff) & F.col("profit").isNotNull()
    )
    history = history.withColumn("own_angle", F.expr(_COST_ANGLE_EXPR))
    mean_angle, mean_discount = history.selectExpr(
        "coalesce(avg(own_angle), -0.5D)", "coalesce(avg(double(discount)), 0D)"
    ).first()
    product_costs = materialize(
        _aggregate_product_costs(history, star.products, mean_angle)
    )

    def with_headroom(lines: DataFrame) -> DataFrame:
        # Leave-one-out: exclude each training line from its product's estimate to avoid target leakage.
        angle_sql = (
            "(angles - coalesce(own_angle, 0)) / (weight - int(own_angle is not null))"
        )
        headroom_sql = f"-coalesce(discount, {mean_discount}D) - tan(coalesce({angle_sql}, {mean_angle}D))"
        return lookup(lines, product_costs, "product_id", "left").selectExpr(
            "*",
            f"rint(100 * greatest(-1, least(1, {headroom_sql}))) / 100 as headroom",
            "coalesce(sign(sales), sign(quantity), 1) as direction",
        )

    probability = fit_probability(with_headroom(history), _FEATURES, "profit < 0")
    future_lines = star.sales_orders.filter(F.col("order_date") >= cutoff)
    scoring_df = with_headroom(
        future_lines.withColumn("own_angle", F.lit(None).cast("double"))
    )
    return scoring_df.select(
        "row_id", F.expr("profit < 0 as is_loss"), probability.alias("loss_probability")
    )


def _aggregate_product_costs(
    history: DataFrame, products: DataFrame, mean_angle: float
) -> DataFrame:
    """Return each product's summed cost `angles` and their `weight`, smoothed with a sub-category prior."""
    totals = history.groupBy("product_id").agg(
        F.sum("own_angle").alias("angles"), F.count("own_angle").alias("weight")
    )
    product_stats = materialize_if_large(
        totals.join(products, "product_id", "full").selectExpr(
            "product_id",
            "struct(category, sub_category) as kind",
            "coalesce(angles, 0) as angles",
            "coalesce(weight, 0) as weight",
        )
    )
    priors = product_stats.groupBy("kind").agg(
        F.expr(f"(sum(angles) + {mean_angle}D) / (sum(weight) + 1) as typical")
    )
    return lookup(product_stats, materialize_if_large(priors), "kind").selectExpr(
        "product_id",
        f"angles + {_PRIOR_LINES} * typical as angles",
        f"weight + {_PRIOR_LINES} as weight",
    )
