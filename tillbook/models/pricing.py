"""Models of how discounts affect margin and demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.plans.joins import with_attributes
from tillbook.runtime.scratch import materialize
from tillbook.schema import Star

_SEGMENT_KEYS = ("region_name", "sub_category")
# Prior weight of the pooled demand response, expressed as a sum of squared discount deviations.
# Roughly equivalent to 200 lines with typical discount variance.
_PRIOR_WEIGHT = 5.0


def discount_margin_fit(star: Star) -> DataFrame:
    """Fit a least-squares regression of margin on discount per sub-category and compute the break-even discount.

    The fit is null with fewer than two distinct discounts. `r_squared` is also null if all margins are equal.
    """
    valid_lines = star.sales_orders.filter(
        "sales > 0 and profit is not null and discount is not null"
    )
    # Scale the amounts to integers before dividing so that equal ratios give exactly equal margins.
    points = with_attributes(
        star, ["category", "sub_category"], lines=valid_lines
    ).selectExpr(
        "category",
        "sub_category",
        "double(discount) as x",
        "rint(profit * 10000D) / rint(sales * 10000D) as y",
    )
    fitted = points.groupBy("category", "sub_category").agg(
        F.expr("count(*) as line_count"),
        F.expr("if(min(x) < max(x), regr_intercept(y, x), null) as intercept"),
        F.expr(
            "if(min(x) < max(x), if(min(y) < max(y), regr_slope(y, x), 0), null) as slope"
        ),
        F.expr(
            "if(min(x) < max(x) and min(y) < max(y), regr_r2(y, x), null) as r_squared"
        ),
    )
    return fitted.selectExpr(
        "*", "if(slope < 0, -intercept / slope, null) as break_even_discount"
    )


def recommend_discounts(star: Star, min_lines: int = 5) -> DataFrame:
    """Recommend the discount that maximizes expected profit per line for each region and sub-category.

    A discount trades unit price for volume. Units per line are modelled as linear in the discount,
    with the slope shrunk toward the pooled estimate for segments with little data. Candidates are
    the discounts used on at least `min_lines` lines in the segment, or all of its observed discounts
    if none qualify. The estimate comes from observational data, so test a change before
    relying on it.

    `demand_response` is the relative increase in units per 1.0 of discount. Profits are model
    estimates, at the current discount mix and at the recommended discount.
    """
    sale_lines = star.sales_orders.filter(
        "sales > 0 and quantity > 0 and profit is not null"
    )
    valid_lines = sale_lines.filter("discount >= 0 and discount < 1")
    discount_levels = (
        with_attributes(star, _SEGMENT_KEYS, lines=valid_lines)
        .groupBy(*_SEGMENT_KEYS, "discount")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.expr("double(sum(sales)) / double(1 - discount) as list_value"),
            F.expr("double(sum(sales) - sum(profit)) as cost"),
        )
    )
    # A segment has at most 100 discount levels, which bounds the window partition size.
    segment_window = Window.partitionBy(*_SEGMENT_KEYS)

    def segment_sum(expr: str) -> Column:
        return F.sum(F.expr(expr)).over(segment_window)

    centred = materialize(
        discount_levels.withColumns(
            {
                "offset": F.col("discount")
                - segment_sum("double(discount) * lines") / segment_sum("lines"),
                "usual_units": segment_sum("units") / segment_sum("lines"),
                "unit_price": segment_sum("list_value") / segment_sum("units"),
                "unit_cost": segment_sum("cost") / segment_sum("units"),
            }
        )
    )
    covariance_term = "offset * units / usual_units"
    variance_term = "offset * offset * lines"
    pooled_slope = centred.selectExpr(
        f"sum({covariance_term}) / greatest(sum({variance_term}), 1e-9)"
    ).scalar()
    predictions = (
        centred.withColumns(
            {
                "effect": segment_sum(covariance_term),
                "evidence": segment_sum(variance_term),
            }
        )
        .withColumn(
            "response",
            (F.col("effect") + pooled_slope * _PRIOR_WEIGHT)
            / (F.col("evidence") + _PRIOR_WEIGHT),
        )
        .withColumn(
            "expected_units", F.expr("usual_units * greatest(1 + response * offset, 0)")
        )
        .withColumn(
            "profit",
            F.expr("expected_units * (unit_price * (1 - discount) - unit_cost)"),
        )
    )
    return (
        predictions.groupBy(*_SEGMENT_KEYS)
        .agg(
            F.sum("lines").alias("line_count"),
            F.max("response").alias("demand_response"),
            F.expr(
                "cast(sum(discount * lines) / sum(lines) as decimal(6,3)) as avg_discount"
            ),
            F.expr("sum(profit * lines) / sum(lines) as profit_per_line"),
            F.expr(
                f"max(struct(lines >= {min_lines} as is_tried, profit, discount)) as best"
            ),
        )
        .selectExpr(
            "* except (best)",
            "best.discount as recommended_discount",
            "best.profit as recommended_profit_per_line",
            "(best.profit - profit_per_line) * line_count as expected_gain",
        )
    )
