"""Sales trends. Lines are aggregated by month first, so window functions run on one row per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import order_month, order_year
from tillbook.functions.money import round_to_cents, exact_sum, growth_pct
from tillbook.plans.joins import reported_lines
from tillbook.runtime.scratch import materialize
from tillbook.schema import Star

SERIES_KEYS = ("region_name", "category")
_EFFECT_TYPE = "decimal(30,4)"


def aggregate_monthly_sales(
    lines: DataFrame, series_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum `sales` by series and month without rounding, omitting empty months. Supports streaming input."""
    return lines.groupBy(*series_keys, order_month()).agg(F.sum("sales").alias("sales"))


def with_trend(monthly_totals: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Add `monthly_sales`, `running_total`, `prev_month_sales` and `growth_pct` to monthly totals.

    The running total accumulates unrounded totals. Growth uses rounded totals and is relative to
    the most recent earlier month that has order lines.
    """
    month_window = Window.partitionBy(*series_keys).orderBy("month")
    rounded_sales = round_to_cents("sales")
    return monthly_totals.withColumns(
        {
            "monthly_sales": rounded_sales,
            "running_total": round_to_cents(F.sum("sales").over(month_window)),
            "prev_month_sales": F.lag(rounded_sales).over(month_window),
        }
    ).withColumn(
        "growth_pct", growth_pct(F.col("monthly_sales"), F.col("prev_month_sales"))
    )


def monthly_running_total(lines: DataFrame) -> DataFrame:
    """Return monthly sales and their running total."""
    return (
        with_trend(aggregate_monthly_sales(lines))
        .select("month", "monthly_sales", "running_total")
        .orderBy("month")
    )


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Return monthly sales and month-over-month growth as a percentage."""
    trend = with_trend(aggregate_monthly_sales(lines))
    return trend.selectExpr(
        "month", "monthly_sales as total_sales", "prev_month_sales", "growth_pct"
    ).orderBy("month")


def regional_monthly_trend(star: Star) -> DataFrame:
    """Return monthly sales by region and category, with month-over-month and year-over-year growth."""
    trend = with_trend(
        aggregate_monthly_sales(reported_lines(star), SERIES_KEYS), SERIES_KEYS
    )
    month_index = F.expr("12 * year(month) + month(month)")
    prior_year_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy(month_index).rangeBetween(-12, -12)
    )
    yearly_growth = growth_pct(
        F.col("monthly_sales"), F.max("monthly_sales").over(prior_year_window)
    )
    return trend.select(
        *SERIES_KEYS,
        "month",
        "monthly_sales",
        "running_total",
        "growth_pct",
        yearly_growth.alias("yearly_growth_pct"),
    )


def sales_bridge(star: Star) -> DataFrame:
    """Decompose each category's year-over-year sales change into four additive effects.

    Products sold in only one of the two years count as new or dropped. For the others,
    `volume_effect` is the change in units at the prior year's average price, and `price_effect` is
    the remainder, including discounts. Returns and lines without sales or quantity are excluded.
    Categories that start or stop selling are included; only the dataset's first year is omitted.
    """
    yearly_totals = (
        star.sales_orders.filter("sales > 0 and quantity > 0")
        .groupBy("product_id", order_year())
        .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("units"))
    )
    stack_expr = (
        "stack(2, year, sales, units, null, null, year + 1, null, null, sales, units)"
    )
    with_prior_year = (
        yearly_totals.selectExpr(
            "product_id", f"{stack_expr} as (year, sales, units, old_sales, old_units)"
        )
        .join(star.products, "product_id")
        .groupBy("product_id", "category", "year")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("sales", "units", "old_sales", "old_units")
            )
        )
    )
    # The inner cast gives the quotient a decimal scale of 12 instead of 6 before it is rounded.
    volume_expr = f"cast(cast((units - old_units) * old_sales as {_EFFECT_TYPE}) / old_units as {_EFFECT_TYPE})"
    bridges = (
        with_prior_year.withColumn("volume", F.expr(volume_expr))
        .groupBy("category", "year")
        .agg(
            exact_sum(F.expr("coalesce(old_sales, 0)")).alias("previous_sales"),
            exact_sum(F.expr("if(old_sales is null, sales, 0)")).alias("new_products"),
            exact_sum(F.expr("if(sales is null, -old_sales, 0)")).alias(
                "dropped_products"
            ),
            F.expr(
                f"cast(coalesce(sum(volume), 0) as {_EFFECT_TYPE}) as volume_effect"
            ),
            F.expr(
                f"cast(coalesce(sum(sales - old_sales - volume), 0) as {_EFFECT_TYPE}) as price_effect"
            ),
            exact_sum(F.expr("coalesce(sales, 0)")).alias("total_sales"),
        )
    )
    # Exclude the max year too: it comes from the `year + 1` shift and falls after the last sale.
    bridges = materialize(bridges)
    year = F.col("year")
    return bridges.filter(
        (year > bridges.agg(F.min(year)).scalar())
        & (year < bridges.agg(F.max(year)).scalar())
    )
