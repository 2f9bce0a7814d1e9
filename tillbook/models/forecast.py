"""Twelve-month sales forecasts by region and category."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import EXACT_SUM_TYPE
from tillbook.plans.joins import reported_lines
from tillbook.plans.trends import SERIES_KEYS, aggregate_monthly_sales
from tillbook.runtime.scratch import materialize
from tillbook.schema import Star

_SHARE_HALF_LIFE_MONTHS = 24


def forecast_monthly_sales(star: Star, start: date) -> DataFrame:
    """Return forecast, actual and prior-year sales per series for twelve months from the month of `start`.

    Individual series are too noisy to estimate seasonality, so the forecast is top-down: trend and
    seasonality are fitted on the total, which is allocated by each series' recency-weighted share of
    sales. Only lines ordered before the first forecast month are used for fitting.
    """
    first_month = F.lit(start.replace(day=1))
    month_offset = F.months_between("month", first_month).cast("int")
    monthly_sales = materialize(
        aggregate_monthly_sales(reported_lines(star), SERIES_KEYS).withColumn(
            "step", month_offset
        )
    )
    history = monthly_sales.filter("step < 0")
    weighted_sales_sql = (
        f"sum(sales * pow(2, step / {_SHARE_HALF_LIFE_MONTHS})) filter (where step < 0)"
    )
    actuals_sql = (
        "collect_list(struct(step, sales)) filter (where step between -12 and 11)"
    )
    series = (
        monthly_sales.groupBy(*SERIES_KEYS)
        .agg(
            F.min("step").alias("first_step"),
            F.expr(f"{weighted_sales_sql} as weight"),
            F.expr(f"map_from_entries({actuals_sql}) as sold"),
        )
        .filter("first_step < 0")
        .withColumn(
            "share",
            F.coalesce(
                F.try_divide(
                    "weight", monthly_sales.selectExpr(weighted_sales_sql).scalar()
                ),
                F.lit(0.0),
            ),
        )
    )
    return series.select(
        "*", F.posexplode(F.lit(_forecast_totals(history))).alias("step", "total")
    ).select(
        *SERIES_KEYS,
        F.add_months(first_month, F.col("step")).alias("month"),
        F.expr(f"cast(coalesce(sold[step], 0) as {EXACT_SUM_TYPE}) as actual_sales"),
        F.expr(
            f"cast(coalesce(sold[step - 12], 0) as {EXACT_SUM_TYPE}) as last_year_sales"
        ),
        F.expr("share * total as forecast_sales"),
    )


def _forecast_totals(history: DataFrame) -> list[float]:
    """Forecast the next twelve totals from a level per calendar month and one uncapped annual growth factor.

    Both are ratios of sums, so zero or negative monthly totals need no special handling. Growth is measured
    year over year on months that have a prior-year match, and defaults to 1 unless both sums are positive.
    The collect is bounded at one row per month.
    """
    totals = dict(
        history.groupBy("step")
        .agg(F.expr("double(coalesce(sum(sales), 0))"))
        .orderBy("step")
        .collect()
    )
    if not totals:
        return [0.0] * 12
    current_sum, prior_year_sum = (
        sum(totals[step - lag] for step in totals if step - 12 in totals)
        for lag in (0, 12)
    )
    growth = (
        current_sum / prior_year_sum if min(current_sum, prior_year_sum) > 0 else 1.0
    )
    steps = np.array(list(totals))
    sales = np.array(list(totals.values()))

    def forecast(step: int) -> float:
        season_mask = steps % 12 == step if step in steps % 12 else slice(None)
        return (
            sales[season_mask].sum()
            / (growth ** ((steps[season_mask] - step) / 12)).sum()
        )

    # A mistyped year can compound growth over centuries and overflow or underflow a double.
    with np.errstate(all="ignore"):
        return np.nan_to_num(
            [forecast(step) for step in range(12)], posinf=0, neginf=0
        ).tolist()
