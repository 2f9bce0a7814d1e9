"""Builders for the eleven standard reports. Related reports share one scan of the order lines."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans import customers, reports, trends
from tillbook.runtime.scratch import materialize_once
from tillbook.schema import Star


def get_standard_report_builders(
    star: Star, start: date, end: date, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    """Return the report builders, keyed by report name. Shared aggregates are computed lazily on first use."""
    get_kpis = materialize_once(lambda: reports.aggregate_kpis(star))
    get_customer_activity = materialize_once(
        lambda: customers.aggregate_customer_activity(star.sales_orders)
    )
    get_daily_sales = materialize_once(
        lambda: star.sales_orders.groupBy("order_date").agg(
            F.sum("sales").alias("sales")
        )
    )
    return {
        "kpi_dashboard": lambda: reports.kpi_dashboard(star, cells=get_kpis()),
        "regional_rollup": lambda: reports.regional_rollup(star, cells=get_kpis()),
        "customer_ranking": lambda: reports.customer_ranking(
            star, activity=get_customer_activity()
        ),
        "top_customers": lambda: reports.top_customers(
            star, activity=get_customer_activity()
        ),
        "customer_rfm": lambda: customers.customer_rfm(
            star, as_of, activity=get_customer_activity()
        ),
        "monthly_running_total": lambda: trends.monthly_running_total(
            get_daily_sales()
        ),
        "monthly_growth": lambda: trends.monthly_growth(get_daily_sales()),
        "top_products_by_category": lambda: reports.top_products_by_category(star),
        "above_average_lines": lambda: reports.above_average_lines(star),
        "profit_segments": lambda: reports.profit_segments(star),
        "sales_report": lambda: reports.sales_report(star, start, end),
    }
