"""Read-only reports and analyses over the stored tables."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.publish import generate_sales_report
from tillbook.plans import (
    audit,
    customers,
    discounts,
    orders,
    reports,
    retention,
    trends,
)
from tillbook.plans.discounts import Campaign
from tillbook.queries.defaults import (
    AS_OF,
    CAMPAIGN,
    CUSTOMER_ID,
    REPORT_END,
    REPORT_START,
    YEAR_BEFORE,
)
from tillbook.sources.tables import read_star, read_table


def preview_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the first `n` customers, ordered by id."""
    return reports.preview_customers(read_star(spark, folder), n)


def customer_orders(
    spark: SparkSession, folder: str, customer_id: str = CUSTOMER_ID
) -> DataFrame:
    """Return one customer's order lines with product details."""
    return reports.customer_orders(read_star(spark, folder), customer_id)


def top_order_lines(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the `n` largest order lines, with customer and product names."""
    return reports.top_order_lines(read_star(spark, folder), n)


def above_average_lines(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Return the `n` largest order lines with above-average sales."""
    return reports.above_average_lines(read_star(spark, folder), n)


def customer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by sales, within their region and overall."""
    return reports.customer_ranking(read_star(spark, folder))


def customer_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's yearly sales rank and rank change to identify growing and declining accounts."""
    return customers.customer_rank_changes(read_star(spark, folder))


def top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the top `n` customer names by sales."""
    return reports.top_customers(read_star(spark, folder), n)


def top_products_by_category(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Return the `n` best-selling products in each category, including ties."""
    return reports.top_products_by_category(read_star(spark, folder), n)


def profit_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order line with its profit band."""
    return reports.profit_segments(read_star(spark, folder))


def regional_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and profit by region and category, with subtotals and a grand total."""
    return reports.regional_rollup(read_star(spark, folder))


def sales_report(
    spark: SparkSession, folder: str, start: date = REPORT_START, end: date = REPORT_END
) -> DataFrame:
    """Return the sales report for a date range and register it as the view `current_sales_report`."""
    return generate_sales_report(read_star(spark, folder), start, end)


def kpi_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, customers, sales, profit and average margin by region, category and year."""
    return reports.kpi_dashboard(read_star(spark, folder))


def monthly_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales and their running total."""
    return trends.monthly_running_total(read_table(spark, folder, "sales_orders"))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month sales growth."""
    return trends.monthly_growth(read_table(spark, folder, "sales_orders"))


def regional_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales, running total and growth by region and category."""
    return trends.regional_monthly_trend(read_star(spark, folder))


def sales_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each category's year-over-year sales change into new products, dropped products, volume and price."""
    return trends.sales_bridge(read_star(spark, folder))


def monthly_sales_as_of(
    spark: SparkSession, folder: str, day: date = YEAR_BEFORE
) -> DataFrame:
    """Reconstruct monthly sales as of the start of `day` from the audit log, alongside the current totals."""
    return audit.monthly_sales_as_of(
        read_star(spark, folder), datetime.combine(day, time())
    )


def customer_rfm(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each customer's recency, frequency and monetary value (RFM), with recency and value bands."""
    return customers.customer_rfm(read_star(spark, folder), as_of)


def rfm_migration(
    spark: SparkSession, folder: str, earlier: date = YEAR_BEFORE, later: date = AS_OF
) -> DataFrame:
    """Report customer transitions between recency and value bands from `earlier` to `later`."""
    return customers.rfm_migration(read_star(spark, folder), earlier, later)


def daily_recency_segments(
    spark: SparkSession, folder: str, until: date = AS_OF
) -> DataFrame:
    """Count active, warm, cooling and inactive customers for each day."""
    return retention.daily_recency_segments(read_star(spark, folder), until)


def customer_running_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order line with the customer's cumulative spend."""
    return customers.customer_running_spend(read_table(spark, folder, "sales_orders"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and spend in subsequent months for each monthly cohort of new customers."""
    return retention.cohort_retention(read_table(spark, folder, "sales_orders"))


def time_to_next_order(
    spark: SparkSession, folder: str, until: date = AS_OF
) -> DataFrame:
    """Estimate time to next order by segment, treating customers who have yet to reorder as right-censored."""
    return retention.time_to_next_order(read_star(spark, folder), until)


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lines to order level and rank the orders by value."""
    return orders.order_summary(read_table(spark, folder, "sales_orders"))


def shipping_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize days to shipment by ship mode and year, with counts of missing and invalid ship dates."""
    return orders.shipping_delays(read_table(spark, folder, "sales_orders"))


def order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the end-of-day backlog of unshipped lines and sales by ship mode."""
    return orders.order_backlog(read_table(spark, folder, "sales_orders"))


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return to its original purchase to expose refunds that are unmatched or exceed the purchase."""
    return orders.match_returns(read_table(spark, folder, "sales_orders"))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of sales."""
    return orders.product_abc_classes(read_star(spark, folder))


def discount_campaign_report(
    spark: SparkSession, folder: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Preview a discount campaign's scope and cost."""
    return discounts.discount_campaign_report(read_star(spark, folder), campaign)


def discount_profit_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of order lines across profit bands by category and discount level."""
    return discounts.discount_profit_bands(read_star(spark, folder))


def change_sessions(
    spark: SparkSession, folder: str, pause_minutes: int = 10
) -> DataFrame:
    """Sessionize each user's order change requests so that a bulk edit can be reviewed as one event."""
    return audit.change_sessions(
        read_table(spark, folder, "order_changes"), timedelta(minutes=pause_minutes)
    )
