"""Pattern mining and machine learning queries over the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    churn,
    clusters,
    edits,
    forecast,
    losses,
    pricing,
    recommend,
    value,
)
from tillbook.plans import affinity
from tillbook.plans.records import cast_extract
from tillbook.queries.defaults import AS_OF, YEAR_BEFORE
from tillbook.sources.tables import read_star, read_table


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve accounts in the extract to customer identities by matching names and postal codes."""
    return affinity.customer_identity_groups(
        cast_extract(read_table(spark, folder, "order_extract"))
    )


def frequent_product_bundles(
    spark: SparkSession, folder: str, min_orders: int = 5
) -> DataFrame:
    """Return frequent itemsets of two to four products ordered together, with their lift."""
    return affinity.frequent_product_bundles(
        read_table(spark, folder, "sales_orders"), min_orders
    )


def product_communities(
    spark: SparkSession, folder: str, min_orders: int = 2
) -> DataFrame:
    """Detect communities of co-purchased products as an alternative to the catalog's categories."""
    return affinity.product_communities(
        read_table(spark, folder, "sales_orders"), min_orders
    )


def customer_clusters(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return clusters.customer_clusters(read_star(spark, folder), as_of)


def predict_loss_lines(
    spark: SparkSession, folder: str, cutoff: date = YEAR_BEFORE
) -> DataFrame:
    """Return the predicted loss probability and actual outcome for each order line on or after `cutoff`."""
    return losses.predict_loss_lines(read_star(spark, folder), cutoff)


def predict_customer_churn(
    spark: SparkSession, folder: str, cutoff: date = date(2017, 7, 1)
) -> DataFrame:
    """Return each customer's probability of churn (no orders for 180 days from `cutoff`) and the actual outcome."""
    return churn.predict_customer_churn(read_star(spark, folder), cutoff)


def predict_customer_value(
    spark: SparkSession, folder: str, cutoff: date = YEAR_BEFORE
) -> DataFrame:
    """Return predicted and actual sales per customer for the year starting at `cutoff`."""
    return value.predict_customer_value(read_star(spark, folder), cutoff)


def forecast_monthly_sales(
    spark: SparkSession, folder: str, start: date = YEAR_BEFORE
) -> DataFrame:
    """Forecast a year of monthly sales by region and category, with actual and prior-year sales for comparison."""
    return forecast.forecast_monthly_sales(read_star(spark, folder), start)


def recommend_products(
    spark: SparkSession, folder: str, cutoff: date = YEAR_BEFORE, n: int = 5
) -> DataFrame:
    """Recommend the top `n` products per customer, excluding those they bought before `cutoff`."""
    return recommend.recommend_products(read_star(spark, folder), cutoff, n)


def discount_margin_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit margin against discount for each sub-category and return the slope and break-even discount."""
    return pricing.discount_margin_fit(read_star(spark, folder))


def recommend_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the most profitable discount for each region and sub-category."""
    return pricing.recommend_discounts(read_star(spark, folder))


def detect_suspicious_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Rank audit log entries by how anomalous they are compared with typical corrections."""
    return edits.detect_suspicious_edits(read_star(spark, folder))
