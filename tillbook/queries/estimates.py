"""Approximate queries with stated error bounds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import names, publish
from tillbook.plans import sketches
from tillbook.queries.defaults import AS_OF, get_or_seed_warehouse
from tillbook.sources.tables import read_star, read_table


def approx_kpi_rollup(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Estimate distinct orders and customers at every level of region, category and year from stored summaries."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        publish.store_kpi_summaries(tx)
    return sketches.roll_up_summaries(warehouse.read(names.KPI_SUMMARIES))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value quantiles by year."""
    return sketches.order_value_quantiles(read_table(spark, folder, "sales_orders"))


def approx_rfm_scores(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM) using approximate quintiles."""
    return sketches.rfm_scores(read_star(spark, folder), as_of)


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customer and product keys that appear in at least 0.5% of order lines."""
    return sketches.frequent_keys(read_table(spark, folder, "sales_orders"))
