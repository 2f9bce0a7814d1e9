"""Queries that backfill the streaming jobs from stored tables in micro-batches, restarting before each batch."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs import names
from tillbook.plans.customers import segment_customers
from tillbook.plans.joins import with_attributes
from tillbook.queries.defaults import AS_OF, get_or_seed_warehouse
from tillbook.runtime.scratch import new_scratch_path
from tillbook.schema import (
    AUDIT_LOG,
    ORDER_CHANGES,
    ORDER_EXTRACT,
    CHANGE_TABLES,
    SALES_ORDERS,
    Table,
)
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import feeds, ingest, metrics
from tillbook.streaming.backfill import backfill


def stream_load_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the extract into the warehouse and return the inserted lines with customer, region and product names."""
    warehouse = _run(
        spark, folder, ingest.stream_load_extract, ORDER_EXTRACT, "record_no"
    )
    inserted_df = (
        warehouse.read(SALES_ORDERS.name)
        .filter("file_name is not null")
        .select(*SALES_ORDERS.columns)
    )
    return with_attributes(
        warehouse.star(),
        ["customer_name", "region_name", "product_name"],
        "left",
        inserted_df,
    )


def stream_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream change requests in arrival order, including late and duplicate ones, and return the final order lines."""
    return (
        _run(spark, folder, ingest.stream_apply_changes, ORDER_CHANGES, "received_at")
        .star()
        .sales_orders
    )


def stream_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream update requests in `change_id` order and return the resulting audit log entries."""
    audit_df = _run(
        spark, folder, ingest.stream_audit_log, ORDER_CHANGES, "change_id"
    ).read(AUDIT_LOG.name)
    return audit_df.filter("change_id is not null").select(
        "change_id", *AUDIT_LOG.columns
    )


def stream_await_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream customer, product and order line inserts and return each line's outcome and `ready_at` timestamp."""
    warehouse = get_or_seed_warehouse(spark, folder)
    change_feeds = {
        table: read_table(spark, folder, table.name) for table in CHANGE_TABLES.values()
    }
    backfill(
        change_feeds,
        "received_at",
        new_scratch_path(spark),
        partial(feeds.stream_await_parents, warehouse),
    )
    outcomes_df = warehouse.read(names.INSERT_OUTCOMES).filter(
        f"table_name = '{SALES_ORDERS.name}'"
    )
    pending_df = warehouse.read(names.PENDING_LINES).selectExpr(
        "change_id", "row_id", "'waiting'", "null"
    )
    return outcomes_df.selectExpr(
        "change_id", "bigint(row_key) as row_id", "outcome", "ready_at"
    ).union(pending_df)


def stream_kpi_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order lines and return the incrementally updated dashboard."""
    return _run(
        spark, folder, metrics.stream_kpi_dashboard, SALES_ORDERS, "row_id"
    ).read(names.LIVE_DASHBOARD)


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order lines and return the incrementally updated monthly sales, running total and growth."""
    monthly_df = _run(
        spark, folder, metrics.stream_monthly_sales, SALES_ORDERS, "row_id"
    ).read(names.MONTHLY_SALES)
    return monthly_df.select("month", "monthly_sales", "running_total", "growth_pct")


def stream_customer_rfm(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Stream the order lines and return the incrementally updated customer profiles with their RFM segments."""
    warehouse = _run(spark, folder, metrics.stream_customer_rfm, SALES_ORDERS, "row_id")
    return segment_customers(
        warehouse.read(names.CUSTOMER_ACTIVITY), warehouse.star().customers, as_of
    )


def stream_change_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream change requests in arrival order and return hourly counts per user."""
    return _run(
        spark, folder, metrics.stream_change_activity, ORDER_CHANGES, "received_at"
    ).read(names.CHANGE_ACTIVITY)


def _run(
    spark: SparkSession,
    folder: str,
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
    table: Table,
    order_by: str,
) -> Warehouse:
    warehouse = get_or_seed_warehouse(spark, folder)
    backfill(
        {table: read_table(spark, folder, table.name)},
        order_by,
        new_scratch_path(spark),
        partial(job, warehouse),
    )
    return warehouse
