"""Data quality checks and profiling for extracts, change requests and stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.keys import union_all
from tillbook.plans import (
    audit,
    constraints,
    exports,
    monitoring,
    quality,
    records,
    repairs,
)
from tillbook.runtime.session import run_concurrently
from tillbook.schema import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ORDER_CHANGES,
    ORDER_SNAPSHOT,
    PRODUCTS,
    REGIONS,
    SALES_ORDERS,
    STAR_TABLES,
)
from tillbook.sources.tables import open_tables, read_star, read_table


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and missing row ids in the extract."""
    return constraints.check_primary_key(
        records.cast_extract(read_table(spark, folder, "order_extract"))
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate region, customer and product names, which reports grouped by name would merge."""
    star = read_star(spark, folder)
    name_cols = {
        REGIONS: "region_name",
        CUSTOMERS: "customer_name",
        PRODUCTS: "product_name",
    }
    return union_all(
        constraints.check_unique(star[table], table.name, column)
        for table, column in name_cols.items()
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing required fields in the extract."""
    return records.check_not_null(read_table(spark, folder, "order_extract"))


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Find segments, categories and ship modes in the extract that are outside the allowed values."""
    return records.check_domain(read_table(spark, folder, "order_extract"))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find extract fields that are too long, unparseable or out of range."""
    return records.check_types(read_table(spark, folder, "order_extract"))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored and incoming rows that reference a missing customer, product or region."""
    tables = open_tables(spark, folder)
    star = tables.star()
    child_tables = (
        SALES_ORDERS,
        ORDER_SNAPSHOT,
        ORDER_CHANGES,
        CUSTOMERS,
        CUSTOMER_CHANGES,
    )
    checks = (
        partial(constraints.check_foreign_keys, star, table, tables.rows(table))
        for table in child_tables
    )
    return union_all(run_concurrently(spark, *checks))


def check_unreferenced(spark: SparkSession, folder: str) -> DataFrame:
    """Find delete requests for customers and products that are still referenced by order lines."""
    star = read_star(spark, folder)
    return union_all(
        constraints.check_unreferenced(
            star, parent_table, read_table(spark, folder, change_table)
        )
        for parent_table, change_table in (
            (CUSTOMERS, "customer_changes"),
            (PRODUCTS, "product_changes"),
        )
    )


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting customer and product attributes in the extract, showing which values a load discards."""
    return quality.dimension_conflicts(
        records.cast_extract(read_table(spark, folder, "order_extract"))
    )


def region_attribution_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales that a load attributes to the customer's first region instead of the order's actual region."""
    return quality.region_attribution_shift(read_table(spark, folder, "order_extract"))


def double_entered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored order lines that are duplicated under a different row id."""
    return quality.double_entered_lines(read_table(spark, folder, "sales_orders"))


def join_loss_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile regional report totals with the order lines, showing what each join drops for unmatched keys."""
    return quality.join_loss_reconciliation(read_star(spark, folder))


def audit_trail_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find audit trail gaps where a line's sales changed without an audit entry."""
    return audit.audit_trail_breaks(read_star(spark, folder))


def reconcile_snapshot(
    spark: SparkSession, folder: str, from_row_id: int | None = None
) -> DataFrame:
    """Report the order snapshot's added rows, missing rows and column-level changes for review before merging."""
    existing = read_table(spark, folder, "sales_orders")
    snapshot = read_table(spark, folder, "order_snapshot")
    return exports.reconcile_snapshot(existing, snapshot, from_row_id)


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each warehouse column's nulls, distinct values, lengths and mode to spot missing data and hot keys."""
    star = read_star(spark, folder)
    return union_all(
        quality.profile_columns(star[table], table.name) for table in STAR_TABLES
    )


def field_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the extract fields that a load with repairs would rewrite, for review before enabling repairs."""
    return repairs.field_repairs(read_table(spark, folder, "order_extract"))


def estimate_missing_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing sales amounts on order lines to show how much the reports understate sales."""
    return repairs.estimate_missing_sales(read_table(spark, folder, "sales_orders"))


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each extract file's distribution drift from the stored lines to catch bad files that pass validation."""
    extract = records.cast_extract(read_table(spark, folder, "order_extract"))
    return monitoring.delivery_drift(extract, read_table(spark, folder, "sales_orders"))


def unusual_order_days(spark: SparkSession, folder: str, weeks: int = 8) -> DataFrame:
    """Compare each region's daily orders with the preceding weeks and flag spikes, slumps and outages."""
    return monitoring.unusual_order_days(read_star(spark, folder), weeks)
