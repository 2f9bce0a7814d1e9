"""Queries that apply change requests, DML statements, campaigns and snapshots to a working copy of the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs import audit, corrections, load, maintain, names, statements
from tillbook.operators.keys import anti_join_stored, union_all
from tillbook.plans.affinity import customer_identity_groups
from tillbook.plans.audit import AUDIT_AMOUNT_COLUMNS
from tillbook.plans.changes import OPS
from tillbook.plans.constraints import broken_rows
from tillbook.plans.discounts import Campaign
from tillbook.plans.joins import with_attributes
from tillbook.plans.quality import double_entered_lines
from tillbook.plans.records import cast_extract
from tillbook.queries.defaults import (
    AS_OF,
    CAMPAIGN,
    YEAR_BEFORE,
    get_or_seed_warehouse,
)
from tillbook.runtime.scratch import materialize
from tillbook.runtime.session import run_concurrently
from tillbook.schema import (
    AUDIT_LOG,
    CUSTOMERS,
    PRODUCTS,
    CHANGE_TABLES,
    SALES_ORDERS,
    Table,
)
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse


def insert_customers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply insert requests and return all customers, with the originating `change_id` on new rows."""
    warehouse = _apply_change_requests(spark, folder, location, [CUSTOMERS], ["insert"])
    return warehouse.read(CUSTOMERS.name).select(*CUSTOMERS.columns, "change_id")


def insert_products(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply insert requests and return all products, with the originating `change_id` on new rows."""
    warehouse = _apply_change_requests(spark, folder, location, [PRODUCTS], ["insert"])
    return warehouse.read(PRODUCTS.name).select(*PRODUCTS.columns, "change_id")


def insert_order_lines(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Insert the requested order lines, enforcing all constraints, and return each request's outcome."""
    log = _apply_change_requests(
        spark, folder, location, [SALES_ORDERS], ["insert"]
    ).read(names.REQUEST_LOG)
    inserts = log.filter(f"table_name = '{SALES_ORDERS.name}' and op = 'insert'")
    return inserts.selectExpr("change_id", "bigint(row_key) as row_id", "outcome")


def update_customers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply city and state update requests and return all customers."""
    return (
        _apply_change_requests(spark, folder, location, [CUSTOMERS], ["update"])
        .star()
        .customers
    )


def update_order_lines(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply update requests and return all order lines. Sales changes are also written to the audit log."""
    return (
        _apply_change_requests(spark, folder, location, [SALES_ORDERS], ["update"])
        .star()
        .sales_orders
    )


def delete_order_lines(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply delete requests and return the remaining order lines. The audit log is unchanged."""
    return (
        _apply_change_requests(spark, folder, location, [SALES_ORDERS], ["delete"])
        .star()
        .sales_orders
    )


def delete_customers_and_products(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply delete requests and return remaining customers and products, flagging deletes blocked by order lines."""
    warehouse = _apply_change_requests(
        spark, folder, location, [CUSTOMERS, PRODUCTS], ["delete"]
    )
    star = warehouse.star()
    members = union_all(
        star[table].selectExpr(
            f"'{table.name}' as table_name",
            f"{table.key} as member_id",
            f"{name} as member_name",
        )
        for table, name in ((CUSTOMERS, "customer_name"), (PRODUCTS, "product_name"))
    )
    rejected = maintain.get_rejected_requests(warehouse.snapshot()).filter(
        "outcome = 'still_in_use'"
    )
    blocked_deletes = rejected.selectExpr(
        "table_name", "row_key as member_id", "true as delete_refused"
    ).distinct()
    return members.join(blocked_deletes, ["table_name", "member_id"], "left").fillna(
        {"delete_refused": False}
    )


def replay_order_changes(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Replay all inserts, updates and deletes in order and return the order lines with their last change id."""
    lines = _apply_change_requests(spark, folder, location, [SALES_ORDERS], OPS).read(
        SALES_ORDERS.name
    )
    return lines.selectExpr(*SALES_ORDERS.columns, "change_id as last_change_id")


def insert_rows(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Insert the order snapshot's new rows in one statement, skipping constraint violations, and return all lines."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        new_lines = materialize(
            anti_join_stored(
                read_table(spark, folder, "order_snapshot"),
                tx.rows(SALES_ORDERS),
                ["row_id"],
            )
        )
        invalid_ids = broken_rows(tx.star(), SALES_ORDERS, new_lines).selectExpr(
            "bigint(row_key) as row_id"
        )
        statements.insert_rows(
            tx, SALES_ORDERS, new_lines.join(invalid_ids, "row_id", "left_anti")
        )
    return warehouse.star().sales_orders


def update_rows(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Set ship dates that precede their order date to null in one statement and return all order lines."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        statements.update_rows(
            tx, SALES_ORDERS, "ship_date < order_date", {"ship_date": None}
        )
    return warehouse.star().sales_orders


def delete_rows(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Delete duplicate order lines in one statement and return the remaining lines."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        duplicate_ids = double_entered_lines(tx.rows(SALES_ORDERS)).select("row_id")
        statements.delete_rows(tx, SALES_ORDERS, F.col("row_id").isin(duplicate_ids))
    return warehouse.star().sales_orders


def adjust_discount(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    campaign: Campaign = CAMPAIGN,
) -> DataFrame:
    """Apply a discount campaign and return all order lines. The default adds 0.05 for Technology in the West."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        maintain.adjust_discount(tx, campaign)
    return warehouse.star().sales_orders


def upsert_order_snapshot(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert the order snapshot and return all order lines, each marked inserted, updated or unchanged."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        differences = maintain.upsert_snapshot(
            tx, read_table(spark, folder, "order_snapshot")
        )
    actions = differences.filter("action != 'refused'").select("row_id", "action")
    return (
        warehouse.star()
        .sales_orders.join(actions, "row_id", "left")
        .fillna({"action": "unchanged"})
    )


def maintain_warehouse(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    campaign: Campaign = CAMPAIGN,
) -> DataFrame:
    """Apply all pending requests and the campaign atomically and return order lines with new audit entry counts."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    base_snapshot = warehouse.snapshot()
    requests = (
        read_table(spark, folder, CHANGE_TABLES[table].name)
        for table in (CUSTOMERS, PRODUCTS, SALES_ORDERS)
    )
    maintain.maintain_warehouse(warehouse, *requests, campaign=campaign, run_id=folder)
    audit_entries = warehouse.snapshot().appended_since(base_snapshot, AUDIT_LOG.name)
    audit_counts = audit_entries.groupBy("row_id").agg(
        F.count("*").alias("audit_entries")
    )
    lines = with_attributes(warehouse.star(), ["city", "state", "product_name"], "left")
    return lines.join(audit_counts, "row_id", "left").fillna({"audit_entries": 0})


def audit_order_updates(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Append and return one audit entry per update request that changes a line's sales."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        audit.audit_order_updates(tx, read_table(spark, folder, "order_changes"))
    return tx.appended_since(tx.base, AUDIT_LOG.name).select(*AUDIT_LOG.columns)


def audit_sales_changes(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    changed_at: datetime | None = datetime.combine(AS_OF, time()),
    changed_by: str | None = "nightly_batch",
) -> DataFrame:
    """Append and return one audit entry per line whose sales differ in the order snapshot."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    base_snapshot = warehouse.snapshot()
    audit.audit_sales_changes(
        warehouse,
        read_table(spark, folder, "order_snapshot"),
        folder,
        changed_at,
        changed_by,
    )
    return (
        warehouse.snapshot()
        .appended_since(base_snapshot, AUDIT_LOG.name)
        .select(*AUDIT_LOG.columns)
    )


def customer_address_history(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Store and return each customer's address history with validity periods (SCD Type 2)."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        maintain.store_address_history(
            tx, read_table(spark, folder, "customer_changes")
        )
    return warehouse.read(names.ADDRESS_HISTORY)


def undo_sales_changes(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    since: datetime = datetime.combine(YEAR_BEFORE, time()),
) -> DataFrame:
    """Revert sales changes logged since the given timestamp and return the audit entries for the reversals."""
    with get_or_seed_warehouse(spark, folder, location).transaction() as tx:
        corrections.revert_sales_changes(tx, since)
    return tx.appended_since(tx.base, AUDIT_LOG.name).select(
        "log_id", "row_id", *AUDIT_AMOUNT_COLUMNS
    )


def merge_duplicate_accounts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load valid extract records, merge accounts that resolve to the same person, and return the merges."""
    extract = read_table(spark, folder, "order_extract")
    with get_or_seed_warehouse(spark, folder, location).transaction() as tx:
        identity_groups, _ = run_concurrently(
            spark,
            lambda: customer_identity_groups(cast_extract(extract)),
            lambda: load.load_valid_rows(tx, extract, account=False),
        )
        merges = corrections.merge_accounts(tx, identity_groups)
    return merges


def _apply_change_requests(
    spark: SparkSession,
    folder: str,
    location: str | None,
    tables: Sequence[Table],
    ops: Sequence[str],
) -> Warehouse:
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        pending = {
            table: read_table(spark, folder, CHANGE_TABLES[table].name)
            for table in tables
        }
        run_concurrently(
            spark,
            *(
                partial(maintain.apply_requests, tx, table, pending[table], ops)
                for table in tables
            ),
        )
    return warehouse
