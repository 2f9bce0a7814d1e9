"""Data corrections: revert sales changes, merge duplicate customer accounts and retract loaded files."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.jobs import names
from tillbook.jobs.audit import log_sales_changes
from tillbook.jobs.load import resolve_merged_accounts
from tillbook.operators.components import relabel
from tillbook.operators.keys import union_all
from tillbook.operators.lookup import lookup
from tillbook.plans import normalize
from tillbook.plans.audit import diff_sales, undone_lines
from tillbook.plans.records import checked_records
from tillbook.runtime.scratch import materialize
from tillbook.runtime.session import run_concurrently
from tillbook.schema import CUSTOMERS, PRODUCTS, REGIONS, SALES_ORDERS, Table
from tillbook.sources.warehouse import Transaction


def revert_sales_changes(
    tx: Transaction,
    since: datetime,
    changed_at: datetime | None = None,
    changed_by: str | None = None,
) -> None:
    """Revert the changes to order line sales and profit that were logged at or after `since`.

    See `undone_lines` for which lines are skipped. The reversal is audited like any other
    change, and the operation is idempotent.
    """
    reverted = materialize(
        undone_lines(tx.read(SALES_ORDERS.name), tx.star().sales_audit_log, since)
    )
    sales_diff = reverted.withColumnsRenamed(
        {"sales": "new_sales", "profit": "new_profit"}
    )
    run_concurrently(
        tx.spark,
        lambda: tx.upsert(
            SALES_ORDERS.name,
            reverted.drop("old_sales", "old_profit"),
            SALES_ORDERS.key,
            reverted,
        ),
        lambda: log_sales_changes(tx, sales_diff, changed_at, changed_by),
    )


def merge_accounts(tx: Transaction, groups: DataFrame) -> DataFrame:
    """Merge existing accounts that share a `group_id` in `groups` into the account with the lowest ID.

    Order lines are reassigned to the survivor and the duplicates are deleted in one transaction, so no line is
    orphaned. Returns each merged account with its `survivor_id` and `lines_moved`. These rows are also
    appended to `account_merges`, which later loads use to remap a merged account's lines to its survivor.
    """
    accounts = materialize(
        groups.select("customer_id", "group_id").join(
            tx.rows(CUSTOMERS), "customer_id", "left_semi"
        )
    )
    survivors = accounts.groupBy("group_id").agg(
        F.min("customer_id").alias("survivor_id")
    )
    merges = materialize(
        lookup(accounts, survivors, "group_id")
        .filter("customer_id != survivor_id")
        .drop("group_id")
    )
    affected_lines = materialize(
        lookup(tx.read(SALES_ORDERS.name), merges, "customer_id")
    )
    reassigned_lines = affected_lines.withColumn(
        "customer_id", F.col("survivor_id")
    ).drop("survivor_id")
    line_counts = affected_lines.groupBy("customer_id").agg(
        F.count("*").alias("lines_moved")
    )
    report = merges.join(line_counts, "customer_id", "left").fillna({"lines_moved": 0})
    *_, recorded_merges = run_concurrently(
        tx.spark,
        lambda: tx.upsert(
            SALES_ORDERS.name, reassigned_lines, SALES_ORDERS.key, affected_lines
        ),
        lambda: tx.delete(CUSTOMERS.name, merges.select(CUSTOMERS.key)),
        lambda: _record_merges(tx, merges, report),
    )
    return recorded_merges


def retract_files(tx: Transaction, extract: DataFrame, files: DataFrame) -> DataFrame:
    """Retract the customers, products and order lines loaded from the given extract `files` (by `file_name`).

    Each affected row is replaced by the first valid record for its key in the remaining files, or deleted
    if there is none. Regions are retained, and sales changes are audited. Retracted files are
    tracked so they never supply a replacement. Returns the outcome for each row, which is also appended
    to the `retractions` table.
    """
    tx.upsert(names.RETRACTED_FILES, files.select("file_name").distinct(), "file_name")
    retracted_files = tx.read(names.RETRACTED_FILES)
    remaining = materialize(
        checked_records(lookup(extract, retracted_files, "file_name", "left_anti"))
    ).filter("is_valid")
    remaining = resolve_merged_accounts(tx, remaining)
    builders = {
        CUSTOMERS: partial(normalize.new_customers, regions=tx.rows(REGIONS)),
        PRODUCTS: normalize.new_products,
        SALES_ORDERS: normalize.new_order_lines,
    }

    def retract_from_table(table: Table) -> DataFrame:
        existing_df = union_all(
            [tx.read(table.name), remaining.select(*normalize.LINEAGE_COLUMNS).limit(0)]
        )
        old_df = materialize(
            lookup(existing_df, retracted_files, "file_name", "left_semi")
        )
        new_df = materialize(
            builders[table](
                lookup(remaining, old_df.select(table.key), table.key, "left_semi")
            )
        )
        tx.rewrite(
            table.name,
            lambda df: union_all([df.join(old_df, table.key, "left_anti"), new_df]),
            old_df,
        )
        if table == SALES_ORDERS:
            log_sales_changes(tx, materialize(diff_sales(old_df, new_df)))
        return _build_retractions(table, old_df, new_df)

    reports = run_concurrently(
        tx.spark, *(partial(retract_from_table, table) for table in builders)
    )
    return tx.append(names.RETRACTIONS, union_all(reports))


def _build_retractions(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    column_diff_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, null, '{name}')"
        for name in sorted(table.columns)
    )
    joined_df = old_df.selectExpr(table.key, "struct(*) as old").join(
        new_df.selectExpr(table.key, "struct(*) as new"), table.key, "left"
    )
    return joined_df.selectExpr(
        f"'{table.name}' as table_name",
        f"string({table.key}) as row_key",
        "old.record_no as withdrawn_record_no",
        "new.record_no as new_record_no",
        f"if(new is null, null, concat_ws(',', {column_diff_sql})) as changed_columns",
    )


def _record_merges(tx: Transaction, merges: DataFrame, report: DataFrame) -> DataFrame:
    """Record one row per merged account, remapping earlier merges so that each points to its final survivor."""

    def remap_survivors(previous_merges: DataFrame) -> DataFrame:
        survivor_mapping = merges.selectExpr(
            "customer_id as vertex", "survivor_id as label"
        )
        return relabel(
            previous_merges.join(merges, "customer_id", "left_anti"),
            survivor_mapping,
            "survivor_id",
        )

    if names.ACCOUNT_MERGES in tx.tables:
        tx.rewrite(names.ACCOUNT_MERGES, remap_survivors)
    return tx.append(names.ACCOUNT_MERGES, report)
