"""Append-only audit logging. Entries are written in the same transaction as the change they describe."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillbook.operators.keys import anti_join_stored
from tillbook.operators.ordered import assign_serial
from tillbook.plans import audit, changes
from tillbook.plans.normalize import apply_defaults
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.schema import AUDIT_LOG, SALES_ORDERS
from tillbook.sources.warehouse import Transaction, Warehouse


def log_accepted_updates(tx: Transaction, outcomes: DataFrame) -> None:
    """Log each accepted update request that changed sales, skipping requests that are already logged.

    Entries are numbered in request order and reference their request through the `change_id` lineage column.
    """
    entries = audit.filter_sales_changes(outcomes.filter("outcome = 'updated'")).select(
        *AUDIT_LOG.columns[1:], "change_id"
    )
    if AUDIT_LOG.name in tx.tables and "change_id" in tx.tables[AUDIT_LOG.name].types:
        existing_entries = tx.read(AUDIT_LOG.name).filter("change_id is not null")
        entries = materialize_if_large(
            anti_join_stored(entries, existing_entries, ["change_id"])
        )
    numbered_entries = assign_serial(
        entries, "log_id", ["change_id"], after=tx.rows(AUDIT_LOG)
    )
    tx.append(AUDIT_LOG.name, numbered_entries.select(*AUDIT_LOG.columns, "change_id"))


def log_sales_changes(
    tx: Transaction,
    sales_diff: DataFrame,
    changed_at: datetime | None = None,
    changed_by: str | None = None,
) -> None:
    """Log the order lines in `sales_diff` whose `old_sales` and `new_sales` differ, ordered by `row_id`.

    The timestamp and user default to the session's. A single query writes all entries, so they share both values.
    """
    overrides = {
        "changed_at": changed_at and changed_at.isoformat(),
        "changed_by": changed_by,
    }
    entries = apply_defaults(
        audit.filter_sales_changes(sales_diff).select(
            "row_id", *audit.AUDIT_AMOUNT_COLUMNS
        ),
        AUDIT_LOG,
        overrides,
    )
    numbered_entries = assign_serial(
        entries.drop("log_id"), "log_id", ["row_id"], after=tx.rows(AUDIT_LOG)
    )
    tx.append(AUDIT_LOG.name, numbered_entries.select(*AUDIT_LOG.columns))


def audit_order_updates(tx: Transaction, requests: DataFrame) -> None:
    """Log the sales changes that update requests would make to existing order lines, without applying them."""
    updates = changes.deduplicate_requests(requests, ["update"])
    outcomes = changes.evaluate_requests(
        tx.star(), SALES_ORDERS, updates, ["update"], keys_from=requests
    )
    log_accepted_updates(
        tx,
        materialize(
            audit.filter_sales_changes(outcomes).select(
                *AUDIT_LOG.columns[1:], "change_id", "outcome"
            )
        ),
    )


def audit_sales_changes(
    warehouse: Warehouse,
    updated_lines: DataFrame,
    run_id: str,
    changed_at: datetime | None = None,
    changed_by: str | None = None,
) -> bool:
    """Log the sales differences between the stored order lines and `updated_lines`, a newer snapshot.

    Idempotent per `run_id`: a rerun logs nothing and returns False.
    """

    def compare_and_log(tx: Transaction) -> None:
        log_sales_changes(
            tx,
            materialize(audit.diff_sales(tx.rows(SALES_ORDERS), updated_lines)),
            changed_at,
            changed_by,
        )

    return warehouse.run_once(f"audit/{run_id}", compare_and_log)
