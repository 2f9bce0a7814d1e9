"""Apply change requests, discount campaigns and newer exports to a warehouse.

Each request is recorded in the `request_log` table with its outcome, in the same transaction as its
effect. The log serves as the rejection report, and ensures that a request that is redelivered, or
replayed after a restart, is never applied twice.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillbook.jobs import audit, names
from tillbook.operators.keys import anti_join_stored
from tillbook.plans import changes, discounts
from tillbook.plans.addresses import build_address_history
from tillbook.plans.discounts import Campaign
from tillbook.plans.exports import diff_snapshot
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.runtime.session import run_concurrently
from tillbook.schema import CUSTOMERS, PRODUCTS, SALES_ORDERS, Star, Table
from tillbook.sources.warehouse import Snapshot, Transaction, Warehouse

logger = logging.getLogger(__name__)


def apply_requests(
    tx: Transaction,
    table: Table,
    requests: DataFrame,
    ops: Sequence[str] = changes.OPS,
    by_op: bool = False,
) -> None:
    """Apply the requests whose operation is in `ops` to `table` as if sequentially. See `evaluate_requests`.

    A request that violates a constraint is rejected individually. Updates that change a line's sales are audited.
    For order lines, only the years that contain a changed line are rewritten.
    """
    if table.name not in tx.tables:
        tx.create(table)
    evaluated = _validate_pending_requests(tx, tx.star(), table, requests, ops, by_op)

    def write_changes() -> None:
        if set(ops) == {"insert"}:
            tx.append(
                table.name,
                evaluated.filter(changes.IS_ACCEPTED).select(
                    *table.columns, "change_id"
                ),
            )
            return
        patch = materialize_if_large(changes.build_net_patch(table, evaluated))
        affected_dates = evaluated.filter(
            "outcome in ('updated', 'deleted')"
        ).selectExpr("stored_date as order_date")
        tx.rewrite(
            table.name,
            lambda stored: changes.apply_patch(table, stored, patch),
            affected_dates,
        )

    run_concurrently(
        tx.spark, write_changes, lambda: _log_request_outcomes(tx, table, evaluated)
    )


def amend_lines(
    tx: Transaction, requests: DataFrame, ops: Sequence[str] = changes.OPS
) -> None:
    """Like `apply_requests` on the order lines, but for small batches: only the changed lines are written."""
    if SALES_ORDERS.name not in tx.tables:
        tx.create(SALES_ORDERS)
    matched = materialize(tx.read(SALES_ORDERS.name, requests.select("row_id")))
    evaluated = _validate_pending_requests(
        tx,
        tx.star().replace(sales_orders=matched),
        SALES_ORDERS,
        requests,
        ops,
        by_op=False,
    )

    def write_changes() -> None:
        patch = materialize(changes.build_net_patch(SALES_ORDERS, evaluated))
        tx.amend(
            SALES_ORDERS.name,
            patch.select("row_id"),
            changes.apply_patch(SALES_ORDERS, matched, patch),
        )

    run_concurrently(
        tx.spark,
        write_changes,
        lambda: _log_request_outcomes(tx, SALES_ORDERS, evaluated),
    )


def get_rejected_requests(snapshot: Snapshot) -> DataFrame:
    """Return the requests that were not applied, with the reason in `outcome`."""
    return snapshot.read(names.REQUEST_LOG).filter(f"not {changes.IS_ACCEPTED}")


def adjust_discount(tx: Transaction, campaign: Campaign) -> bool:
    """Apply a campaign to the stored lines unless any discount would overflow. Return whether it was applied.

    Not idempotent: each call adds the amount again. Use `Warehouse.run_once` if a restart could repeat the call.
    """
    star = tx.star()
    if _is_campaign_rejected(star, campaign):
        return False
    tx.replace(
        SALES_ORDERS.name,
        discounts.apply_campaign_discount(star, campaign, tx.read(SALES_ORDERS.name)),
    )
    return True


def upsert_snapshot(
    tx: Transaction,
    snapshot: DataFrame,
    changed_at: datetime | None = None,
    changed_by: str | None = None,
) -> DataFrame:
    """Upsert order lines from a newer export by row id, and audit changes to sales.

    Rows with an unknown customer or product are written to `refused_lines`. Returns the diff, which
    is also kept in the `last_upsert` table until the next upsert.
    """
    differences = tx.replace(names.LAST_UPSERT, diff_snapshot(tx.star(), snapshot))
    accepted = differences.filter("action != 'refused'").select(*SALES_ORDERS.columns)
    rejected = differences.filter("action = 'refused'").select(
        *SALES_ORDERS.columns, "reason"
    )
    updated = differences.filter("action = 'updated'")
    amounts = updated.selectExpr(
        "row_id",
        "before.sales as old_sales",
        "sales as new_sales",
        "before.profit as old_profit",
        "profit as new_profit",
    )
    run_concurrently(
        tx.spark,
        lambda: tx.upsert(
            SALES_ORDERS.name, accepted, "row_id", updated.select("before.order_date")
        ),
        lambda: tx.upsert(names.REJECTED_LINES, rejected, "row_id"),
        lambda: audit.log_sales_changes(tx, amounts, changed_at, changed_by),
    )
    return differences


def store_address_history(tx: Transaction, requests: DataFrame) -> None:
    """Store the address history that results from applying the pending update requests to existing customers."""
    tx.replace(
        names.ADDRESS_HISTORY, build_address_history(tx.rows(CUSTOMERS), requests)
    )


def maintain_warehouse(
    warehouse: Warehouse,
    customer_changes: DataFrame,
    product_changes: DataFrame,
    order_changes: DataFrame,
    campaign: Campaign | None,
    run_id: str,
) -> bool:
    """Apply all inserts, then all updates, then the campaign, then all deletes, in a single commit.

    Parent rows are inserted before order lines and deleted after them, so a new line can reference a new
    customer, and a customer can be deleted once their lines are deleted. A completed `run_id` is skipped.
    """

    def apply_changes(tx: Transaction) -> None:
        run_concurrently(
            tx.spark,
            partial(
                apply_requests,
                tx,
                CUSTOMERS,
                customer_changes,
                ["insert", "update"],
                by_op=True,
            ),
            partial(apply_requests, tx, PRODUCTS, product_changes, ["insert"]),
        )
        _apply_order_line_changes(tx, order_changes, campaign)
        run_concurrently(
            tx.spark,
            partial(apply_requests, tx, CUSTOMERS, customer_changes, ["delete"]),
            partial(apply_requests, tx, PRODUCTS, product_changes, ["delete"]),
        )

    return warehouse.run_once(f"maintenance/{run_id}", apply_changes)


def _apply_order_line_changes(
    tx: Transaction, requests: DataFrame, campaign: Campaign | None
) -> None:
    """Chain the inserts, updates, campaign and deletes so the order lines, the largest table, are written only once."""
    star = tx.star()
    stored = tx.read(SALES_ORDERS.name)
    evaluated = _validate_pending_requests(
        tx, star, SALES_ORDERS, requests, changes.OPS, by_op=True
    )

    def apply_ops(ops: Sequence[str]) -> DataFrame:
        patch = changes.build_net_patch(
            SALES_ORDERS, evaluated.filter(evaluated.op.isin(*ops))
        )
        return changes.apply_patch(SALES_ORDERS, stored, materialize_if_large(patch))

    def write_changes() -> None:
        lines = apply_ops(changes.OPS)
        if campaign:
            # The campaign precedes the deletes, so a line that is about to be deleted can still cause an overflow.
            all_discounts = stored.select("discount").union(
                evaluated.select("discount")
            )
            is_safe = discounts.filter_overflow_candidates(
                all_discounts, campaign
            ).isEmpty()
            if is_safe or not _is_campaign_rejected(
                star.replace(sales_orders=apply_ops(["insert", "update"])), campaign
            ):
                lines = discounts.apply_campaign_discount(star, campaign, lines)
        tx.replace(SALES_ORDERS.name, lines)

    run_concurrently(
        tx.spark,
        write_changes,
        lambda: _log_request_outcomes(tx, SALES_ORDERS, evaluated),
    )


def _is_campaign_rejected(star: Star, campaign: Campaign) -> bool:
    is_rejected = discounts.would_overflow(star, campaign)
    if is_rejected:
        logger.warning(
            "%s was not applied: a discount would exceed %s",
            campaign,
            discounts.MAX_DISCOUNT,
        )
    return is_rejected


def _validate_pending_requests(
    tx: Transaction,
    star: Star,
    table: Table,
    requests: DataFrame,
    ops: Sequence[str],
    by_op: bool,
) -> DataFrame:
    pending = changes.deduplicate_requests(requests, ops)
    if names.REQUEST_LOG in tx.base.tables:
        processed = tx.base.read(names.REQUEST_LOG).filter(
            f"table_name = '{table.name}'"
        )
        pending = anti_join_stored(
            pending, processed, ["change_id"], keys_from=requests
        )
    return materialize(
        changes.evaluate_requests(
            star, table, materialize_if_large(pending), ops, by_op, requests
        )
    )


def _log_request_outcomes(tx: Transaction, table: Table, evaluated: DataFrame) -> None:
    outcomes = evaluated.selectExpr(
        f"'{table.name}' as table_name",
        "change_id",
        "op",
        f"string({table.key}) as row_key",
        "outcome",
    )
    tx.append(names.REQUEST_LOG, outcomes)
    if "old_sales" in evaluated.columns:
        audit.log_accepted_updates(tx, evaluated)
