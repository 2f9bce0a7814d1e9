"""Build and validate the sales audit log, and reconstruct historical amounts from it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import order_month, timestamp_ntz_literal
from tillbook.functions.money import exact_sum
from tillbook.operators.keys import semi_join_stored, union_all
from tillbook.operators.ordered import OrderedRows
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.schema import AMOUNT_TYPE, Star

AUDITED_COLUMNS = ("sales", "profit")
AUDIT_AMOUNT_COLUMNS = ("old_sales", "new_sales", "old_profit", "new_profit")


def filter_sales_changes(changes: DataFrame) -> DataFrame:
    """Keep changes to sales, including to or from null. Profit-only changes are not audited."""
    return changes.filter("old_sales is distinct from new_sales")


def diff_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the old and new amounts of lines that exist in both snapshots and whose sales differ."""
    old = before.selectExpr(
        "row_id", *(f"{name} as old_{name}" for name in AUDITED_COLUMNS)
    )
    new = after.selectExpr(
        "row_id", *(f"{name} as new_{name}" for name in AUDITED_COLUMNS)
    )
    return filter_sales_changes(old.join(new, "row_id"))


def audit_trail_breaks(star: Star) -> DataFrame:
    """Find audit entries that were followed by an unlogged change to the line's sales.

    A 'gap' is an entry whose `new_sales` differs from the next entry's `old_sales`. A line's last entry is
    compared with the table instead, giving 'differs_from_table', or 'line_gone' if the line no longer exists.
    """
    entries = star.sales_audit_log.filter("row_id is not null").select(
        "row_id", "log_id", "old_sales", "new_sales"
    )
    # Scan from newest to oldest. The stored line has a null log id, so it sorts before the latest entry.
    stored = semi_join_stored(
        star.sales_orders.selectExpr("row_id", "sales as old_sales"),
        entries,
        ["row_id"],
    )
    audit_trail = OrderedRows.of(
        union_all([entries, materialize_if_large(stored)]),
        [F.bitwise_not("log_id")],
        ["row_id"],
        cuts_from=entries,
    ).with_preceding(latest={"next": F.struct("log_id", "old_sales")})
    return (
        audit_trail.to_df()
        .filter(
            "log_id is not null and (next is null or next.old_sales is distinct from new_sales)"
        )
        .selectExpr(
            "log_id",
            "row_id",
            "if(next is null, 'line_gone', if(next.log_id is null, 'differs_from_table', 'gap')) as finding",
            "new_sales as logged_sales",
            "next.old_sales as found_sales",
        )
    )


def monthly_sales_as_of(star: Star, as_of: datetime) -> DataFrame:
    """Return monthly sales at `as_of` alongside their current values. Deleted lines cannot be restored."""
    prior_sales = (
        star.sales_audit_log.filter(F.col("changed_at") >= timestamp_ntz_literal(as_of))
        .groupBy("row_id")
        .agg(
            F.min_by("old_sales", "log_id").alias("old_sales"),
            F.lit(True).alias("was_changed"),
        )
    )
    order_date = F.col("order_date")
    ordered_before = (
        order_date < as_of.date()
        if as_of.time() == datetime.min.time()
        else order_date <= as_of.date()
    )
    return (
        star.sales_orders.filter(ordered_before)
        .join(prior_sales, "row_id", "left")
        .withColumn("amount_then", F.expr("if(was_changed, old_sales, sales)"))
        .groupBy(order_month())
        .agg(
            exact_sum("amount_then").alias("sales_then"),
            exact_sum("sales").alias("sales_now"),
            F.expr("count_if(amount_then is distinct from sales) as restated_lines"),
        )
    )


def undone_lines(lines: DataFrame, audit_log: DataFrame, since: datetime) -> DataFrame:
    """Return the lines whose sales changed at or after `since`, with those changes rolled back.

    Only the logged profit deltas are subtracted, so profit-only corrections are preserved. If the delta is
    unknown (e.g. after a change to or from null) or the result overflows, the earlier profit is restored only
    if the current profit matches the last entry. `old_sales` and `old_profit` hold the pre-rollback amounts.
    Lines whose sales differ from their last entry have had an unlogged change and are excluded.
    """
    profit_delta = "if(old_profit <=> new_profit, 0, new_profit - old_profit)"
    net_changes = (
        audit_log.filter(F.col("changed_at") >= timestamp_ntz_literal(since))
        .groupBy("row_id")
        .agg(
            *(
                F.min_by(f"old_{name}", "log_id").alias(f"first_{name}")
                for name in AUDITED_COLUMNS
            ),
            *(
                F.max_by(f"new_{name}", "log_id").alias(f"last_{name}")
                for name in AUDITED_COLUMNS
            ),
            F.expr(
                f"if(count({profit_delta}) = count(*), sum({profit_delta}), null) as added_profit"
            ),
        )
    )
    restored_profit = f"coalesce(try_cast(profit - added_profit as {AMOUNT_TYPE}), if(profit <=> last_profit, first_profit, profit))"
    current_amounts = {f"old_{name}": F.col(name) for name in AUDITED_COLUMNS}
    return (
        lines.join(net_changes, "row_id")
        .filter("sales <=> last_sales and sales is distinct from first_sales")
        .withColumns(
            current_amounts
            | {"sales": F.col("first_sales"), "profit": F.expr(restored_profit)}
        )
        .select(*lines.columns, *current_amounts)
    )


def change_sessions(
    requests: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Sessionize each user's order line requests, starting a new session after a gap longer than `max_gap`.

    Requests are deduplicated, and those with a null user are treated as one user's. A batch user
    with one unbounded session is split across tasks like any other large group.
    """
    distinct_requests = materialize(
        requests.select(
            "change_id", "changed_by", "changed_at", "op", "row_id"
        ).distinct()
    )
    is_session_start = F.coalesce(
        F.col("changed_at") > F.col("previous_at") + max_gap, F.lit(True)
    ).cast("int")
    sessionized = (
        OrderedRows.of(distinct_requests, ["changed_at", "change_id"], ["changed_by"])
        .with_preceding(latest={"previous_at": F.col("changed_at")})
        .with_preceding(totals={"sessions_before": is_session_start})
        .to_df()
    )
    return sessionized.groupBy(
        "changed_by", (F.col("sessions_before") + is_session_start).alias("session_no")
    ).agg(
        F.min("changed_at").alias("started_at"),
        F.max("changed_at").alias("ended_at"),
        F.count("*").alias("requests"),
        F.count_distinct("row_id").alias("lines_touched"),
        F.expr("count_if(op = 'delete') as deletes"),
    )
