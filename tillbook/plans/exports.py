"""Diff and reconcile stored rows against a later snapshot export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import rules
from tillbook.operators.keys import semi_join_stored
from tillbook.plans.constraints import get_foreign_key_checks, with_orphan_flags
from tillbook.schema import SALES_ORDERS, Star, Table


def diff_snapshot(star: Star, snapshot: DataFrame) -> DataFrame:
    """Compare a snapshot with the stored order lines and return its rejected, new and changed rows.

    `action` is 'refused' (with a `reason`: an unknown customer or product), 'inserted' or 'updated'.
    `before` holds the stored line's order date, sales and profit.
    """
    value_struct = f"struct({', '.join(SALES_ORDERS.columns[1:])})"
    stored = semi_join_stored(star.sales_orders, snapshot, ["row_id"]).selectExpr(
        "row_id", f"{value_struct} as stored"
    )
    action = rules.first_match(
        [
            ("reason is not null", "refused"),
            ("stored is null", "inserted"),
            (f"stored != {value_struct}", "updated"),
        ]
    )
    return (
        with_orphan_flags(star, SALES_ORDERS, snapshot)
        .selectExpr(
            *SALES_ORDERS.columns,
            f"{rules.first_match(get_foreign_key_checks(SALES_ORDERS))} as reason",
        )
        .join(stored, "row_id", "left")
        .selectExpr(
            *SALES_ORDERS.columns,
            f"{action} as action",
            "reason",
            "struct(stored.order_date, stored.sales, stored.profit) as before",
        )
        .filter("action is not null")
    )


def diff_rows(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys whose rows differ between two versions of a table, with `before` and `after` structs.

    `change` is 'added', 'removed' or 'changed'. For changed rows, `changed_columns` lists the columns that differ.
    """
    value_struct = f"struct({', '.join(table.columns[1:])})"
    old = before.selectExpr(table.key, f"{value_struct} as before")
    new = after.selectExpr(table.key, f"{value_struct} as after")
    changed_column_exprs = ", ".join(
        f"if(before.{name} <=> after.{name}, null, '{name}')"
        for name in table.columns[1:]
    )
    return (
        old.join(new, table.key, "full")
        .filter("before is distinct from after")
        .selectExpr(
            table.key,
            "if(before is null, 'added', if(after is null, 'removed', 'changed')) as change",
            f"if(before != after, concat_ws(',', {changed_column_exprs}), null) as changed_columns",
            "before",
            "after",
        )
    )


def reconcile_snapshot(
    lines: DataFrame, snapshot: DataFrame, from_row_id: int | None = None
) -> DataFrame:
    """Report the differences between a snapshot and the stored lines.

    For a partial snapshot starting at `from_row_id`, missing lines with a lower row id aren't reported as removed.
    """
    lines_in_scope = lines
    if from_row_id is not None:
        earlier_lines = semi_join_stored(
            lines.filter(F.col("row_id") < from_row_id), snapshot, ["row_id"]
        )
        lines_in_scope = lines.filter(F.col("row_id") >= from_row_id).unionByName(
            earlier_lines
        )
    return diff_rows(SALES_ORDERS, lines_in_scope, snapshot).selectExpr(
        "row_id",
        "change",
        "changed_columns",
        "before.sales as stored_sales",
        "after.sales as exported_sales",
    )
