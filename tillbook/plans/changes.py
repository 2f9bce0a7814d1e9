"""Apply a change log of insert, update and delete requests to a table without sequential replay.

Whether a request is accepted depends on whether its row exists at that point, which can be derived
without replay: the row always exists after a valid insert, accepted or not, and never after a permitted
delete. One ordered scan therefore evaluates every request, and one aggregation reduces each row's accepted
requests to a patch. Neither step collects all of a key's requests in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import rules
from tillbook.operators.keys import semi_join_stored, union_all, with_changes
from tillbook.operators.lookup import flag_members
from tillbook.operators.ordered import OrderedRows
from tillbook.plans.audit import AUDITED_COLUMNS
from tillbook.plans.constraints import get_foreign_key_checks, with_orphan_flags
from tillbook.runtime.scratch import materialize_if_large
from tillbook.runtime.session import run_concurrently
from tillbook.schema import SALES_ORDERS, Star, Table, get_child_tables

OPS = ("insert", "update", "delete")
IS_ACCEPTED = "outcome in ('inserted', 'updated', 'deleted')"

# A key's events are its stored row (op 'stored') followed by its requests. This expression indicates
# whether the row exists after an event, and is null for events that don't determine existence.
_EXISTS_AFTER_EXPR = (
    "if(coalesce(fault, link_fault) is null and op != 'update', op != 'delete', null)"
)
_OUTCOME_EXPR = """
    case
        when op = 'stored' then op
        when fault is not null then fault
        when op = 'insert' then if(existed, 'duplicate_key', coalesce(link_fault, 'inserted'))
        when existed then coalesce(link_fault, if(op = 'update', 'updated', 'deleted'))
        else 'not_found'
    end
"""


def deduplicate_requests(requests: DataFrame, ops: Sequence[str] = OPS) -> DataFrame:
    """Filter requests to `ops` and drop duplicate deliveries, ignoring `received_at`."""
    return requests.filter(F.col("op").isin(*ops)).drop("received_at").distinct()


def evaluate_requests(
    star: Star,
    table: Table,
    requests: DataFrame,
    ops: Sequence[str] = OPS,
    by_op: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add each request's `outcome` as if applied in order. `requests` must be deduplicated and limited to `ops`.

    Requests are ordered by `change_id`; with `by_op`, all inserts come first and all deletes last. The
    outcome is 'inserted', 'updated', 'deleted' or the rejection reason. Order line requests also get
    the sales and profit before and after the change, as `old_` and `new_` columns, and
    `stored_date`, the order date of the stored line, if any.
    `keys_from` is a superset of `requests` that is cheaper to scan, such as all delivered requests.
    """
    audited_columns = (
        AUDITED_COLUMNS if table == SALES_ORDERS and "update" in ops else ()
    )
    stored_date = "order_date" if table == SALES_ORDERS else "cast(null as date)"
    projected = star[table].selectExpr(
        table.key, *audited_columns, "'stored' as op", f"{stored_date} as own_date"
    )
    stored = semi_join_stored(projected, requests, [table.key], keys_from)
    events = union_all(
        run_concurrently(
            requests.sparkSession,
            lambda: _with_validation_errors(star, table, requests, ops),
            lambda: materialize_if_large(stored),
        )
    )

    # A stored row is in the earliest phase and has a null change id, so it sorts first.
    phase = f"array_position(array{OPS}, op)" if by_op else "0"
    sort_key = F.expr(f"named_struct('phase', {phase}, 'change_id', change_id)")
    history = (
        OrderedRows.of(events, [sort_key], within=[table.key], cuts_from=keys_from)
        .with_preceding(
            latest={
                "existed": F.expr(_EXISTS_AFTER_EXPR),
                "stored_date": F.col("own_date"),
            }
        )
        .transform(
            lambda df: df.withColumns(
                {"turn": sort_key, "outcome": F.expr(_OUTCOME_EXPR)}
            )
        )
    )
    amount_exprs = []
    if audited_columns:
        history = history.with_preceding(
            latest={
                f"before_{name}": F.expr(_assigned_value_expr(name))
                for name in audited_columns
            }
        )
        for name in audited_columns:
            amount_exprs.append(f"before_{name}.value as old_{name}")
            amount_exprs.append(
                f"coalesce({_assigned_value_expr(name)}, before_{name}).value as new_{name}"
            )
    request_columns = [
        "change_id",
        "changed_at",
        "changed_by",
        "op",
        "set_columns",
        *table.columns,
    ]
    return (
        history.to_df()
        .filter("op != 'stored'")
        .selectExpr(*request_columns, "turn", "outcome", "stored_date", *amount_exprs)
    )


def build_net_patch(table: Table, evaluated_requests: DataFrame) -> DataFrame:
    """Aggregate the accepted requests into one net change per key, for `apply_patch`.

    `was_stored` means the row existed before the requests, and `is_gone` that it ends up deleted. `inserted` holds
    the most recently inserted row, if any, and `last_<column>` each updatable column's last assigned value, if any.
    """
    return (
        evaluated_requests.filter(IS_ACCEPTED)
        .groupBy(table.key)
        .agg(
            F.expr("min_by(op, turn) != 'insert' as was_stored"),
            F.expr("max_by(op, turn) = 'delete' as is_gone"),
            F.expr(
                f"max_by(struct({', '.join(table.columns[1:])}), if(op = 'insert', turn, null)) as inserted"
            ),
            F.expr("max(turn).change_id as last_change_id"),
            *(
                F.expr(
                    f"max_by({_assigned_value_expr(name)}, if({_assigned_value_expr(name)} is null, null, turn)) as last_{name}"
                )
                for name in table.updatable
            ),
        )
    )


def apply_patch(table: Table, stored: DataFrame, patch: DataFrame) -> DataFrame:
    """Merge `patch` into `stored`, setting the lineage column `change_id` to the last request applied to each row."""
    if "change_id" not in stored.columns:
        stored = stored.withColumn("change_id", F.lit(None).cast("bigint"))
    existing = with_changes(stored, patch.filter("was_stored"), table.key).filter(
        "inserted is null"
    )
    inserted = patch.filter("inserted is not null").select("*", "inserted.*")
    update_exprs = {
        name: f"if(last_{name} is null, {name}, last_{name}.value)"
        for name in table.updatable
    }
    update_exprs["change_id"] = "coalesce(last_change_id, change_id)"
    return (
        union_all([existing, inserted])
        .filter("is_gone is not true")
        .selectExpr(
            *(f"{update_exprs.get(name, name)} as {name}" for name in stored.columns)
        )
    )


def _assigned_value_expr(column: str) -> str:
    """Return SQL for the value an event assigns to `column`, in a struct to distinguish null from no assignment."""
    is_assigned = f"outcome in ('stored', 'inserted') or outcome = 'updated' and array_contains(set_columns, '{column}')"
    return f"if({is_assigned}, named_struct('value', {column}), null)"


def _with_validation_errors(
    star: Star, table: Table, requests: DataFrame, ops: Sequence[str]
) -> DataFrame:
    """Add order-independent errors: `fault` for invalid values and `link_fault` for foreign key violations."""
    if "set_columns" not in requests.columns:
        requests = requests.withColumn(
            "set_columns", F.lit(list(table.updatable)).cast("array<string>")
        )
    flagged, foreign_key_checks = requests, []
    if "insert" in ops:
        flagged = with_orphan_flags(star, table, requests)
        foreign_key_checks += [
            (f"op = 'insert' and {condition}", name)
            for condition, name in get_foreign_key_checks(table)
        ]
    for child in get_child_tables(table) if "delete" in ops else []:
        referenced_keys = materialize_if_large(
            semi_join_stored(
                star[child].select(table.key).distinct(), requests, [table.key]
            )
        )
        flagged = flag_members(
            flagged, referenced_keys, table.key, f"_in_{child.name}", keys_from=requests
        )
        foreign_key_checks.append(
            (f"op = 'delete' and _in_{child.name}", "still_in_use")
        )

    value_checks = [
        (f"op = 'insert' and {condition}", name)
        for condition, name in rules.row_validation_cases(table.fields)
    ]
    for column in table.updatable:
        is_set = f"op = 'update' and array_contains(set_columns, '{column}')"
        value_checks += [
            (f"{is_set} and {condition}", name)
            for condition, name in rules.row_validation_cases([table[column]])
        ]
    return flagged.selectExpr(
        *requests.columns,
        f"{rules.first_match(value_checks)} as fault",
        f"{rules.first_match(foreign_key_checks)} as link_fault",
    )
