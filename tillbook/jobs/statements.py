"""SQL-style insert, update and delete. Each statement is atomic: it either succeeds completely or raises.

Statements in the same transaction are committed together::

    with warehouse.transaction() as tx:
        update_rows(tx, SALES_ORDERS, "row_id = 7", {"sales": F.col("sales") - 10})
        delete_rows(tx, PRODUCTS, "sub_category = 'Discontinued'")
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.jobs.audit import log_sales_changes
from tillbook.jobs.setup import raise_on_violations
from tillbook.operators.keys import semi_join_stored, union_all
from tillbook.operators.ordered import assign_serial
from tillbook.plans.audit import AUDITED_COLUMNS
from tillbook.plans.constraints import broken_rows
from tillbook.plans.normalize import apply_defaults
from tillbook.runtime.scratch import materialize
from tillbook.schema import REGIONS, SALES_ORDERS, Table, get_child_tables
from tillbook.sources.warehouse import Transaction


def insert_rows(tx: Transaction, table: Table, rows: DataFrame) -> None:
    """Insert rows. Omitted columns take their defaults, and regions without ids get sequential ids in name order."""
    unknown_columns = set(rows.columns) - set(table.columns)
    if unknown_columns:
        raise ValueError(f"{table.name} has no columns {sorted(unknown_columns)}")
    if table == REGIONS and table.key not in rows.columns:
        rows = assign_serial(rows, table.key, ["region_name"], after=tx.rows(table))
    new_rows = materialize(_cast_to_schema(apply_defaults(rows, table), table))
    _enforce_constraints(tx, table, new_rows, others=tx.rows(table))
    tx.append(table.name, new_rows.select(*table.columns))


def update_rows(
    tx: Transaction,
    table: Table,
    where: Column | str,
    assignments: Mapping[str, Any],
    changed_at: datetime | None = None,
    changed_by: str | None = None,
) -> None:
    """Set columns of the matching rows to literals, or to Column expressions evaluated on the original row.

    Keys cannot be updated, and only the assigned columns are validated. Each order line whose sales
    change gets an audit entry.
    """
    invalid_columns = set(assignments) - set(table.columns[1:])
    if invalid_columns:
        raise ValueError(f"cannot assign {sorted(invalid_columns)} in {table.name}")
    stored = tx.read(table.name)
    is_match = _null_safe_predicate(where)
    audited = (
        AUDITED_COLUMNS if table == SALES_ORDERS and "sales" in assignments else ()
    )
    old_amounts = {f"old_{name}": F.col(name) for name in audited}
    assigned = stored.filter(where).withColumns(
        old_amounts | {name: F.lit(value) for name, value in assignments.items()}
    )
    updated = materialize(_cast_to_schema(assigned, table))
    _enforce_constraints(
        tx, table, updated, others=stored.filter(~is_match), columns=list(assignments)
    )
    affected_rows = stored.filter(where) if "order_date" in assignments else updated
    tx.upsert(table.name, updated.drop(*old_amounts), table.key, affected_rows)
    if audited:
        log_sales_changes(
            tx,
            updated.withColumnsRenamed({name: f"new_{name}" for name in audited}),
            changed_at,
            changed_by,
        )


def delete_rows(tx: Transaction, table: Table, where: Column | str) -> None:
    """Delete the matching rows, or raise if a foreign key still references any of them. The audit log is preserved."""
    lookup_columns = [
        name for name in table.columns if name in (table.key, "order_date")
    ]
    rows_to_delete = materialize(
        tx.read(table.name).filter(where).select(*lookup_columns)
    )
    for child in get_child_tables(table):
        referenced_keys = semi_join_stored(
            tx.rows(child).select(table.key).distinct(), rows_to_delete, [table.key]
        )
        raise_on_violations(
            _as_violations(referenced_keys, table, table.key, "still_in_use")
        )
    tx.delete(table.name, rows_to_delete.select(table.key), rows_to_delete)


def _null_safe_predicate(where: Column | str) -> Column:
    return (F.expr(where) if isinstance(where, str) else where).eqNullSafe(True)


def _cast_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Cast columns to their declared types. A failed cast raises, whether or not the session is in ANSI mode."""

    def cast_or_raise(name: str, dtype: str) -> Column:
        cast_expr = f"try_cast({name} as {dtype})"
        error_expr = (
            f"raise_error('{table.name}.{name} cannot hold ' || string({name}))"
        )
        return F.expr(
            f"if({name} is not null and {cast_expr} is null, {error_expr}, {cast_expr})"
        )

    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {
            f.name: cast_or_raise(f.name, f.type)
            for f in table.fields
            if dtypes[f.name] != f.type
        }
    )


def _enforce_constraints(
    tx: Transaction,
    table: Table,
    rows: DataFrame,
    others: DataFrame,
    columns: list[str] | None = None,
) -> None:
    """Validate `columns` of new or updated `rows`, also checking unique columns against the stored rows in `others`."""
    unique_columns = [name for name in columns or table.columns if table[name].unique]
    conflicts = (
        _as_violations(
            semi_join_stored(others, rows, [name]), table, name, "duplicate_key"
        )
        for name in unique_columns
    )
    raise_on_violations(
        union_all([broken_rows(tx.star(), table, rows, columns), *conflicts])
    )


def _as_violations(rows: DataFrame, table: Table, column: str, rule: str) -> DataFrame:
    return rows.selectExpr(
        f"'{table.name}' as table_name",
        f"string({table.key}) as row_key",
        f"array(named_struct('column_name', '{column}', 'rule', '{rule}')) as violations",
    )
