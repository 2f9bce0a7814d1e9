"""Initialize a warehouse, either empty or from five tables that satisfy all constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillbook.jobs import names
from tillbook.operators.keys import union_all
from tillbook.plans.constraints import check_star
from tillbook.runtime.files import get_root_paths
from tillbook.runtime.scratch import materialize
from tillbook.runtime.session import run_concurrently
from tillbook.schema import STAR_TABLES, Star
from tillbook.sources.warehouse import Snapshot, Transaction, Warehouse

_MAX_VIOLATION_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when a write is rejected for violating constraints. `examples` holds a sample of the invalid rows."""

    def __init__(self, examples: list):
        messages = (
            f"{row.table_name}[{row.row_key}]: {', '.join(f'{v.column_name} {v.rule}' for v in row.violations)}"
            for row in examples
        )
        super().__init__("; ".join(messages))
        self.examples = examples


def raise_on_violations(violations: DataFrame) -> None:
    """Raise `ConstraintError` unless `violations`, as returned by `broken_rows`, is empty."""
    examples = violations.take(_MAX_VIOLATION_EXAMPLES)
    if examples:
        raise ConstraintError(examples)


def create_tables(tx: Transaction) -> None:
    """Replace the five tables with empty ones, and drop the dashboard and all other derived tables."""
    for name in names.DERIVED_TABLES:
        tx.drop(name)
    for table in STAR_TABLES:
        tx.create(table)
    tx.marks.clear()


def write_star(star: Star, destination: Warehouse) -> DataFrame:
    """Write the five tables atomically, but only if no row violates a constraint.

    Overwrites the destination's tables and drops its derived tables. Returns the rows that violate a
    constraint, so an empty result means that the tables were published.
    """
    prefix = f"{destination.location}/"
    for table in STAR_TABLES:
        if star[table].dtypes != [(field.name, field.type) for field in table.fields]:
            raise TypeError(f"{table.name} must have the columns {table.ddl}")
        if any(
            f"{root}/".startswith(prefix) or prefix.startswith(f"{root}/")
            for root in get_root_paths(star[table])
        ):
            raise ValueError(
                f"{destination.location} cannot be the destination: {table.name} is read from it"
            )

    violations = materialize(check_star(star))
    if violations.isEmpty():
        with destination.transaction() as tx:
            create_tables(tx)
            run_concurrently(
                tx.spark,
                *(
                    partial(tx.replace, table.name, star[table])
                    for table in STAR_TABLES
                ),
            )
    return violations


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return one row per column of every table, with its 1-based position, data type and the table's row count."""

    def describe_table(name: str) -> DataFrame:
        rows = snapshot.read(name)
        stack_args = ", ".join(
            f"'{column}', {pos}, '{dtype}'"
            for pos, (column, dtype) in enumerate(rows.dtypes, 1)
        )
        return rows.selectExpr("count(*) as row_count").selectExpr(
            f"'{name}' as table_name",
            f"stack({len(rows.columns)}, {stack_args}) as (column_name, position, data_type)",
            "row_count",
        )

    return union_all(map(describe_table, snapshot.tables))
