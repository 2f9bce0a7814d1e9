"""Checks for constraints that span multiple rows: primary keys, uniqueness and foreign keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import rules
from tillbook.operators.keys import anti_join_stored, union_all
from tillbook.operators.lookup import flag_members
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.runtime.session import run_concurrently
from tillbook.runtime.sizes import is_small
from tillbook.schema import STAR_TABLES, Star, Table


def check_primary_key(records: DataFrame, key: str = "row_id") -> DataFrame:
    """Return one row per duplicate key, plus one row covering all records with a null key."""
    return (
        records.groupBy(key)
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("record_no").alias("first_record_no"),
        )
        .filter(f"{key} is null or occurrences > 1")
        .selectExpr(f"if({key} is null, 'null_key', 'duplicate_key') as rule", "*")
    )


def check_unique(rows: DataFrame, table_name: str, column: str) -> DataFrame:
    """Return one row per duplicate value in `column`. Nulls don't count as duplicates."""
    return find_duplicate_values(rows, column).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        "occurrences",
    )


def check_foreign_keys(star: Star, table: Table, rows: DataFrame) -> DataFrame:
    """Return the non-null foreign keys in `rows` that have no parent in `star`. Duplicate rows are reported once."""
    columns = [field.name for field in table.foreign_keys]
    stack_args = ", ".join(
        f"'{name}', if(_orphan_{name}, string({name}), null)" for name in columns
    )
    return (
        with_orphan_flags(star, table, rows)
        .filter(" or ".join(f"_orphan_{name}" for name in columns))
        .selectExpr(
            table.key, f"stack({len(columns)}, {stack_args}) as (column_name, value)"
        )
        .filter("value is not null")
        .selectExpr(
            f"'{table.name}' as table_name",
            "column_name",
            f"string({table.key}) as row_key",
            "value",
        )
        .distinct()
    )


def check_unreferenced(star: Star, parent: Table, requests: DataFrame) -> DataFrame:
    """Return the stored customers or products that have a delete request but are still referenced by order lines."""
    key = parent.key
    requested_deletes = (
        requests.filter("op = 'delete'")
        .groupBy(key)
        .agg(F.min("change_id").alias("first_change_id"))
    )
    reference_counts = star.sales_orders.groupBy(key).agg(
        F.count("*").alias("referencing_lines")
    )
    return (
        requested_deletes.join(star[parent], key, "left_semi")
        .join(reference_counts, key)
        .selectExpr(
            f"'{parent.name}' as table_name",
            f"{key} as parent_id",
            "first_change_id",
            "referencing_lines",
        )
    )


def check_star(star: Star) -> DataFrame:
    """Return the rows that violate a constraint in any of the five tables. See `broken_rows`."""
    checks = (partial(broken_rows, star, table) for table in STAR_TABLES)
    return union_all(run_concurrently(star.regions.sparkSession, *checks))


def broken_rows(
    star: Star,
    table: Table,
    rows: DataFrame | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows that violate a constraint, as `row_key` and an array of `violations` (column and rule).

    `rows` defaults to the whole table, and `columns`, the columns to validate, to all of them. Every row
    that shares a value in a unique column is reported as a violation.
    """
    rows = star[table] if rows is None else rows
    checked_table = (
        table
        if columns is None
        else replace(table, fields=tuple(table[name] for name in columns))
    )
    flagged = with_orphan_flags(star, checked_table, rows)
    checks = []
    for field in checked_table.fields:
        checks += [
            (condition, field.name, rule)
            for condition, rule in rules.row_validation_cases([field])
        ]
        if field.parent:
            checks.append(
                (
                    f"_orphan_{field.name}",
                    field.name,
                    rules.foreign_key_error_name(field),
                )
            )
        if field.unique:
            duplicates = materialize_if_large(find_duplicate_values(rows, field.name))
            flagged = flag_members(
                flagged,
                duplicates,
                field.name,
                f"_repeated_{field.name}",
                keys_from=rows,
            )
            checks.append((f"_repeated_{field.name}", field.name, "duplicate_key"))
    # Keep the output schema the same when the columns have no constraints.
    checks = checks or [("false", table.key, "none")]
    violation_exprs = ", ".join(
        f"if({condition}, named_struct('column_name', '{column}', 'rule', '{rule}'), null)"
        for condition, column, rule in checks
    )
    return flagged.filter(
        " or ".join(condition for condition, _, _ in checks)
    ).selectExpr(
        f"'{table.name}' as table_name",
        f"string({table.key}) as row_key",
        f"array_compact(array({violation_exprs})) as violations",
    )


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of `column` that occur more than once, with their `occurrences`."""
    value_counts = (
        rows.filter(f"{column} is not null")
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )
    return value_counts.filter("occurrences > 1")


def with_orphan_flags(star: Star, table: Table, rows: DataFrame) -> DataFrame:
    """Add an `_orphan_<column>` flag per foreign key, true for non-null values missing from the parent table.

    For a large parent table, only the distinct key values are joined. The few orphaned keys can then
    usually be broadcast, which avoids shuffling `rows`.
    """
    flagged = rows
    for field in table.foreign_keys:
        key, flag = field.name, f"_orphan_{field.name}"
        parent_keys = star[field.parent].select(key)
        if is_small(parent_keys):
            flagged = flag_members(flagged, parent_keys, key, "_known")
            flagged = flagged.withColumn(
                flag, F.expr(f"{key} is not null and not _known")
            ).drop("_known")
        else:
            referenced_keys = rows.select(key).filter(f"{key} is not null").distinct()
            orphan_keys = materialize(
                anti_join_stored(referenced_keys, parent_keys, [key], keys_from=rows)
            )
            flagged = flag_members(flagged, orphan_keys, key, flag, keys_from=rows)
    return flagged


def get_foreign_key_checks(table: Table) -> list[tuple[str, str]]:
    """Return a (condition, error name) pair per foreign key, for use on the output of `with_orphan_flags`."""
    return [
        (f"_orphan_{field.name}", rules.foreign_key_error_name(field))
        for field in table.foreign_keys
    ]
