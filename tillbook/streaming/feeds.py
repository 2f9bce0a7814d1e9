"""Apply inserts from three independently arriving streams. See `write_batches` for `every` and restart behavior."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions import rules
from tillbook.jobs import names
from tillbook.operators.keys import (
    anti_join_stored,
    semi_join_stored,
    union_all,
    union_labelled,
)
from tillbook.operators.lookup import lookup
from tillbook.plans.constraints import get_foreign_key_checks, with_orphan_flags
from tillbook.runtime.scratch import materialize
from tillbook.runtime.session import run_concurrently
from tillbook.schema import CUSTOMERS, PRODUCTS, SALES_ORDERS, Table
from tillbook.sources.warehouse import Transaction, Warehouse
from tillbook.streaming.runner import write_batches


def stream_await_parents(
    warehouse: Warehouse,
    customers: DataFrame,
    products: DataFrame,
    lines: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Apply insert requests from three streams, buffering each order line until its customer and product exist.

    Each stream must arrive in `received_at` order. Pending lines can be queried in `waiting_lines`
    and never expire. `insert_outcomes` records the outcome of every other request, with its reason or
    ready time. The streams share one query, so the warehouse has a single writer and each batch's
    customers, products and lines are committed atomically.
    """
    requests_df = union_labelled(
        "table_name",
        {CUSTOMERS.name: customers, PRODUCTS.name: products, SALES_ORDERS.name: lines},
    )

    def insert_batch(tx: Transaction, batch: DataFrame) -> None:
        parent_inserts = (
            partial(_insert_parents, tx, table, batch)
            for table in (CUSTOMERS, PRODUCTS)
        )
        *_, evaluated_df = run_concurrently(
            tx.spark,
            *parent_inserts,
            partial(_validate_requests, tx, SALES_ORDERS, batch),
        )
        _insert_ready_lines(tx, evaluated_df)

    return write_batches(
        requests_df.filter("op = 'insert'"),
        warehouse,
        "await_parents",
        insert_batch,
        every,
    )


def _validate_requests(tx: Transaction, table: Table, batch: DataFrame) -> DataFrame:
    """Return the batch's new requests for `table` with an `outcome` of 'invalid', 'duplicate_key' or 'accepted'."""
    request_columns = [*table.columns, "change_id", "received_at"]
    incoming_df = batch.filter(F.col("table_name") == table.name).select(
        *request_columns
    )
    requests_df = incoming_df.distinct()
    existing_dfs = [tx.base.rows(table)]
    if names.INSERT_OUTCOMES in tx.base.tables:
        processed_dfs = [
            tx.base.read(names.INSERT_OUTCOMES).filter(
                F.col("table_name") == table.name
            )
        ]
        pending_dfs = (
            [tx.base.read(names.PENDING_LINES)] if table == SALES_ORDERS else []
        )
        requests_df = anti_join_stored(
            requests_df,
            union_all(processed_dfs + pending_dfs),
            ["change_id"],
            incoming_df,
        )
        existing_dfs = existing_dfs + pending_dfs

    checks = rules.row_validation_cases(table.fields)
    if table != SALES_ORDERS:
        requests_df = with_orphan_flags(tx.base.star(), table, requests_df)
        checks = checks + get_foreign_key_checks(table)
    checked_df = requests_df.selectExpr(
        "change_id",
        "received_at",
        *table.columns,
        f"{rules.first_match(checks)} as reason",
    )

    # Existing keys have null ordering fields, so they sort before any new request for the same key.
    arrival_order = F.struct("received_at", "change_id")
    existing_keys_df = semi_join_stored(
        union_all(existing_dfs).select(table.key), incoming_df, [table.key]
    )
    earliest_df = (
        union_all([checked_df.filter("reason is null"), existing_keys_df])
        .groupBy(table.key)
        .agg(F.min(arrival_order).alias("first"))
    )
    outcome = F.when(F.isnotnull("reason"), "invalid").when(
        arrival_order == F.col("first"), "accepted"
    )
    joined_df = lookup(
        checked_df, earliest_df, table.key, "left", keys_from=incoming_df
    )
    return materialize(
        joined_df.select(
            *request_columns,
            outcome.otherwise("duplicate_key").alias("outcome"),
            "reason",
        )
    )


def _insert_parents(tx: Transaction, table: Table, batch: DataFrame) -> None:
    evaluated_df = _validate_requests(tx, table, batch)
    _insert_and_log_outcomes(
        tx,
        table,
        evaluated_df.filter("outcome = 'accepted'").withColumn(
            "ready_at", F.col("received_at")
        ),
        evaluated_df,
    )


def _insert_ready_lines(tx: Transaction, evaluated_df: DataFrame) -> None:
    accepted_df = evaluated_df.filter("outcome = 'accepted'").drop("outcome", "reason")
    pending_df = (
        union_all([accepted_df, tx.read(names.PENDING_LINES)])
        if names.PENDING_LINES in tx.tables
        else accepted_df
    )
    lines_df = pending_df.withColumns(
        {"is_ready": F.lit(True), "ready_at": F.col("received_at")}
    )
    for field in SALES_ORDERS.foreign_keys:
        parent_df = tx.read(field.parent.name).selectExpr(
            field.name, "struct(ready_at) as parent"
        )
        lines_df = lookup(
            lines_df, parent_df, field.name, "left", keys_from=pending_df
        ).selectExpr(
            *pending_df.columns,
            f"is_ready and ({field.name} is null or parent is not null) as is_ready",
            "greatest(ready_at, parent.ready_at) as ready_at",
        )
    lines_df = materialize(lines_df)
    run_concurrently(
        tx.spark,
        lambda: _insert_and_log_outcomes(
            tx, SALES_ORDERS, lines_df.filter("is_ready"), evaluated_df
        ),
        lambda: tx.replace(
            names.PENDING_LINES,
            lines_df.filter("not is_ready").select(*pending_df.columns),
        ),
    )


def _insert_and_log_outcomes(
    tx: Transaction, table: Table, ready_df: DataFrame, evaluated_df: DataFrame
) -> None:
    """Insert `ready_df` and log the outcomes of both inserted and rejected requests."""
    ready_df = ready_df.select(*table.columns, "change_id", "ready_at")
    processed_df = union_all(
        [
            ready_df.withColumn("outcome", F.lit("inserted")),
            evaluated_df.filter("outcome != 'accepted'"),
        ]
    )
    outcomes_df = processed_df.selectExpr(
        f"'{table.name}' as table_name",
        "change_id",
        f"string({table.key}) as row_key",
        "outcome",
        "reason",
        "ready_at",
    )
    run_concurrently(
        tx.spark,
        lambda: tx.append(table.name, ready_df),
        lambda: tx.append(names.INSERT_OUTCOMES, outcomes_df),
    )
