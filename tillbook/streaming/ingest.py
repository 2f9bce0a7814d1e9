"""Streaming ingestion into the core warehouse tables. See `write_batches` for `every` and restart behavior."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs import load, maintain, names
from tillbook.operators.keys import (
    anti_join_stored,
    get_last_per_key,
    union_all,
    filter_to_key_range,
)
from tillbook.operators.lookup import lookup
from tillbook.plans import changes
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.runtime.session import run_concurrently
from tillbook.schema import SALES_ORDERS
from tillbook.sources.warehouse import Transaction, Warehouse
from tillbook.streaming.runner import write_batches


def stream_load_extract(
    warehouse: Warehouse, extract: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load a stream of denormalized order records, quarantining invalid rows and skipping existing keys.

    Each batch's regions, products, customers and lines are committed atomically.
    """
    return write_batches(
        extract,
        warehouse,
        "load_extract",
        partial(load.load_valid_rows, account=False),
        every,
    )


def stream_audit_log(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply update requests, which must arrive in order, and append an audit entry for each change to `sales`."""

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        maintain.amend_lines(tx, batch, ["update"])

    return write_batches(
        requests.filter("op = 'update'"), warehouse, "audit_log", process_batch, every
    )


def stream_apply_changes(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply change requests to order lines in `change_id` order, regardless of arrival order.

    A late request can change the outcome of subsequent ones, so it cannot be applied directly to the
    current state. The job stores a request journal and a baseline of each affected line before its first
    request. Each batch uses these two tables to recompute and write only the lines it references.

    If another job has modified a line since the stream last wrote it, its current state becomes the new
    baseline. A late request that predates that baseline is journalled as `is_superseded` and not applied.
    """
    return write_batches(
        requests.filter("row_id is not null"),
        warehouse,
        "apply_changes",
        _recompute_lines,
        every,
    )


def _recompute_lines(tx: Transaction, batch: DataFrame) -> None:
    if SALES_ORDERS.name not in tx.tables:
        tx.create(SALES_ORDERS)
    keys_df = materialize_if_large(batch.select("row_id").distinct())
    baselines_df = materialize(_get_baselines(tx, keys_df))
    cutoffs_df = baselines_df.select("row_id", "settled_through")

    new_df = changes.deduplicate_requests(batch)
    prior_dfs = []
    if names.CHANGE_JOURNAL in tx.tables:
        journal_df = filter_to_key_range(
            tx.read(names.CHANGE_JOURNAL), keys_df, "row_id"
        )
        prior_dfs = [
            materialize_if_large(lookup(journal_df, keys_df, "row_id", "left_semi"))
        ]
        new_df = anti_join_stored(new_df, prior_dfs[0], ["change_id"], keys_from=batch)
    is_superseded = F.expr("(change_id <= settled_through) is true")
    flagged_df = lookup(new_df, cutoffs_df, "row_id", keys_from=batch).withColumn(
        "is_superseded", is_superseded
    )
    history_df = union_all(
        [
            tx.append(names.CHANGE_JOURNAL, flagged_df.drop("settled_through")),
            *prior_dfs,
        ]
    )

    lines_df = baselines_df.filter("baseline is not null").select("baseline.*")
    requests_df = materialize_if_large(
        lookup(history_df, cutoffs_df, "row_id").filter(~is_superseded)
    )
    evaluated_df = changes.evaluate_requests(
        tx.star().replace(sales_orders=lines_df),
        SALES_ORDERS,
        requests_df,
        keys_from=history_df,
    )
    updated_df = changes.apply_patch(
        SALES_ORDERS,
        lines_df,
        materialize(changes.build_net_patch(SALES_ORDERS, evaluated_df)),
    )
    state_df = (
        baselines_df.join(
            history_df.groupBy("row_id").agg(F.max("change_id").alias("seen_through")),
            "row_id",
        )
        .join(
            updated_df.select(
                "row_id", F.struct(*SALES_ORDERS.columns).alias("written")
            ),
            "row_id",
            "left",
        )
        .withColumn("version", F.lit(tx.version).cast("bigint"))
    )
    run_concurrently(
        tx.spark,
        lambda: tx.amend(SALES_ORDERS.name, keys_df, updated_df),
        lambda: tx.append(names.CHANGE_BASELINE, state_df),
    )


def _get_baselines(tx: Transaction, keys_df: DataFrame) -> DataFrame:
    """Return the baseline order line for each row ID and the last `change_id` that it already reflects."""
    stored_df = tx.read(SALES_ORDERS.name, keys_df).select(
        "row_id", F.struct(*SALES_ORDERS.columns).alias("present")
    )
    current_df = keys_df.join(stored_df, "row_id", "left")
    if names.CHANGE_BASELINE not in tx.tables:
        return current_df.selectExpr(
            "row_id", "present as baseline", "cast(null as bigint) as settled_through"
        )
    latest_state_df = get_last_per_key(
        tx.read(names.CHANGE_BASELINE, keys_df), "row_id", ["version"]
    )
    is_unchanged = "version is not null and written <=> present"
    return current_df.join(latest_state_df, "row_id", "left").selectExpr(
        "row_id",
        f"if({is_unchanged}, baseline, present) as baseline",
        f"if({is_unchanged}, settled_through, seen_through) as settled_through",
    )
