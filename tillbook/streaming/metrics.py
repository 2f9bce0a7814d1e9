"""Streaming jobs that maintain metrics tables. See `write_batches` for `every` and restart behavior.

Late data is never dropped, so these queries have no watermark and retain state indefinitely. Each uses a
single streaming aggregation. Distinct counts group by the counted entity, such as an order, and increment
a stored count in the batch where it first appears. Unlike streaming deduplication, this partially
aggregates before the shuffle, so even a heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.calendar import order_year
from tillbook.functions.money import mean_margin_pct, money_totals
from tillbook.jobs import names
from tillbook.operators.keys import union_all
from tillbook.plans import trends
from tillbook.plans.changes import OPS
from tillbook.plans.joins import reported_lines
from tillbook.plans.reports import DASHBOARD_KEYS
from tillbook.schema import CUSTOMERS
from tillbook.sources.warehouse import Transaction, Warehouse
from tillbook.streaming.runner import write_batches

LATE_AFTER_SECONDS = 3600


def stream_kpi_dashboard(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_kpi_dashboard` over all streamed order lines, with exact distinct counts.

    Customers, regions and products come from the warehouse snapshot taken when the query starts.
    """
    star = warehouse.star()
    unpivot_expr = F.expr("""stack(3,
            'order', order_id, null, null,
            'customer', customer_id, null, null,
            'amounts', null, sales, profit
        ) as (aspect, id, sales, profit)""")
    reportable_df = reported_lines(star, lines, keys_from=star.sales_orders)
    state_df = _aggregate_with_new_flag(
        reportable_df.select("region_name", "category", order_year(), unpivot_expr),
        [*DASHBOARD_KEYS, "aspect", "id"],
        *money_totals(),
        mean_margin_pct().alias("avg_profit_margin_pct"),
    )

    def summarize(updates_df: DataFrame) -> DataFrame:
        return updates_df.groupBy(*DASHBOARD_KEYS).agg(
            F.expr("count_if(is_new and aspect = 'order') as total_orders"),
            F.expr("count_if(is_new and aspect = 'customer') as unique_customers"),
            *_pick_state_metrics(
                "total_sales", "total_profit", "avg_profit_margin_pct"
            ),
        )

    upsert_batch = _make_upsert(
        names.LIVE_DASHBOARD,
        DASHBOARD_KEYS,
        counts=["total_orders", "unique_customers"],
    )
    return write_batches(
        state_df, warehouse, names.LIVE_DASHBOARD, upsert_batch, every, summarize
    )


def stream_monthly_sales(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `monthly_sales`. A late order line updates its month and all subsequent running totals."""

    def upsert_batch(tx: Transaction, updates_df: DataFrame) -> None:
        monthly_df = updates_df
        if names.MONTHLY_SALES in tx.tables:
            stored_df = tx.read(names.MONTHLY_SALES).select(*updates_df.columns)
            monthly_df = updates_df.unionByName(
                stored_df.join(updates_df, "month", "left_anti")
            )
        tx.replace(names.MONTHLY_SALES, trends.with_trend(monthly_df))

    return write_batches(
        trends.aggregate_monthly_sales(lines),
        warehouse,
        names.MONTHLY_SALES,
        upsert_batch,
        every,
    )


def stream_customer_rfm(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `customer_activity`: each customer's last order date, distinct order count and unrounded spend.

    Recency changes over time even without new orders, so it is not stored. `customers.segment_customers`
    computes it as of any date and adds both bands and the current customer names.
    """
    unpivot_expr = F.expr("""stack(2,
            'order', order_id, null, null,
            'amounts', null, order_date, sales
        ) as (aspect, id, order_date, sales)""")
    state_df = _aggregate_with_new_flag(
        lines.filter("customer_id is not null").select("customer_id", unpivot_expr),
        ["customer_id", "aspect", "id"],
        F.max("order_date").alias("last_order_date"),
        F.sum("sales").alias("sales"),
    )

    def summarize(updates_df: DataFrame) -> DataFrame:
        new_order_count = F.expr("count_if(is_new and aspect = 'order') as frequency")
        return updates_df.groupBy("customer_id").agg(
            new_order_count, *_pick_state_metrics("last_order_date", "sales")
        )

    upsert_batch = _make_upsert(
        names.CUSTOMER_ACTIVITY, [CUSTOMERS.key], counts=["frequency"]
    )
    return write_batches(
        state_df, warehouse, names.CUSTOMER_ACTIVITY, upsert_batch, every, summarize
    )


def stream_change_activity(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `change_activity`: total, per-operation and late request counts for each user and clock hour."""
    keys = ["hour_start", "changed_by"]
    hour_start = F.expr(
        "cast(date(changed_at) as timestamp_ntz) + make_dt_interval(0, hour(changed_at)) as hour_start"
    )
    is_late = F.expr(
        f"min(received_at) > min(changed_at) + interval {LATE_AFTER_SECONDS} seconds as is_late"
    )
    state_df = _aggregate_with_new_flag(
        requests.select("*", hour_start), ["change_id", *keys, "op"], is_late
    )
    count_conditions = {
        "requests": "true",
        **{f"{op}s": f"op = '{op}'" for op in OPS},
        "late_requests": "is_late",
    }

    def summarize(updates_df: DataFrame) -> DataFrame:
        count_exprs = (
            F.expr(f"count_if({condition}) as {name}")
            for name, condition in count_conditions.items()
        )
        return updates_df.filter("is_new").groupBy(*keys).agg(*count_exprs)

    upsert_batch = _make_upsert(names.CHANGE_ACTIVITY, keys, list(count_conditions))
    return write_batches(
        state_df, warehouse, names.CHANGE_ACTIVITY, upsert_batch, every, summarize
    )


def _aggregate_with_new_flag(
    stream_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream by `keys`, adding an `is_new` flag for groups first seen in the current batch.

    In a stream, `current_timestamp` is the batch timestamp. It is checkpointed, so replays get the same value.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *agg_exprs)
    )


def _pick_state_metrics(*columns: str) -> list[Column]:
    """Build aggregates that take each metric from the only state row in its group where it is non-null."""
    return [F.max(name).alias(name) for name in columns]


def _make_upsert(
    table_name: str, keys: Sequence[str], counts: Sequence[str]
) -> Callable[[Transaction, DataFrame], None]:
    """Build an upsert function that adds a batch's `counts` to the stored values and overwrites other metrics.

    Tables keyed by a single ID grow without bound, so only their changed rows are written. Summary tables
    with composite keys are bounded by the calendar and low-cardinality dimensions, so they are fully rewritten.
    """

    def upsert_batch(tx: Transaction, updates_df: DataFrame) -> None:
        agg_exprs = [
            (F.sum(column) if column in counts else F.max_by(column, "is_fresh")).alias(
                column
            )
            for column in updates_df.columns
            if column not in keys
        ]

        def merge_updates(stored_df: DataFrame) -> DataFrame:
            combined_df = union_all(
                [
                    stored_df.selectExpr("*", "false as is_fresh"),
                    updates_df.selectExpr("*", "true as is_fresh"),
                ]
            )
            return combined_df.groupBy(*keys).agg(*agg_exprs)

        if table_name not in tx.tables:
            tx.replace(table_name, updates_df)
        elif len(keys) == 1:
            tx.amend(
                table_name,
                updates_df.select(*keys),
                merge_updates(tx.read(table_name, updates_df.select(*keys))),
            )
        else:
            tx.rewrite(table_name, merge_updates)

    return upsert_batch
