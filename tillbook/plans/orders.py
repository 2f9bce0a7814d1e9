"""Order summaries, shipping metrics, return matching and product ABC classification."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import order_year
from tillbook.functions.money import EXACT_SUM_TYPE, exact_sum
from tillbook.functions.rules import first_match
from tillbook.operators.days import fill_missing_days
from tillbook.operators.lookup import hash_in, find_hot_key_hashes, lookup
from tillbook.operators.ordered import OrderedRows, with_rank
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.runtime.session import get_salt_count
from tillbook.schema import Star

# Upper bounds of product classes A and B, as cumulative shares of total sales.
ABC_SHARES = (Decimal("0.80"), Decimal("0.95"))
_RETURN_KEYS = ["customer_id", "product_id"]


def order_summary(lines: DataFrame) -> DataFrame:
    """Return each order's dates, counts, exact totals and sales rank. Orders with null sales are unranked."""
    orders = _aggregate_orders(lines)
    ranked = with_rank(
        orders.filter("total_sales is not null"), "sales_rank", "total_sales"
    )
    return ranked.unionByName(
        orders.filter("total_sales is null"), allowMissingColumns=True
    )


def shipping_delays(lines: DataFrame) -> DataFrame:
    """Summarize days to ship per ship mode and year. Lines shipped before their order date are counted separately.

    The median and 95th percentile are exact. They are computed from a histogram with one row per delay
    in days, so its size is bounded by the date range regardless of the number of lines.
    """
    days, count = F.col("days"), F.col("count")
    histogram = lines.groupBy(
        "ship_mode", order_year(), F.datediff("ship_date", "order_date").alias("days")
    ).count()
    shipped_count = F.when(days >= 0, count)
    window = Window.partitionBy("ship_mode", "year")
    cumulative = histogram.withColumns(
        {
            "within": F.sum(shipped_count).over(window.orderBy("days")),
            "shipped": F.sum(shipped_count).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.expr(f"min(days) filter (where 100 * within >= {percent} * shipped)")

    return cumulative.groupBy("ship_mode", "year").agg(
        F.sum(count).alias("line_count"),
        F.sum(F.when(days.isNull(), count).otherwise(0)).alias("unshipped_lines"),
        F.sum(F.when(days < 0, count).otherwise(0)).alias("backdated_lines"),
        (F.sum(shipped_count * days) / F.sum(shipped_count)).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        percentile(100).alias("max_days"),
    )


def order_backlog(lines: DataFrame) -> DataFrame:
    """Return lines ordered, lines shipped and the end-of-day backlog per ship mode and day.

    Every day has a row, from the mode's first order to the last order or shipment of any mode.
    Each line is added on its order date and subtracted on its ship date, which avoids exploding it over
    the days in between. Lines without a ship date stay open; those shipped before their order date are
    excluded. Each window partition has at most one row per calendar day.
    """
    intervals = (
        lines.filter("ship_date is null or ship_date >= order_date")
        .groupBy("ship_mode", "order_date", "ship_date")
        .agg(F.count("*").alias("lines"), F.expr("coalesce(sum(sales), 0) as sales"))
    )
    deltas = "stack(2, order_date, lines, 0L, sales, ship_date, 0L, lines, -sales) as (day, ordered, shipped, sales)"
    daily_totals = (
        intervals.selectExpr("ship_mode", deltas)
        .filter("day is not null")
        .groupBy("ship_mode", "day")
        .agg(
            F.sum("ordered").alias("lines_ordered"),
            F.sum("shipped").alias("lines_shipped"),
            F.sum("sales").alias("sales"),
        )
    )
    running_window = Window.partitionBy("ship_mode").orderBy("day")
    filled = fill_missing_days(materialize(daily_totals), ["ship_mode"])
    return filled.withColumns(
        {
            "open_lines": F.sum(F.col("lines_ordered") - F.col("lines_shipped")).over(
                running_window
            ),
            "open_sales": F.sum("sales").over(running_window).cast(EXACT_SUM_TYPE),
        }
    ).drop("sales")


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return (a line with negative sales) to a purchase with the same customer and product.

    Prefer the oldest purchase of the same amount not consumed by another return. Fall back to the latest
    purchase if it covers the refund, otherwise to the largest. Same-day purchases are eligible.
    `finding` is 'no_purchase' if there is none, 'exceeds_purchase' if the refund exceeds the amount paid
    for the product net of earlier refunds, and 'matched' otherwise.

    Returns and purchases are scanned as one sorted sequence to avoid a many-to-many join.
    """
    lines = lines.select("row_id", *_RETURN_KEYS, "order_date", "sales")
    returns = lines.filter("sales < 0")
    return_keys = materialize_if_large(returns.select(*_RETURN_KEYS).distinct())
    events = materialize(
        returns.unionByName(
            lookup(lines.filter("sales > 0"), return_keys, _RETURN_KEYS, "left_semi")
        )
    )

    purchase_expr = "if(sales > 0, struct(-sales as refund, row_id, order_date), null)"
    history = _with_underflow_flag(events, _RETURN_KEYS, F.col("sales")).with_preceding(
        latest={"latest": F.expr(purchase_expr)},
        lowest={"largest": F.expr(purchase_expr)},
    )
    finding_expr = first_match(
        [("latest is null", "no_purchase"), ("overdraws", "exceeds_purchase")]
    )
    return (
        history.to_df()
        .filter("sales < 0")
        .join(_match_purchases_by_amount(events), "row_id", "left")
        .withColumn(
            "purchase",
            F.expr("coalesce(equal, if(latest.refund <= sales, latest, largest))"),
        )
        .selectExpr(
            *lines.columns,
            "purchase.row_id as purchase_row_id",
            "datediff(order_date, purchase.order_date) as days_kept",
            f"coalesce({finding_expr}, 'matched') as finding",
        )
    )


def product_abc_classes(
    star: Star, cutoffs: tuple[Decimal, Decimal] = ABC_SHARES
) -> DataFrame:
    """Classify products with positive sales as A, B or C by the cumulative sales share of higher-ranked products."""
    product_sales = materialize(
        star.sales_orders.groupBy("product_id")
        .agg(exact_sum("sales").alias("total_sales"))
        .filter("total_sales > 0")
        .join(star.products, "product_id", "left_semi")
    )
    ordered = OrderedRows.of(
        product_sales, [-F.col("total_sales"), "product_id"]
    ).with_preceding(
        totals={"products_ahead": F.lit(1), "sales_ahead": F.col("total_sales")}
    )
    preceding = F.col("sales_ahead")
    total = product_sales.agg(F.sum("total_sales")).scalar()
    abc_class = (
        F.when(preceding < total * cutoffs[0], "A")
        .when(preceding < total * cutoffs[1], "B")
        .otherwise("C")
    )
    return ordered.to_df().select(
        "product_id",
        "total_sales",
        (F.col("products_ahead") + 1).alias("position"),
        (preceding + F.col("total_sales"))
        .cast("decimal(30,4)")
        .alias("cumulative_sales"),
        abc_class.alias("abc_class"),
    )


def _match_purchases_by_amount(events: DataFrame) -> DataFrame:
    """Match returns to open purchases of the same amount in FIFO order, with the purchase in column `equal`."""
    match_keys = [*_RETURN_KEYS, "amount"]
    sequenced = materialize(
        _with_underflow_flag(
            events.withColumn("amount", F.abs("sales")),
            match_keys,
            F.signum("sales").cast("int"),
        )
        .with_preceding(
            totals={
                "bought": F.expr("int(sales > 0)"),
                "used": F.expr("int(sales < 0 and not overdraws)"),
            }
        )
        .to_df()
        .filter("not overdraws")
    )
    purchases = sequenced.filter("sales > 0").selectExpr(
        *match_keys,
        "bought as turn",
        "struct(-sales as refund, row_id, order_date) as equal",
    )
    returns = sequenced.filter("sales < 0").selectExpr(
        "row_id", *match_keys, "used as turn"
    )
    return returns.join(purchases, [*match_keys, "turn"]).select("row_id", "equal")


def _with_underflow_flag(
    events: DataFrame, within: list[str], delta: Column
) -> OrderedRows:
    """Add `overdraws`, which flags events whose `delta` underflows a running balance that is clamped at zero.

    This happens exactly when the unclamped running total falls below both zero and its previous minimum.
    """
    balance = F.col("balance_before") + delta
    return (
        OrderedRows.of(events, ["order_date", F.col("sales") < 0, "row_id"], within)
        .with_preceding(totals={"balance_before": delta})
        .with_preceding(lowest={"lowest_balance": balance})
        .transform(
            lambda df: df.withColumn(
                "overdraws", balance < F.least("lowest_balance", F.lit(0))
            )
        )
    )


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    """Aggregate and materialize each order's dates, counts and exact totals.

    Counting products with `collect_set` needs one order-level shuffle, whereas `count_distinct` needs two
    line-level shuffles. Skewed orders are salted by product, which keeps the sets small and the counts additive.
    """
    hot_hashes = find_hot_key_hashes(lines, ["order_id"])
    salt = F.when(
        hash_in(["order_id"], hot_hashes),
        F.pmod(F.hash("product_id"), get_salt_count(lines.sparkSession)),
    )
    partial_aggs = materialize(
        lines.groupBy("order_id", salt.alias("part")).agg(
            F.min("order_date").alias("order_date"),
            F.max("ship_date").alias("last_ship_date"),
            F.count("*").alias("line_count"),
            F.size(F.collect_set("product_id")).cast("bigint").alias("product_count"),
            exact_sum("sales").alias("total_sales"),
            exact_sum("profit").alias("total_profit"),
        )
    )
    unsalted = partial_aggs.filter("part is null").drop("part")
    if not hot_hashes:
        return unsalted
    salted = partial_aggs.filter("part is not null")
    merged = salted.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.max("last_ship_date").alias("last_ship_date"),
        *(F.sum(name).alias(name) for name in ("line_count", "product_count")),
        *(exact_sum(name).alias(name) for name in ("total_sales", "total_profit")),
    )
    return unsalted.unionByName(materialize(merged))
