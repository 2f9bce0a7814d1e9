"""Customer recency, frequency and monetary value (RFM) metrics, and how they change over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import labels
from tillbook.functions.calendar import order_year
from tillbook.functions.money import EXACT_SUM_TYPE, round_to_cents, exact_sum, total
from tillbook.operators.ordered import OrderedRows, with_rank
from tillbook.runtime.scratch import materialize
from tillbook.schema import Star


def aggregate_customer_activity(lines: DataFrame) -> DataFrame:
    """Return each customer's `last_order_date`, `frequency` (distinct orders) and unrounded `sales` and `profit`."""
    return lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
    )


def segment_customers(
    activity: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    recency: tuple[int, int, int] = labels.RECENCY_THRESHOLDS,
    value: tuple[int, int] = labels.VALUE_THRESHOLDS,
) -> DataFrame:
    """Join `activity` to `customers` and assign recency and value segments on `as_of` (default: today)."""
    recency_days = F.datediff(
        F.current_date() if as_of is None else F.lit(as_of), "last_order_date"
    )
    return activity.join(customers, "customer_id").select(
        "customer_id",
        "customer_name",
        "segment",
        "last_order_date",
        "frequency",
        round_to_cents("sales").alias("monetary"),
        recency_days.alias("recency_days"),
        labels.recency_segment(recency_days, recency).alias("recency_segment"),
        labels.value_segment(round_to_cents("sales"), value).alias("value_segment"),
    )


def customer_rfm(
    star: Star,
    as_of: date | None = None,
    recency: tuple[int, int, int] = labels.RECENCY_THRESHOLDS,
    value: tuple[int, int] = labels.VALUE_THRESHOLDS,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Return RFM metrics for every customer with an order, sorted by spend in descending order.

    Pass `activity` to reuse a precomputed result of `aggregate_customer_activity`.
    """
    activity = (
        aggregate_customer_activity(star.sales_orders) if activity is None else activity
    )
    profiles = segment_customers(activity, star.customers, as_of, recency, value)
    return profiles.orderBy(F.desc_nulls_first("monetary"), "customer_id")


def rfm_measures(star: Star, as_of: date) -> DataFrame:
    """Return unrounded RFM metrics as model features, with null spend replaced by 0."""
    activity = aggregate_customer_activity(star.sales_orders).join(
        star.customers, "customer_id", "left_semi"
    )
    return activity.select(
        "customer_id",
        F.datediff(F.lit(as_of), "last_order_date").alias("recency_days"),
        "frequency",
        F.coalesce("sales", F.lit(0)).cast(EXACT_SUM_TYPE).alias("monetary"),
    )


def rfm_migration(star: Star, start_date: date, end_date: date) -> DataFrame:
    """Count customers by their (recency, value) segment transition from `start_date` to `end_date`.

    Segments use only the lines ordered before each date. Customers with no orders before `start_date` start as 'New'.
    """

    def build_segment_columns(prefix: str, as_of: date) -> list[Column]:
        ordered_before = F.col("order_date") < as_of
        recency_days = F.datediff(
            F.lit(as_of), F.max(F.when(ordered_before, F.col("order_date")))
        )
        spend = total(F.when(ordered_before, F.col("sales")))
        when_new = F.when(recency_days.isNull(), "New")
        return [
            when_new.otherwise(labels.recency_segment(recency_days)).alias(
                f"{prefix}_recency"
            ),
            when_new.otherwise(labels.value_segment(spend)).alias(f"{prefix}_value"),
        ]

    return (
        star.sales_orders.filter(F.col("order_date") < end_date)
        .groupBy("customer_id")
        .agg(
            *build_segment_columns("from", start_date),
            *build_segment_columns("to", end_date),
        )
        .join(star.customers, "customer_id", "left_semi")
        .groupBy("from_recency", "from_value", "to_recency", "to_value")
        .agg(F.count("*").alias("customer_count"))
    )


def customer_running_spend(lines: DataFrame) -> DataFrame:
    """Return each line's row number within its customer, the running sales total and the resulting value segment."""
    customer_lines = lines.filter("customer_id is not null").select(
        "row_id", "customer_id", "order_date", "sales"
    )
    running_totals = OrderedRows.of(
        customer_lines, ["order_date", "row_id"], within=["customer_id"]
    ).with_preceding(
        totals={"earlier_lines": F.lit(1), "earlier_sales": F.col("sales")}
    )
    return (
        running_totals.to_df()
        .selectExpr(
            "row_id",
            "customer_id",
            "order_date",
            "earlier_lines + 1 as line_no",
            f"cast(earlier_sales + coalesce(sales, 0) as {EXACT_SUM_TYPE}) as running_sales",
        )
        .withColumn(
            "value_segment", labels.value_segment(round_to_cents("running_sales"))
        )
    )


def customer_rank_changes(star: Star) -> DataFrame:
    """Rank stored customers by sales in each year they have sales, and add the year-over-year rank gain."""
    yearly_sales = materialize(
        star.sales_orders.filter("sales is not null")
        .groupBy("customer_id", order_year())
        .agg(exact_sum("sales").alias("total_sales"))
        .join(star.customers, "customer_id", "left_semi")
    )
    prior_year_window = (
        Window.partitionBy("customer_id").orderBy("year").rangeBetween(-1, -1)
    )
    ranked = with_rank(yearly_sales, "sales_rank", "total_sales", within=["year"])
    return ranked.withColumn(
        "places_gained",
        F.max("sales_rank").over(prior_year_window) - F.col("sales_rank"),
    )
