"""Customer retention: cohorts, recency segments and time to next order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import labels
from tillbook.functions.calendar import order_month
from tillbook.functions.money import share_pct, total
from tillbook.operators.days import fill_missing_days
from tillbook.runtime.scratch import materialize
from tillbook.schema import Star


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Return monthly active customers, retention and sales for each cohort, defined by first order month.

    Both windows have at most one row per calendar month in each partition.
    """
    active_months = (
        lines.filter("customer_id is not null")
        .groupBy("customer_id", order_month())
        .agg(F.sum("sales").alias("sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = active_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), total("sales").alias("total_sales")
    )
    # Every customer is active in their first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        share_pct(F.col("active_customers"), cohort_size).alias("retention_pct"),
        "total_sales",
    )


def daily_recency_segments(
    star: Star,
    until: date,
    thresholds: tuple[int, int, int] = labels.RECENCY_THRESHOLDS,
) -> DataFrame:
    """Count the customers in each recency segment for every day from the first order through `until`.

    Each order date generates segment entry and exit events, truncated at the customer's next order date.
    A running sum of these deltas gives exact counts without segmenting every customer for every day.
    Both windows have at most one row per calendar day in each partition.
    """
    starts = [0, *(threshold + 1 for threshold in thresholds)]
    ends = [*starts[1:], "null"]
    ranges = [
        f"'{segment}', {start}, {end}"
        for segment, start, end in zip(labels.RECENCY_SEGMENTS, starts, ends)
    ]
    intervals = (
        _get_customer_order_days(star, until).groupBy("order_date", "next_date").count()
    )
    deltas = (
        intervals.selectExpr(
            "*",
            f"stack({len(ranges)}, {', '.join(ranges)}) as (recency_segment, from_day, to_day)",
        )
        .filter("next_date is null or order_date + from_day < next_date")
        .selectExpr(
            "recency_segment",
            "stack(2, order_date + from_day, count, least(order_date + to_day, next_date), -count) as (day, change)",
        )
        .groupBy("recency_segment", "day")
        .agg(F.sum("change").alias("net_change"))
        .filter(F.col("day") <= until)
    )
    deltas = materialize(deltas)
    segments = F.explode(F.lit(list(labels.RECENCY_SEGMENTS)))
    seed_rows = (
        deltas.agg(F.min("day").alias("day")).dropna().select(segments, "day", F.lit(0))
    )
    daily_deltas = fill_missing_days(
        deltas.union(seed_rows), ["recency_segment"], until
    )
    running_window = Window.partitionBy("recency_segment").orderBy("day")
    return daily_deltas.withColumn(
        "customer_count", F.sum("net_change").over(running_window)
    )


def time_to_next_order(star: Star, until: date) -> DataFrame:
    """Estimate the share of orders followed by a repeat order within each number of days, per customer segment.

    Uses the Kaplan-Meier estimator, treating intervals still open at `until` as right-censored. The
    result helps in choosing recency thresholds. Both windows have at most one row per calendar day in
    each partition.
    """
    days = F.datediff(F.coalesce("next_date", F.lit(until)), "order_date").alias("days")
    durations = (
        _get_customer_order_days(star, until)
        .groupBy("segment", days)
        .agg(F.count("*").alias("ended"), F.count("next_date").alias("ordered_again"))
    )
    segment_window = Window.partitionBy("segment")
    risk_table = durations.withColumn(
        "still_waiting", F.sum("ended").over(segment_window.orderBy(F.desc("days")))
    )
    survival_prob = F.product(1 - F.col("ordered_again") / F.col("still_waiting")).over(
        segment_window.orderBy("days")
    )
    return risk_table.filter("ordered_again > 0").select(
        "segment",
        "days",
        "still_waiting",
        "ordered_again",
        (1 - survival_prob).alias("share_returned"),
    )


def _get_customer_order_days(star: Star, until: date) -> DataFrame:
    """Return each known customer's distinct order dates through `until`, with their `segment` and `next_date`."""
    return (
        star.sales_orders.filter(F.col("order_date") <= until)
        .select("customer_id", "order_date")
        .distinct()
        .join(star.customers.select("customer_id", "segment"), "customer_id")
        .withColumn(
            "next_date",
            F.lead("order_date").over(
                Window.partitionBy("customer_id").orderBy("order_date")
            ),
        )
    )
