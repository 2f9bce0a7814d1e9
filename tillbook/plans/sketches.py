"""Approximate aggregations using mergeable sketches, for metrics that need a large shuffle to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import order_year
from tillbook.functions.money import exact_sum
from tillbook.plans.customers import rfm_measures
from tillbook.plans.joins import reported_lines
from tillbook.plans.reports import DASHBOARD_KEYS
from tillbook.runtime.scratch import materialize
from tillbook.schema import Star

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2**14 HyperLogLog registers give a standard error of 0.8%; the quantile rank error is at most 1/2,000.
# Every task shuffles its sketches for merging, so precision is kept no higher than necessary.
_REGISTER_BITS = 14
_RANK_ACCURACY = 2000
_MERGE_TASKS = 256


def build_kpi_summaries(star: Star) -> DataFrame:
    """Build HyperLogLog sketches of distinct orders and customers, plus exact sales, per region, category and year."""
    # Ids are hashed first because the sketch would skip an empty string.
    return (
        reported_lines(star)
        .groupBy("region_name", "category", order_year())
        .agg(
            F.hll_sketch_agg(F.xxhash64("order_id"), _REGISTER_BITS).alias("orders"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), _REGISTER_BITS).alias(
                "customers"
            ),
            F.sum("sales").alias("sales"),
        )
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries from one or more loads to estimate distinct orders and customers at all eight cube levels.

    `level` is the grouping id bitmask: 4 if region is rolled up, plus 2 for category and 1 for year.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("orders", "customers")
    ]
    return (
        summaries.cube(*DASHBOARD_KEYS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *estimates,
            exact_sum("sales").alias("total_sales"),
        )
        .select(
            "level", *DASHBOARD_KEYS, "approx_orders", "approx_customers", "total_sales"
        )
    )


def order_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of total order value, by the year of each order's earliest order date."""
    orders = (
        lines.groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"), exact_sum("sales").alias("value"))
        .filter("value is not null")
    )
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percentiles], _RANK_ACCURACY
    )
    yearly_stats = orders.groupBy(order_year()).agg(
        F.count("*").alias("order_count"), quantiles.alias("quantiles")
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles"))
    return yearly_stats.select(
        "year", "order_count", by_percentile.alias("percentile", "order_value")
    ).select("year", "percentile", "order_count", "order_value")


def rfm_scores(star: Star, as_of: date) -> DataFrame:
    """Score each customer from 1 to 5 (best) by recency, frequency and monetary quintile. Boundary ties score lower."""
    measures = materialize(rfm_measures(star, as_of))
    metrics = {
        "recency": "-recency_days",
        "frequency": "frequency",
        "monetary": "monetary",
    }
    quintile_exprs = ", ".join(
        f"percentile_approx({expr}, array(0.2, 0.4, 0.6, 0.8), {_RANK_ACCURACY}) as {name}"
        for name, expr in metrics.items()
    )
    quintile_edges = measures.selectExpr(f"struct({quintile_exprs})").scalar()
    return measures.withColumn("edges", quintile_edges).selectExpr(
        *measures.columns,
        *(
            f"1 + size(filter(edges.{name}, edge -> edge < {expr})) as {name}_score"
            for name, expr in metrics.items()
        ),
    )


def frequent_keys(
    lines: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_id"),
    share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find heavy hitters: all values that occur in at least `share` of the lines, and none below `share - tolerance`.

    A single pass builds a frequent-items sketch per task without shuffling the keys. The sketches are
    merged in two stages, so that no task reads all of them.
    """
    if not 0 < tolerance < share:
        raise ValueError("tolerance must lie between 0 and share")
    # With m counters, the error is at most 3.5 / m of the input size. Choose m to keep it below half the tolerance.
    num_counters = int(7 / tolerance) + 1
    top_k = int(1 / (share - tolerance)) + 1
    values = lines.selectExpr(
        *(f"string({name}) as {name}" for name in columns)
    ).unpivot([], list(columns), "column_name", "value")
    partial_sketches = values.groupBy(
        "column_name", (F.spark_partition_id() % _MERGE_TASKS).alias("part")
    ).agg(
        F.expr(f"approx_top_k_accumulate(value, {num_counters}) as sketch"),
        F.count("*").alias("lines"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) as sketch"),
        F.sum("lines").alias("lines"),
    )
    return (
        merged_sketches.selectExpr(
            "column_name", "lines", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("lines") * (share - tolerance / 2))
        )
        .selectExpr("column_name", "item as value", "count as approx_lines")
    )
