"""The standard sales reports.

Nulls always sort as the largest value, and reports that group by name combine entities with the same name.
Large sorts end with a tiebreaker column, so that a skewed value can be spread across many tasks.
Precomputed results of `aggregate_kpis` or `aggregate_customer_activity` can be passed as `cells` or `activity`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import labels
from tillbook.functions.calendar import order_year
from tillbook.functions.money import (
    round_to_cents,
    exact_mean,
    exact_sum,
    mean_discount,
    mean_margin_pct,
    money_totals,
)
from tillbook.operators.lookup import lookup
from tillbook.operators.ordered import with_rank
from tillbook.plans.customers import aggregate_customer_activity
from tillbook.plans.joins import reported_lines, with_attributes
from tillbook.runtime.scratch import materialize
from tillbook.runtime.sizes import is_small
from tillbook.schema import Star

DASHBOARD_KEYS = ("region_name", "category", "year")
_SHORTLIST_FACTOR = 100


def preview_customers(star: Star, n: int = 10) -> DataFrame:
    """Return the `n` customers with the lowest ids."""
    return star.customers.orderBy("customer_id").limit(n)


def customer_orders(star: Star, customer_id: str) -> DataFrame:
    """Return one customer's order lines with the name and category of each product."""
    customer_lines = star.sales_orders.filter(F.col("customer_id") == customer_id)
    enriched = with_attributes(star, ["product_name", "category"], lines=customer_lines)
    return enriched.select(
        "order_id", "order_date", "product_name", "category", "sales", "profit"
    )


def top_order_lines(star: Star, n: int = 10) -> DataFrame:
    """Return the top `n` lines by sales among those with a known customer and product."""
    return _get_top_lines(star, star.sales_orders, n)


def above_average_lines(star: Star, n: int = 20) -> DataFrame:
    """Return the top `n` lines with a known customer and product whose sales exceed the mean of all lines."""
    lines = star.sales_orders.filter("sales is not null")
    mean_sales = lines.agg(exact_mean("sales")).scalar()
    return _get_top_lines(star, lines, n).filter(F.col("sales") > mean_sales)


def customer_ranking(star: Star, activity: DataFrame | None = None) -> DataFrame:
    """Return totals per customer name, segment and region, ranked by unrounded sales.

    The rank within a region leaves gaps after ties; the overall rank is dense.
    """
    customers = lookup(
        _get_customer_totals(star, activity),
        star.regions,
        "region_id",
        keys_from=star.customers,
    )
    totals = materialize(
        customers.groupBy("customer_name", "segment", "region_name").agg(
            *_sum_columns("sales", "profit")
        )
    )
    ranked = with_rank(totals, "sales_rank_in_region", "sales", within=["region_name"])
    ranked = with_rank(ranked, "overall_rank", "sales", dense=True, values_from=totals)
    return ranked.select(
        "customer_name",
        "segment",
        "region_name",
        round_to_cents("sales").alias("total_sales"),
        round_to_cents("profit").alias("total_profit"),
        "sales_rank_in_region",
        "overall_rank",
    ).orderBy("region_name", "sales_rank_in_region", "customer_name")


def top_customers(
    star: Star, n: int = 10, activity: DataFrame | None = None
) -> DataFrame:
    """Return the top `n` customer names by unrounded sales."""
    totals = (
        _get_customer_totals(star, activity)
        .groupBy("customer_name")
        .agg(exact_sum("sales").alias("total_sales"))
    )
    return totals.orderBy(F.desc_nulls_first("total_sales"), "customer_name").limit(n)


def top_products_by_category(star: Star, n: int = 3) -> DataFrame:
    """Return the top `n` product names in each category by rounded sales, including ties."""
    product_totals = star.sales_orders.groupBy("product_id").agg(
        *_sum_columns("sales", "profit", "quantity")
    )
    name_totals = (
        product_totals.join(star.products, "product_id")
        .groupBy("category", "sub_category", "product_name")
        .agg(*money_totals(), F.sum("quantity").alias("total_qty"))
    )
    # Spark applies the rank limit in every task before the shuffle, so no task gets a whole category.
    window = Window.partitionBy("category").orderBy(F.desc_nulls_first("total_sales"))
    top_n = name_totals.withColumn("rank_in_category", F.rank().over(window)).filter(
        F.col("rank_in_category") <= n
    )
    return top_n.withColumn(
        "rank_in_category", F.col("rank_in_category").cast("bigint")
    ).orderBy(F.asc_nulls_last("category"), "rank_in_category")


def profit_segments(
    star: Star,
    thresholds: tuple[int, int] = labels.PROFIT_THRESHOLDS,
    sort: bool = True,
) -> DataFrame:
    """Return every line with its profit category, by descending profit. Disabling `sort` avoids the shuffle."""
    lines = (
        star.sales_orders.orderBy(F.desc_nulls_first("profit"), "row_id")
        if sort
        else star.sales_orders
    )
    category = labels.profit_category(F.col("profit"), thresholds)
    return lines.select(
        "order_id", "sales", "profit", "discount", category.alias("profit_category")
    )


def regional_rollup(star: Star, cells: DataFrame | None = None) -> DataFrame:
    """Roll up sales and profit by region and category, with regional subtotals and a grand total.

    The grand total is returned even for empty input. Products with a null category get their own
    row, which looks like the subtotal that follows it.
    """
    cells = (aggregate_kpis(star) if cells is None else cells).select(
        "region_name", "category", "sales", "profit"
    )
    # Spark's rollup returns no rows for empty input, so add an all-null row to guarantee a grand total.
    placeholder_row = cells.sparkSession.range(1, numPartitions=1).select()
    return (
        cells.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("region_name", "category")
        .agg(*money_totals(), F.grouping_id().alias("level"))
        .filter("region_name is not null or level = 3")
        .orderBy(F.asc_nulls_last("region_name"), F.asc_nulls_last("category"), "level")
        .drop("level")
    )


def sales_report(star: Star, start: date, end: date) -> DataFrame:
    """Return sales metrics per region and category for a date range, sorted by descending sales."""
    return sales_report_figures(star, start, end).orderBy(
        F.desc_nulls_first("total_sales")
    )


def sales_report_figures(star: Star, start: date, end: date) -> DataFrame:
    """Aggregate orders, quantity, sales, profit and mean discount per region and category. Both dates are inclusive."""
    in_range = star.lines_covering(range(start.year, end.year + 1)).filter(
        F.col("order_date").between(start, end)
    )
    return (
        reported_lines(star, in_range)
        .groupBy("region_name", "category")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").alias("total_qty"),
            *money_totals(),
            mean_discount().alias("avg_discount"),
        )
    )


def kpi_dashboard(star: Star, cells: DataFrame | None = None) -> DataFrame:
    """Return KPIs per region, category and year, sorted by year and then by descending sales."""
    return round_kpis(aggregate_kpis(star) if cells is None else cells).orderBy(
        "year", F.desc_nulls_first("total_sales")
    )


def aggregate_kpis(star: Star, lines: DataFrame | None = None) -> DataFrame:
    """Aggregate the dashboard KPIs for `lines` (default: all stored lines), with unrounded `sales` and `profit`.

    Distinct order and customer counts are exact. The margin is the mean of the line-level margins, not
    the margin of the totals.
    """
    return (
        reported_lines(star, lines)
        .groupBy("region_name", "category", order_year())
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            *_sum_columns("sales", "profit"),
            mean_margin_pct().alias("avg_profit_margin_pct"),
        )
    )


def round_kpis(cells: DataFrame) -> DataFrame:
    """Round the sales and profit totals to cents and return the unsorted dashboard."""
    rounded = cells.withColumns(
        {"sales": round_to_cents("sales"), "profit": round_to_cents("profit")}
    )
    return rounded.withColumnsRenamed(
        {"sales": "total_sales", "profit": "total_profit"}
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.expr(f"sum({name}) as {name}") for name in names]


def _get_customer_totals(star: Star, activity: DataFrame | None) -> DataFrame:
    """Return customers with their exact totals. Pre-aggregating reduces the join input to one row per customer."""
    activity = (
        aggregate_customer_activity(star.sales_orders) if activity is None else activity
    )
    return activity.join(star.customers, "customer_id")


def _get_top_lines(star: Star, lines: DataFrame, n: int) -> DataFrame:
    """Return the top `n` lines by sales that have a matching customer and product; ties go to the lower row id.

    If the join would shuffle all lines, a limited set of top candidates is joined first. That is sufficient
    when at least `n` of them match; otherwise this falls back to joining all lines.
    """
    sort_order = [F.desc_nulls_first("sales"), F.col("row_id")]
    dimensions = {
        "product_id": star.products.select("product_id", "product_name"),
        "customer_id": star.customers.select("customer_id", "customer_name"),
    }
    keyed_lines = lines.select(
        "row_id", "order_id", "sales", "profit", *dimensions
    ).dropna(subset=list(dimensions))

    def select_top_n(enriched: DataFrame) -> DataFrame:
        top_n = enriched.orderBy(*sort_order).limit(n)
        return top_n.select(
            "order_id", "customer_name", "product_name", "sales", "profit"
        )

    if not all(map(is_small, dimensions.values())):
        candidates = materialize(
            keyed_lines.orderBy(*sort_order).limit(n * _SHORTLIST_FACTOR)
        )
        for key, dimension in dimensions.items():
            candidates = materialize(lookup(candidates, dimension, key))
        if candidates.count() >= n:
            return select_top_n(candidates)
    return select_top_n(
        with_attributes(star, ["customer_name", "product_name"], lines=keyed_lines)
    )
