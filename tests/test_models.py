"""Test the models on small synthetic tables for known patterns, edge cases, and data leakage."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.helpers import collect_by_key, collect_rows, line, make_star
from tillbook import read_star
from tillbook.models.churn import predict_customer_churn
from tillbook.models.clusters import customer_clusters
from tillbook.models.edits import detect_suspicious_edits
from tillbook.models.forecast import forecast_monthly_sales
from tillbook.models.losses import predict_loss_lines
from tillbook.models.pricing import discount_margin_fit, recommend_discounts
from tillbook.models.recommend import recommend_products
from tillbook.models.value import predict_customer_value

CUTOFF = date(2017, 1, 1)


@pytest.mark.parametrize(
    ("model", "truth"),
    [
        (predict_customer_churn, "churned"),
        (predict_customer_value, "actual_sales"),
        (forecast_monthly_sales, "actual_sales"),
        (recommend_products, ""),
    ],
)
def test_predictions_ignore_lines_on_or_after_cutoff(spark, data_dir, model, truth):
    star = read_star(spark, str(data_dir / "sf0.001"))
    train_star = star.replace(
        sales_orders=star.sales_orders.filter(F.col("order_date") < CUTOFF)
    )
    assert_same_rows(
        model(star, CUTOFF).drop(truth).collect(),
        model(train_star, CUTOFF).drop(truth).collect(),
    )


def test_profit_of_scored_lines_does_not_leak_into_loss_probability(spark, data_dir):
    star = read_star(spark, str(data_dir / "sf0.001"))
    masked_df = star.sales_orders.withColumn(
        "profit", F.when(F.col("order_date") < CUTOFF, F.col("profit"))
    )
    baseline_df, result_df = (
        predict_loss_lines(tables, CUTOFF)
        for tables in (star, star.replace(sales_orders=masked_df))
    )
    assert_same_rows(
        baseline_df.drop("is_loss").collect(), result_df.drop("is_loss").collect()
    )


@pytest.mark.parametrize(
    ("model", "column", "lowest", "highest"),
    [
        (predict_loss_lines, "loss_probability", 0, 1),
        (predict_customer_churn, "churn_probability", 0, 1),
        (predict_customer_value, "expected_order_days", 0, 365),
        (customer_clusters, "cluster_id", 0, 4),
        (forecast_monthly_sales, "forecast_sales", -math.inf, math.inf),
    ],
)
def test_edge_case_rows_get_finite_predictions(
    spark, awkward_folder, model, column, lowest, highest
):
    values = collect_rows(model(read_star(spark, awkward_folder), CUTOFF), column)
    assert values and all(
        math.isfinite(value) and lowest <= value <= highest for value in values
    )


def test_loss_probability_defaults_to_half_without_history(spark):
    star = make_star(
        spark, [line(1, order_date="2017-05-05", profit=None, product_id=None)]
    )
    assert collect_rows(predict_loss_lines(star, CUTOFF)) == [(1, None, 0.5)]


def test_clustering_recovers_well_separated_customer_groups(spark):
    customers = [
        {"customer_id": f"C{i}", "customer_name": "Namesake"} for i in range(20)
    ]
    lines = [line(i, customer_id=f"C{i}", sales=10 ** (1 + i % 5)) for i in range(20)]
    clusters_df = customer_clusters(
        make_star(spark, lines, customers=customers), CUTOFF
    )
    assert sorted(
        collect_rows(
            clusters_df.select("monetary", "cluster_id").distinct(), "cluster_id"
        )
    ) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("growth", [1.5, 3, 0.25])
def test_forecast_extrapolates_trend_and_seasonality(spark, growth):
    def get_sales(year: int, month: int) -> float:
        return 64 * month * growth ** (year - 2014)

    months = [
        (year, month)
        for year in (2014, 2015, 2016)
        for month in range(1, 13)
        if (year, month) != (2014, 7)
    ]
    star = make_star(
        spark,
        [
            line(i, order_date=date(*month, 9), sales=get_sales(*month))
            for i, month in enumerate(months)
        ],
    )
    forecast = collect_by_key(
        forecast_monthly_sales(star, CUTOFF), "month(month)", "forecast_sales"
    )
    assert forecast == pytest.approx(
        {month: get_sales(2017, month) for month in range(1, 13)}
    )


def test_forecast_handles_negative_and_zero_monthly_sales(spark):
    months = [
        (year, month, sales)
        for year in (2015, 2016)
        for month, sales in {1: -40, 2: 0, 3: 100}.items()
    ]
    star = make_star(
        spark,
        [
            line(i, order_date=date(*month, 9), sales=sales)
            for i, (*month, sales) in enumerate(months)
        ],
    )
    forecast = collect_rows(
        forecast_monthly_sales(star, CUTOFF).orderBy("month"), "forecast_sales"
    )
    assert forecast[:3] == pytest.approx([-40, 0, 100])


def test_loss_probability_increases_with_historical_product_losses(spark):
    profits = {"P1": 30, "P2": -10, "P3": -400}
    history = [
        line(i, product_id=product, profit=profits[product])
        for i, product in enumerate([*profits] * 20)
    ]
    holdout = [
        line(-i, product_id=product, order_date=CUTOFF)
        for i, product in enumerate(profits, 1)
    ]
    probs = collect_by_key(
        predict_loss_lines(make_star(spark, history + holdout), CUTOFF),
        "row_id",
        "loss_probability",
    )
    assert probs[-1] < 0.5 < probs[-2] < probs[-3]


def test_association_rules_are_mined_from_long_histories_and_large_orders(spark):
    single_item_orders = [("C1", f"S{i}", f"P{i}") for i in range(5000)]
    fillers = {
        order: [f"P{20 * order + position}" for position in range(20)]
        for order in (1, 2)
    }
    large_orders = [
        ("C1", f"L{order}", product)
        for order, padding in fillers.items()
        for product in ["X", *padding, "Y"]
    ]
    purchases = [*single_item_orders, *large_orders, ("C2", "O", "X")]
    star = make_star(
        spark,
        [
            line(i, customer_id=customer, order_id=order, product_id=item)
            for i, (customer, order, item) in enumerate(purchases)
        ],
        products=[
            {"product_id": product, "product_name": "Thing"}
            for product in {row[2] for row in purchases}
        ],
    )
    assert collect_rows(recommend_products(star, CUTOFF, n=1)) == [("C2", 1, "Y")]


@pytest.mark.usefixtures("any_size")
def test_recommendations_rank_rules_above_popularity_and_exclude_purchased_products(
    spark,
):
    baskets = ["AB", "AB", "A", "X", "X", "X", "X", "Y", "ABXY"]
    lines = [
        line(
            10 * i + position, order_id=f"O{i}", customer_id=f"C{i}", product_id=product
        )
        for i, products in enumerate(baskets)
        for position, product in enumerate(products)
    ]
    star = make_star(
        spark,
        [
            *lines,
            line(-1, customer_id=None, product_id="Z"),
            line(-2, product_id="unknown"),
        ],
        customers=[
            {"customer_id": f"C{i}", "customer_name": "Namesake"} for i in range(10)
        ],
        products=[
            {"product_id": product, "product_name": "Thing"} for product in "ABXYZ"
        ],
    )
    grouped_df = (
        recommend_products(star, CUTOFF)
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("*")).alias("rows"))
    )
    recommendations = collect_by_key(
        grouped_df, "customer_id", "array_join(sort_array(rows).product_id, '')"
    )
    assert [recommendations.get(f"C{i}") for i in (0, 2, 3, 7, 8, 9)] == [
        "XY",
        "BXY",
        "ABY",
        "XAB",
        None,
        None,
    ]


def test_margin_fit_finds_break_even_discount(spark):
    lines = [
        line(1, discount=0, profit=30),
        line(2, discount="0.1", profit=20),
        line(3, discount="0.4", profit=-10),
    ]
    fit_df = discount_margin_fit(
        make_star(spark, [*lines, line(4, product_id="P2"), line(5, sales=0)])
    )
    assert collect_by_key(fit_df, "sub_category", "break_even_discount") == {
        "Phones": pytest.approx(0.3),
        "Chairs": None,
    }


@pytest.mark.parametrize(("extra_units", "best"), [(0, "0"), (10, "0.3")])
def test_recommended_discount_maximizes_profit_per_line(spark, extra_units, best):
    def make_discounted_line(row_id: int) -> dict:
        tenths = row_id % 6
        units = 10 + extra_units * tenths
        price = 10 - tenths
        return line(
            row_id,
            discount=D(tenths) / 10,
            quantity=units,
            sales=units * price,
            profit=units * (price - 3),
        )

    lines = [make_discounted_line(i) for i in range(60)]
    edge_cases = [
        {"discount": 1},
        {"discount": None},
        {"quantity": 0},
        {"sales": -5},
        {"profit": None},
    ]
    edge_case_lines = [
        line(-i, **overrides) for i, overrides in enumerate(edge_cases, 1)
    ]
    df = recommend_discounts(make_star(spark, lines + edge_case_lines))
    max_profit = max(row["profit"] for row in lines)
    assert collect_rows(df, "recommended_discount", "recommended_profit_per_line") == [
        (D(best), pytest.approx(max_profit))
    ]


@pytest.mark.usefixtures("any_size")
def test_anomalous_edits_rank_above_normal_corrections(spark):
    def make_entry(row_id: int, new_sales, changed_at="2016-06-20 10:00:00") -> dict:
        profit = None if new_sales is None else new_sales - 90
        amounts = {
            "old_sales": 100,
            "new_sales": new_sales,
            "old_profit": 10,
            "new_profit": profit,
        }
        return {
            "log_id": row_id,
            "row_id": row_id,
            "changed_at": changed_at,
            "changed_by": "clerk",
        } | amounts

    anomalies = [
        make_entry(0, 10_000),
        make_entry(1, -100),
        make_entry(2, None),
        make_entry(3, 99, "2016-06-20 03:00:00"),
        {"log_id": 4},
    ]
    log = anomalies + [make_entry(i, 101 + i % 5) for i in range(5, 100)]
    ranked_df = detect_suspicious_edits(
        make_star(spark, [line(i) for i in range(100)], sales_audit_log=log)
    )
    assert set(collect_rows(ranked_df.filter("review_rank <= 5"), "log_id")) == set(
        range(5)
    )
    assert (
        collect_by_key(ranked_df, "log_id", "main_reason").items()
        >= {3: "time_of_day", 99: None}.items()
    )
