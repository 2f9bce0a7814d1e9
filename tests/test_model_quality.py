"""Tests that the models meet quality thresholds on holdout data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import exhaustive, collect_rows
from tillbook import read_star
from tillbook.models.pricing import recommend_discounts
from tillbook.queries import learning
from tillbook.queries.catalog import load_sql
from tillbook.runtime.scratch import materialize


@pytest.fixture(
    scope="module", params=[exhaustive("sf0.001"), exhaustive("sf0.01"), "sf0.1"]
)
def folder(request, data_dir) -> str:
    return str(data_dir / request.param)


def area_under_curve(predictions: pd.DataFrame) -> float:
    ranks = predictions.score.rank()
    positives = predictions.truth.sum()
    return (
        (ranks[predictions.truth].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(predictions) - positives)
    )


def test_loss_predictions_meet_auc_threshold_and_are_calibrated(ask):
    sql = ask(learning.predict_loss_lines)
    actual = sql(
        "select row_id, is_loss from result where loss_probability between 0 and 1 order by 1"
    )
    expected = sql(
        "select row_id, profit < 0 from sales_orders where order_date >= '2017-01-01' order by 1"
    )
    assert actual.fetchall() == expected.fetchall()
    predictions = sql(
        "select is_loss as truth, loss_probability as score from result where is_loss is not null"
    ).df()
    assert area_under_curve(predictions) >= (0.93 if len(predictions) >= 5000 else 0.85)
    assert abs(predictions.score.mean() - predictions.truth.mean()) <= 0.03


def test_churn_predictions_meet_auc_threshold_and_are_calibrated(ask):
    sql = ask(learning.predict_customer_churn)
    actual = sql(
        "select customer_id, churned from result where churn_probability between 0 and 1 order by 1"
    )
    expected = sql(
        """select customer_id, not bool_or(order_date between '2017-07-01' and '2017-12-27')
        from sales_orders join customers using (customer_id)
        group by 1 having min(order_date) < '2017-07-01' order by 1"""
    )
    assert actual.fetchall() == expected.fetchall()
    predictions = sql(
        "select churned as truth, churn_probability as score from result"
    ).df()
    assert area_under_curve(predictions) >= (0.8 if len(predictions) >= 1000 else 0.7)
    assert abs(predictions.score.mean() - predictions.truth.mean()) <= 0.15


def test_clusters_explain_most_of_the_variance(ask):
    clusters = ask(learning.customer_clusters)(
        "select * replace (monetary::double as monetary) from result"
    ).df()
    features = np.log1p(
        clusters[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    unexplained_variance = (
        (features - features.groupby(clusters.cluster_id).transform("mean")) ** 2
    ).sum().sum() / (3 * len(features))
    assert set(clusters.cluster_id) == set(range(5))
    assert unexplained_variance <= (0.35 if len(features) >= 1000 else 0.4)


def test_forecast_beats_seasonal_naive_baseline(ask):
    sql = ask(learning.forecast_monthly_sales)
    mismatched_rows = sql(
        f"""with months as (
            select region_name, category, date_trunc('month', order_date)::date as month, sum(sales) as sales
            from ({load_sql("reported_lines")}) group by all),
        expected as (
            select region_name, category, asked::date, coalesce(sum(sales) filter (month = asked), 0),
                coalesce(sum(sales) filter (month + interval 1 year = asked), 0)
            from months, range(date '2017-01-01', date '2018-01-01', interval 1 month) as _(asked)
            group by region_name, category, asked having min(month) < '2017-01-01'),
        found as (select * exclude forecast_sales from result where isfinite(forecast_sales))
        (from expected except all from found) union all (from found except all from expected)"""
    )
    assert mismatched_rows.fetchall() == []
    errors = sql(
        "select sum(abs(forecast_sales - actual_sales)), sum(abs(last_year_sales - actual_sales)) from result"
    )
    ((forecast_error, naive_error),) = errors.fetchall()
    assert forecast_error <= 0.9 * float(naive_error)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(ask):
    sql = ask(learning.recommend_products)
    lines = sql(
        """select customer_id, product_id, order_date < '2017-01-01' as is_history
        from sales_orders join customers using (customer_id) join products using (product_id)"""
    ).df()
    history = lines[lines.is_history]
    past_purchases = history.groupby("customer_id").product_id.agg(set)
    holdout_purchases = (
        lines[~lines.is_history].groupby("customer_id").product_id.agg(set)
    )
    buyer_counts = history.groupby("product_id").customer_id.nunique()
    popular_products = list(
        buyer_counts.sort_values(ascending=False, kind="stable").index
    )
    recommendations = dict(
        sql(
            "select customer_id, list(product_id order by position) from result group by 1"
        ).fetchall()
    )

    assert recommendations.keys() == set(past_purchases.index)
    assert set().union(*recommendations.values()) <= set(popular_products)
    hits = baseline_hits = 0
    for customer, products in past_purchases.items():
        baseline = [
            product
            for product in popular_products[: len(products) + 5]
            if product not in products
        ][:5]
        assert (
            len(set(recommendations[customer]) - products)
            == len(recommendations[customer])
            == len(baseline)
        )
        hits += not holdout_purchases.get(customer, set()).isdisjoint(
            recommendations[customer]
        )
        baseline_hits += not holdout_purchases.get(customer, set()).isdisjoint(baseline)
    assert hits >= baseline_hits * (1.2 if len(past_purchases) >= 5000 else 0.9)


def test_communities_have_high_modularity(ask):
    sql = ask(learning.product_communities)
    edges = sql(
        """with items as (select distinct order_id, product_id from sales_orders)
        select a.product_id as source, b.product_id as target, count(*) as weight
        from items a join items b using (order_id) where a.product_id <> b.product_id group by all having weight >= 2"""
    ).df()
    communities = (
        sql("select * from result order by product_id").df().set_index("product_id")
    )
    assert (
        communities.link_weight.to_dict()
        == edges.groupby("source").weight.sum().to_dict()
    )
    assert all(
        community_id == members.index.min()
        for community_id, members in communities.groupby("community_id")
    )
    intra_community_weight = edges.weight[
        edges.source.map(communities.community_id)
        == edges.target.map(communities.community_id)
    ].sum()
    degree_fractions = (
        communities.groupby("community_id").link_weight.sum() / edges.weight.sum()
    )
    modularity = (
        intra_community_weight / edges.weight.sum() - (degree_fractions**2).sum()
    )
    assert modularity > (0.35 if len(communities) >= 5000 else 0)


def test_customer_value_predictions_beat_prior_year_baseline(ask):
    sql = ask(learning.predict_customer_value)
    predictions = sql(
        """select expected_sales, actual_sales::double as actual, truth::double as truth, last_year::double as last_year
        from result full join (
            select customer_id, coalesce(sum(sales) filter (year(order_date) = 2017), 0) as truth,
                coalesce(sum(sales) filter (year(order_date) = 2016), 0) as last_year
            from sales_orders join customers using (customer_id) group by 1 having min(order_date) < '2017-01-01'
        ) using (customer_id)"""
    ).df()
    assert predictions.actual.equals(predictions.truth)
    assert (predictions.expected_sales - predictions.truth).abs().sum() < (
        predictions.last_year - predictions.truth
    ).abs().sum()
    assert predictions.expected_sales.sum() == pytest.approx(
        predictions.truth.sum(), rel=0.2
    )


def test_lines_at_recommended_discount_have_above_average_profit_in_holdout_year(ask):
    def recommend_from_pre_2017_orders(spark, folder):
        star = read_star(spark, folder)
        return recommend_discounts(
            star.replace(
                sales_orders=star.sales_orders.where("order_date < '2017-01-01'")
            )
        )

    avg_profits = ask(recommend_from_pre_2017_orders)(
        """select avg(profit) filter (discount = recommended_discount), avg(profit)
        from sales_orders join customers using (customer_id) join regions using (region_id)
        join products using (product_id) join result using (region_name, sub_category)
        where order_date >= '2017-01-01'"""
    )
    ((recommended_avg_profit, overall_avg_profit),) = avg_profits.fetchall()
    assert recommended_avg_profit > overall_avg_profit


def test_discount_is_recommended_only_for_subcategory_with_injected_uplift(
    spark, data_dir
):
    star = read_star(spark, str(data_dir / "sf0.1"))
    handsets_df = star.products.where("sub_category = 'Handsets'").select("product_id")
    uplift = F.when(
        F.col("product_id").isin(handsets_df), F.expr("int(1 + 100 * discount)")
    ).otherwise(1)
    uplifted_df = star.sales_orders.withColumns(
        {column: F.col(column) * uplift for column in ("quantity", "sales", "profit")}
    )
    recommendations_df = recommend_discounts(
        star.replace(sales_orders=materialize(uplifted_df))
    )
    assert (
        collect_rows(
            recommendations_df.where("recommended_discount > 0"), "sub_category"
        )
        == ["Handsets"] * 5
    )
