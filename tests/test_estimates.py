"""Tests that approximate queries stay within their error bounds on generated and edge-case tables."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import exhaustive
from tillbook.queries import estimates
from tillbook.queries.catalog import load_sql


@pytest.fixture(
    scope="module",
    params=["awkward", exhaustive("sf0.001"), exhaustive("sf0.01"), "sf0.1"],
)
def folder(request, data_dir, awkward_folder) -> str:
    return (
        awkward_folder if request.param == "awkward" else str(data_dir / request.param)
    )


def test_rollup_distinct_counts_are_within_five_percent(ask):
    sql = ask(estimates.approx_kpi_rollup)
    exact_rows = sql(
        f"""select grouping(region_name, category, year), region_name, category, year,
            count(distinct order_id), count(distinct customer_id), sum(sales)
        from (select *, year(order_date) as year from ({load_sql("reported_lines")}))
        group by cube (region_name, category, year) order by all"""
    ).fetchall()
    for actual, expected in zip(
        sql("select * from result order by all").fetchall(), exact_rows, strict=True
    ):
        assert (actual[:4], actual[6]) == (expected[:4], expected[6])
        assert actual[4:6] == pytest.approx(expected[4:6], rel=0.05, abs=2)


def test_order_value_quantiles_are_observed_values_within_rank_tolerance(ask):
    sql = ask(estimates.approx_order_value_quantiles)
    orders = """select year(min(order_date)) as year, sum(sales) as value
        from sales_orders group by order_id having value is not null"""
    quantile_ranks = sql(
        f"""select year, percentile / 100, order_count, count(*), count(*) filter (value < order_value),
            count(*) filter (value <= order_value)
        from result join ({orders}) using (year) group by all"""
    ).fetchall()
    assert len(quantile_ranks) == 6 * len(sql(f"select distinct year from ({orders})"))
    for (
        _,
        quantile,
        reported_orders,
        orders,
        count_below,
        count_at_or_below,
    ) in quantile_ranks:
        assert reported_orders == orders and count_below < count_at_or_below
        assert (
            count_below <= (quantile + 0.002) * orders + 1
            and count_at_or_below >= (quantile - 0.002) * orders - 1
        )


def test_rfm_scores_match_quintiles_within_tolerance(ask):
    rfm = ask(estimates.approx_rfm_scores)(
        "select * replace (monetary::double as monetary) from result"
    ).df()
    metrics = {
        "recency": -rfm.recency_days,
        "frequency": rfm.frequency,
        "monetary": rfm.monetary,
    }
    for name, metric in metrics.items():
        percentile_rank = (metric.rank(method="min") - 1) / len(rfm)
        score = rfm[f"{name}_score"]
        assert score.between(
            1 + np.floor(5 * (percentile_rank - 0.01)),
            1 + np.floor(5 * (percentile_rank + 0.01)),
        ).all()
        assert (
            score.between(1, 5).all()
            and score[metric.sort_values().index].is_monotonic_increasing
        )


def test_all_frequent_keys_are_found_with_counts_within_tolerance(ask):
    sql = ask(estimates.approx_frequent_keys)
    (line_count,) = sql("select count(*) from sales_orders").fetchall()[0]
    key_counts = sql(
        """select coalesce(true_lines, 0), approx_lines from result full join (
            select column_name, value, count(*) as true_lines
            from sales_orders unpivot (value for column_name in (customer_id, product_id)) group by all
        ) using (column_name, value)"""
    )
    for exact_count, approx_count in key_counts.fetchall():
        if approx_count is None:
            assert exact_count < 0.005 * line_count
        else:
            assert (
                exact_count >= 0.004 * line_count
                and abs(approx_count - exact_count) <= 0.001 * line_count
            )
