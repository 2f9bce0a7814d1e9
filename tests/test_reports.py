"""Report logic tested on small handwritten datasets: sort order, ties, nulls, rounding and segment boundaries."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from tests.helpers import (
    simulate_large_tables,
    collect_by_key,
    make_df,
    collect_rows,
    line,
    make_change_request,
    make_star,
)
from tillbook.functions.money import mean_discount
from tillbook.plans import audit, customers, orders, reports, retention, trends
from tillbook.schema import ORDER_CHANGES


def make_customer(number: int, name: str, region_id: int = 1) -> dict:
    return {"customer_id": f"C{number}", "customer_name": name, "region_id": region_id}


@pytest.mark.usefixtures("any_size")
def test_top_lines_sort_null_sales_first_and_break_ties_by_row_id(spark):
    lines = [
        line(4, sales=7),
        line(2, sales=7),
        line(3, sales=None),
        line(1, customer_id=None),
        line(5, sales=1),
    ]
    assert collect_rows(
        reports.top_order_lines(make_star(spark, lines), n=3), "order_id"
    ) == ["O3", "O2", "O4"]


@pytest.mark.usefixtures("any_size")
def test_top_lines_skip_orphan_rows_with_higher_sales(spark):
    orphans = [line(row_id, sales=1000, product_id="gone") for row_id in range(10, 400)]
    assert collect_rows(
        reports.top_order_lines(make_star(spark, [*orphans, line(1)]), n=1), "order_id"
    ) == ["O1"]


def test_above_average_threshold_includes_lines_dropped_by_joins(spark):
    lines = [
        line(1, sales=10),
        line(2, sales=50),
        line(3, sales=51),
        line(4, sales=89, customer_id=None),
    ]
    assert collect_rows(
        reports.above_average_lines(make_star(spark, [*lines, line(5, sales=None)])),
        "order_id",
    ) == ["O3"]


@pytest.mark.usefixtures("any_size")
def test_customer_ranking_uses_unrounded_sales_and_groups_by_name(spark):
    customer_rows = [
        make_customer(1, "A"),
        make_customer(2, "A"),
        make_customer(3, "B"),
        make_customer(4, "C"),
        make_customer(5, "D"),
        make_customer(6, "E", 4),
    ]
    sales_by_customer = {
        1: "5",
        2: "5.004",
        3: "10.004",
        4: "10.001",
        5: None,
        6: "10.001",
    }
    star = make_star(
        spark,
        [
            line(n, customer_id=f"C{n}", sales=sales)
            for n, sales in sales_by_customer.items()
        ],
        customers=customer_rows,
    )
    ranking_df = reports.customer_ranking(star)
    assert collect_rows(
        ranking_df,
        "region_name",
        "customer_name",
        "total_sales",
        "sales_rank_in_region",
        "overall_rank",
    ) == [
        ("East", "E", 10, 1, 3),
        ("West", "D", None, 1, 1),
        ("West", "A", 10, 2, 2),
        ("West", "B", 10, 2, 2),
        ("West", "C", 10, 4, 3),
    ]
    assert collect_rows(reports.top_customers(star, n=3)) == [
        ("D", None),
        ("A", D("10.004")),
        ("B", D("10.004")),
    ]


def test_product_ranking_uses_rounded_sales_and_keeps_ties_beyond_limit(spark):
    amounts = ["10.001", "10.002", "10.003", "10.004", "9"]
    product_rows = [
        {"product_id": f"P{n}", "product_name": f"N{n}"} for n in range(len(amounts))
    ]
    star = make_star(
        spark,
        [line(n, product_id=f"P{n}", sales=sales) for n, sales in enumerate(amounts)],
        products=product_rows,
    )
    assert collect_rows(reports.top_products_by_category(star), "rank_in_category") == [
        1,
        1,
        1,
        1,
    ]


def test_profit_segments_exclude_lower_bound_and_treat_null_as_loss(spark):
    profits = [None, "500.0001", "500", "100.0001", "100", "0.0001", "0", "-0.0001"]
    star = make_star(
        spark, [line(-i, profit=profit) for i, profit in enumerate(profits)]
    )
    expected = [
        "Loss",
        "High Profit",
        "Medium Profit",
        "Medium Profit",
        "Low Profit",
        "Low Profit",
        "Break Even",
        "Loss",
    ]
    assert collect_rows(reports.profit_segments(star), "profit_category") == expected


def test_rollup_separates_null_category_from_subtotal(spark):
    lines = [
        line(1, sales=1),
        line(2, product_id="P3", sales=2),
        line(3, customer_id="C2", sales=4),
    ]
    star = make_star(spark, [*lines, line(4, customer_id="C3")])
    assert collect_rows(
        reports.regional_rollup(star), "region_name", "category", "total_sales"
    ) == [
        ("East", "Technology", 4),
        ("East", None, 4),
        ("West", "Technology", 1),
        ("West", None, 2),
        ("West", None, 3),
        (None, None, 7),
    ]


def test_rollup_of_empty_input_returns_null_grand_total(spark):
    assert collect_rows(reports.regional_rollup(make_star(spark))) == [
        (None, None, None, None)
    ]


def test_sales_report_uses_inclusive_date_range_and_counts_distinct_orders(spark):
    order_dates = ["2015-12-31", "2016-01-01", "2016-12-31", "2017-01-01"]
    star = make_star(
        spark,
        [
            line(row_id, order_id="O", order_date=day)
            for row_id, day in enumerate(order_dates)
        ],
    )
    report_df = reports.sales_report(star, date(2016, 1, 1), date(2016, 12, 31))
    assert collect_rows(report_df, "total_orders", "total_qty", "total_sales") == [
        (1, 2, 200)
    ]


def test_mean_discount_avoids_double_rounding(spark):
    discounts_df = spark.range(100_000).selectExpr(
        "cast(if(id < 4999, 0.01, 0) as decimal(4,2)) as discount"
    )
    assert collect_rows(discounts_df.agg(mean_discount())) == [D("0.000")]


def test_dashboard_margin_is_unweighted_mean_excluding_zero_sales(spark):
    lines = [
        line(1, sales=1000, profit=100),
        line(2, sales=10, profit="5.001"),
        line(3, sales=0, profit=9),
    ]
    assert collect_rows(
        reports.kpi_dashboard(make_star(spark, lines)), "avg_profit_margin_pct"
    ) == [D("30.01")]


def test_growth_skips_empty_months_and_running_total_uses_unrounded_sums(spark):
    sales_by_date = {
        "2016-01-31": "10.004",
        "2016-02-01": "0.004",
        "2016-04-09": "5",
        "2016-12-31": "7.5",
        "2017-01-01": None,
    }
    lines_df = make_star(
        spark,
        [
            line(n, order_date=day, sales=sales_by_date[day])
            for n, day in enumerate(sales_by_date)
        ],
    ).sales_orders
    assert collect_rows(trends.monthly_growth(lines_df), "growth_pct") == [
        None,
        -100,
        None,
        50,
        None,
    ]
    running_totals = collect_rows(
        trends.monthly_running_total(lines_df), "running_total"
    )
    assert running_totals == [
        D("10.00"),
        D("10.01"),
        D("15.01"),
        D("22.51"),
        D("22.51"),
    ]


def test_recency_and_value_segment_boundaries_are_inclusive(spark):
    as_of = date(2018, 1, 1)
    cases = [
        (-1, None, "Active", "Low Value"),
        (30, "5000", "Active", "High Value"),
        (31, "4999.995", "Warm", "High Value"),
        (90, "4999.99", "Warm", "Mid Value"),
        (91, "1000", "Cooling", "Mid Value"),
        (180, "999.99", "Cooling", "Low Value"),
        (181, "-5", "Inactive", "Low Value"),
    ]
    lines = [
        line(n, customer_id=f"C{n}", order_date=as_of - timedelta(days), sales=sales)
        for n, (days, sales, *_) in enumerate(cases)
    ]
    star = make_star(
        spark,
        lines,
        customers=[make_customer(n, "Namesake") for n in range(len(cases) + 1)],
    )
    actual = collect_rows(
        customers.customer_rfm(star, as_of), "recency_segment", "value_segment"
    )
    assert actual == [case[2:] for case in cases]


def test_recency_segment_advances_and_resets_on_next_order(spark):
    star = make_star(
        spark, [line(1, order_date="2016-01-01"), line(2, order_date="2016-02-10")]
    )
    daily_df = retention.daily_recency_segments(star, until=date(2016, 3, 12))
    assert daily_df.count() == 4 * 72
    nonempty_segments = collect_rows(
        daily_df.filter("customer_count != 0").orderBy("day"),
        "recency_segment",
        "customer_count",
    )
    assert nonempty_segments == [
        (segment, 1)
        for segment in ["Active"] * 31 + ["Warm"] * 9 + ["Active"] * 31 + ["Warm"]
    ]


def test_time_to_next_order_right_censors_open_intervals(spark):
    order_days = [("C1", 1), ("C1", 3), ("C1", 9), ("C2", 6)]
    lines = [
        line(n, customer_id=customer_id, order_date=date(2016, 1, day))
        for n, (customer_id, day) in enumerate(order_days)
    ]
    star = make_star(
        spark, lines, customers=[make_customer(1, "A"), make_customer(2, "B")]
    )
    curve_df = retention.time_to_next_order(star, until=date(2016, 1, 10))
    assert collect_by_key(curve_df, "days", "share_returned") == pytest.approx(
        {2: 1 / 3, 6: 1}
    )


def test_sales_bridge_effects_sum_to_total_change(spark):
    last_year = [line(1, sales=20, quantity=2), line(2, product_id="P2", sales=7)]
    this_year = [line(3, sales=36, quantity=3), line(4, product_id="P3", sales=5)]
    product_rows = [{"product_id": f"P{n}", "product_name": "Thing"} for n in (1, 2, 3)]
    star = make_star(
        spark,
        last_year + [row | {"order_date": "2017-01-01"} for row in this_year],
        products=product_rows,
    )
    assert collect_rows(trends.sales_bridge(star)) == [
        (None, 2017, 27, 5, -7, 10, 6, 41)
    ]


def test_sales_bridge_includes_new_and_discontinued_categories(spark):
    star = make_star(
        spark,
        [
            line(1, sales=900),
            line(2, product_id="P2", sales=5, order_date="2017-01-01"),
        ],
    )
    assert collect_rows(trends.sales_bridge(star).orderBy("category")) == [
        ("Furniture", 2017, 0, 5, 0, 0, 0, 5),
        ("Technology", 2017, 900, 0, -900, 0, 0, 0),
    ]


def test_backlog_counts_lines_from_order_date_until_ship_date(spark):
    ship_dates = [None, "2016-06-14", "2016-06-15", "2016-06-18"]
    lines_df = make_star(
        spark, [line(row_id, ship_date=day) for row_id, day in enumerate(ship_dates)]
    ).sales_orders
    backlog = collect_by_key(
        orders.order_backlog(lines_df), "day(day)", "open_lines", "open_sales"
    )
    assert backlog == {15: (2, 200), 16: (2, 200), 17: (2, 200), 18: (1, 100)}


def test_backlog_handles_far_future_ship_date(spark):
    backlog_df = orders.order_backlog(
        make_star(spark, [line(1, ship_date="9000-01-01")]).sales_orders
    )
    assert collect_rows(backlog_df, "sum(open_lines)") == [
        (date(9000, 1, 1) - date(2016, 6, 15)).days
    ]


@pytest.mark.usefixtures("any_size")
def test_return_matches_latest_purchase_on_or_before_return_date(spark):
    lines = [
        line(1, order_date="2016-01-01", sales=-5),
        line(2, order_date="2016-01-02", sales=-5),
        line(3, order_date="2016-01-02", sales=5),
        line(4, order_date="2016-01-03", sales=8),
        line(5, order_date="2016-01-09", sales=-9),
        line(6, customer_id=None, sales=5),
        line(7, customer_id=None, sales=-5),
    ]
    matched_df = orders.match_returns(make_star(spark, lines).sales_orders)
    assert collect_by_key(
        matched_df, "row_id", "purchase_row_id", "days_kept", "finding"
    ) == {
        1: (None, None, "no_purchase"),
        2: (3, 0, "matched"),
        5: (4, 6, "exceeds_purchase"),
        7: (None, None, "no_purchase"),
    }


@pytest.mark.usefixtures("any_size")
def test_refund_consumes_purchase_of_equal_amount(spark):
    sales_by_product = {
        "P1": [100, -100, -100, 100, -100],
        "P2": [500, 100, -500, -100],
        "P3": [500, 100, -300, -50, -500],
    }
    events = [
        (product_id, sales)
        for product_id, amounts in sales_by_product.items()
        for sales in amounts
    ]
    lines = [
        line(
            row_id,
            order_date=date(2016, 1, 1 + row_id),
            product_id=product_id,
            sales=sales,
        )
        for row_id, (product_id, sales) in enumerate(events)
    ]
    assert collect_by_key(
        orders.match_returns(make_star(spark, lines).sales_orders),
        "row_id",
        "purchase_row_id",
        "finding",
    ) == {
        1: (0, "matched"),
        2: (0, "exceeds_purchase"),
        4: (3, "matched"),
        7: (5, "matched"),
        8: (6, "matched"),
        11: (9, "matched"),
        12: (10, "matched"),
        13: (9, "exceeds_purchase"),
    }


def test_new_session_starts_only_when_gap_exceeds_timeout(spark):
    requests_df = make_df(
        spark,
        ORDER_CHANGES,
        [
            make_change_request(minute, "update", row_id=1)
            for minute in (0, 0, 10, 20, 31)
        ],
    )
    assert collect_by_key(
        audit.change_sessions(requests_df), "session_no", "requests"
    ) == {1: 3, 2: 1}


def test_sales_as_of_uses_first_change_at_or_after_timestamp(spark):
    audit_entries = [
        {
            "log_id": 1,
            "row_id": 1,
            "old_sales": 70,
            "changed_at": "2016-12-31 23:59:59",
        },
        {
            "log_id": 2,
            "row_id": 1,
            "old_sales": 80,
            "changed_at": "2017-01-01 00:00:00",
        },
        {
            "log_id": 3,
            "row_id": 1,
            "old_sales": 90,
            "changed_at": "2017-02-01 00:00:00",
        },
    ]
    monthly_df = audit.monthly_sales_as_of(
        make_star(spark, [line(1), line(2)], sales_audit_log=audit_entries),
        datetime(2017, 1, 1),
    )
    assert collect_rows(monthly_df) == [(date(2016, 6, 1), 180, 200, 1)]


@pytest.mark.parametrize("split_rows", [2, 1000], ids=["split", "whole"])
def test_order_summary_handles_null_keys_duplicates_and_empty_input(spark, split_rows):
    edge_cases = [
        *[line(1, ship_date="2016-06-20")] * 2,
        line(
            2,
            order_id="O1",
            order_date="2016-06-01",
            ship_date="2016-06-02",
            product_id="",
            sales="0.0001",
        ),
        line(3, order_id="O1", order_date=None, product_id=None, profit=None),
        *[line(4, product_id=None, sales=None, profit=None)] * 2,
        *(
            line(5, order_id=None, product_id=product_id)
            for product_id in ("P1", "p1", "P1 ", None)
        ),
        line(6, order_id="", sales=400),
        line(None, order_id="o1", sales=-1),
    ]
    with simulate_large_tables(spark, split_rows):
        assert orders.order_summary(make_star(spark).sales_orders).isEmpty()
        summary_df = orders.order_summary(make_star(spark, edge_cases).sales_orders)
    assert [dtype for _, dtype in summary_df.dtypes[3:]] == [
        "bigint",
        "bigint",
        "decimal(20,4)",
        "decimal(20,4)",
        "bigint",
    ]
    assert collect_by_key(summary_df, *summary_df.columns) == {
        "O1": (date(2016, 6, 1), date(2016, 6, 20), 4, 2, D("300.0001"), 30, 3),
        "O4": (date(2016, 6, 15), None, 2, 0, None, None, None),
        None: (date(2016, 6, 15), None, 4, 3, 400, 40, 1),
        "": (date(2016, 6, 15), None, 1, 1, 400, 10, 1),
        "o1": (date(2016, 6, 15), None, 1, 1, -1, 10, 4),
    }
