"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from datetime import date
from unittest.mock import Mock

import pytest

from tests.helpers import (
    simulate_large_tables,
    collect_rows,
    line,
    get_query_plan,
    count_shuffled_rows,
    settings,
    make_star,
)
from tillbook import read_star, read_table
from tillbook.plans import customers, orders, quality, records, reports, trends
from tillbook.runtime.scratch import materialize

# HotSpot interprets larger methods instead of compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def star(spark, folder):
    return read_star(spark, folder)


def test_filters_are_pushed_down(star):
    assert "EqualTo(customer_id,C1)" in get_query_plan(
        reports.customer_orders(star, "C1")
    )
    report_df = reports.sales_report(star, date(2016, 1, 1), date(2016, 3, 1))
    assert (
        "GreaterThanOrEqual(order_date,2016-01-01), LessThanOrEqual(order_date,2016-03-01)"
        in get_query_plan(report_df)
    )


def test_unused_columns_are_pruned(star):
    assert "struct<order_date:date,sales:decimal(10,4)>" in get_query_plan(
        trends.monthly_growth(star.sales_orders)
    )
    assert "struct<customer_id:string,sales:decimal(10,4)>" in get_query_plan(
        reports.top_customers(star)
    )
    assert "order_id" not in get_query_plan(reports.regional_rollup(star))


def test_top_n_limits_are_applied_before_shuffle(star):
    assert "TakeOrderedAndProject" in get_query_plan(reports.top_order_lines(star))
    assert re.search(
        r"rank\(total_sales#\d+\), 3, Partial",
        get_query_plan(reports.top_products_by_category(star)),
    )


@pytest.mark.parametrize(
    "report", [reports.kpi_dashboard, reports.regional_rollup, customers.customer_rfm]
)
def test_large_dimensions_are_never_broadcast(spark, star, report):
    with simulate_large_tables(spark, split_rows=100):
        assert "Broadcast" not in get_query_plan(report(star))


@pytest.mark.parametrize(
    "report",
    [
        reports.customer_ranking,
        lambda star: orders.order_summary(star.sales_orders),
        lambda star: customers.customer_running_spend(star.sales_orders),
    ],
    ids=["customer_ranking", "order_summary", "customer_running_spend"],
)
def test_only_range_summaries_use_single_partition(spark, star, report):
    with simulate_large_tables(spark, split_rows=100):
        plan = get_query_plan(report(star))
    summary_exchanges = re.findall(
        r"Input \[2]: \[_range#\d+, _taken#\d+L]\nArguments: SinglePartition", plan
    )
    assert len(summary_exchanges) == plan.count("SinglePartition")


def test_order_totals_shuffle_orders_instead_of_lines(spark, monkeypatch):
    lines = [line(i, order_id=f"O{i % 200}", product_id=f"P{i}") for i in range(2000)]
    monkeypatch.setattr(
        orders, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    summary_df = orders.order_summary(make_star(spark, lines).sales_orders)
    assert (
        sum(
            count_shuffled_rows(call.args[0]) for call in materialize_spy.call_args_list
        )
        == 200
    )
    assert collect_rows(summary_df, "product_count") == [10] * 200


def test_large_order_products_are_not_collected_into_one_set(spark, monkeypatch):
    lines = [line(i, order_id="O1", product_id=f"P{i % 3000}") for i in range(6000)]
    monkeypatch.setattr(
        orders, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    with simulate_large_tables(spark, split_rows=100):
        summary_df = orders.order_summary(make_star(spark, lines).sales_orders)
    assert (
        max(collect_rows(materialize_spy.call_args_list[0].args[0], "product_count"))
        < 100
    )
    assert collect_rows(summary_df, "line_count", "product_count") == [(6000, 3000)]


def test_control_totals_shuffle_keys_instead_of_lines(spark):
    customer_rows = [
        {"customer_id": f"C{i}", "region_id": 1 if i else None} for i in range(20_000)
    ]
    product_rows = [{"product_id": f"P{i}"} for i in range(20_000)]
    join_keys = [
        ("C1", "P1"),
        ("C0", "P1"),
        ("gone", "P1"),
        (None, "P1"),
        ("C1", "gone"),
        ("C1", None),
    ]
    lines = [
        line(i, customer_id=customer, product_id=product)
        for i, (customer, product) in enumerate(join_keys * 20_000)
    ]
    audit_log = [
        {"log_id": i, "row_id": row_id} for i, row_id in enumerate([5, 5, -1, None])
    ]
    star = make_star(
        spark,
        lines,
        customers=customer_rows,
        products=product_rows,
        sales_audit_log=audit_log,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        totals_df = quality.control_totals(star)
        assert count_shuffled_rows(totals_df) < 100
    assert collect_rows(totals_df) == [
        (2016, 120_000, 12_000_000, 1_200_000, 2_000_000, 2)
    ]


@pytest.mark.parametrize(
    "check", [records.checked_records, records.invalid_records, records.check_types]
)
def test_validation_avoids_shuffle_and_stays_under_jit_limit(spark, folder, check):
    validated_df = check(read_table(spark, folder, "order_extract"))
    assert "Exchange" not in get_query_plan(validated_df)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(validated_df, "codegen")
    )
    assert method_sizes and max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
