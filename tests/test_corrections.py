"""Tests for detecting and correcting data quality issues. The corrupted values are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from tests.helpers import (
    collect_by_key,
    make_df,
    collect_rows,
    line,
    make_flat_record,
    make_star,
    seed_warehouse,
)
from tillbook import read_star
from tillbook.jobs.corrections import (
    merge_accounts,
    retract_files,
    revert_sales_changes,
)
from tillbook.jobs.load import load_files
from tillbook.plans.constraints import check_star
from tillbook.plans.exports import reconcile_snapshot
from tillbook.plans.monitoring import delivery_drift, unusual_order_days
from tillbook.plans.records import checked_records, cast_extract
from tillbook.plans.repairs import estimate_missing_sales, field_repairs, repair_extract
from tillbook.schema import ORDER_EXTRACT, SALES_ORDERS


def test_nonstandard_formats_are_repaired(spark):
    nonstandard = {"row_id": "#7", "order_date": "2016-03-09", "segment": "consumer "}
    amounts = {"sales": "1,204.50", "profit": "(1,012.50)", "discount": "5%"}
    repaired_df = checked_records(
        repair_extract(
            make_df(
                spark, ORDER_EXTRACT, [make_flat_record(1, **nonstandard, **amounts)]
            )
        )
    )
    expected = (
        True,
        7,
        date(2016, 3, 9),
        "Consumer",
        D("1204.5"),
        D("-1012.5"),
        D("0.05"),
    )
    assert collect_rows(repaired_df, "is_valid", *nonstandard, *amounts) == [expected]


def test_ambiguous_and_valid_fields_are_not_repaired(spark):
    ambiguous = make_flat_record(
        1,
        order_date="3/9/16",
        ship_date="31/1/2017",
        sales="1,204",
        segment="Retail",
        quantity="2.5",
    )
    assert field_repairs(
        make_df(
            spark, ORDER_EXTRACT, [ambiguous, make_flat_record(2, segment="Consumer")]
        )
    ).isEmpty()


def test_missing_sales_are_imputed_from_most_frequent_list_price(spark):
    priced_lines = [
        line(1, sales=20, quantity=2),
        line(2, sales=5, discount="0.5"),
        line(3, sales=1),
    ]
    null_sales_lines = [
        line(4, sales=None, quantity=3, discount="0.1"),
        line(5, sales=None, product_id="P2"),
    ]
    estimates_df = estimate_missing_sales(
        make_star(spark, priced_lines + null_sales_lines).sales_orders
    )
    assert collect_by_key(estimates_df, "row_id", "estimated_sales") == {4: 27, 5: None}


def test_amounts_in_cents_cause_drift_only_in_sales_digits(spark):
    records = [
        make_flat_record(1),
        make_flat_record(2, file_name="cents.csv", sales="10000"),
    ]
    incoming_df = cast_extract(make_df(spark, ORDER_EXTRACT, records))
    drift_df = delivery_drift(
        incoming_df,
        make_star(spark, [line(1, quantity=None, discount="0.1")]).sales_orders,
    )
    assert collect_rows(drift_df.filter("distance > 0")) == [
        ("cents.csv", "sales_digits", 1, 1, "5")
    ]


def test_consecutive_empty_days_are_an_outage_and_do_not_lower_baseline(spark):
    daily_orders = [3] * 14 + [0] + [3] * 7 + [0] * 14 + [3, 12]
    order_dates = [
        date(2016, 1, 1) + timedelta(day)
        for day, count in enumerate(daily_orders)
        for _ in range(count)
    ]
    findings_df = unusual_order_days(
        make_star(
            spark, [line(n, order_date=day) for n, day in enumerate(order_dates)]
        ),
        weeks=2,
    )
    assert collect_rows(findings_df.orderBy("day"), "finding") == ["usual"] * 8 + [
        "outage"
    ] * 14 + ["usual", "spike"]
    assert collect_rows(findings_df.orderBy("day"), "expected_orders")[-1] == 3


def test_order_count_far_below_baseline_is_flagged_as_slump(spark):
    order_dates = [
        date(2016, 1, day)
        for day, count in enumerate([20] * 7 + [1], 1)
        for _ in range(count)
    ]
    findings_df = unusual_order_days(
        make_star(
            spark, [line(n, order_date=day) for n, day in enumerate(order_dates)]
        ),
        weeks=1,
    )
    assert collect_rows(findings_df, "orders", "expected_orders", "finding") == [
        (1, 20, "slump")
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_month_without_orders_is_flagged_as_outage_in_every_region(
    spark, data_dir, scale
):
    findings_df = unusual_order_days(read_star(spark, str(data_dir / scale)))
    in_july = "day between '2014-07-01' and '2014-07-31'"
    assert collect_rows(findings_df.filter(in_july).groupBy("finding").count()) == [
        ("outage", 5 * 31)
    ]
    assert (
        findings_df.filter(f"finding = 'outage' and not {in_july}").count()
        < 0.01 * findings_df.count()
    )


def test_reconciliation_detects_removed_rows_regardless_of_export_key_range(spark):
    stored_df = make_star(spark, list(map(line, range(1, 6)))).sales_orders
    export_df = make_df(spark, SALES_ORDERS, [line(1, sales=7), line(5)])
    assert collect_by_key(
        reconcile_snapshot(stored_df, export_df, from_row_id=4), "row_id", "change"
    ) == {1: "changed", 4: "removed"}
    assert reconcile_snapshot(stored_df, export_df.limit(0)).count() == 5


@pytest.mark.usefixtures("any_size")
def test_revert_is_idempotent_and_skips_rows_inconsistent_with_audit_log(warehouse):
    def make_audit_entry(
        log_id: int, row_id: int, year: int, old_sales, new_sales
    ) -> dict:
        amounts = {
            "old_sales": old_sales,
            "new_sales": new_sales,
            "old_profit": 3,
            "new_profit": 5,
        }
        return {
            "log_id": log_id,
            "row_id": row_id,
            "changed_at": datetime(year, 1, 1),
        } | amounts

    consistent_entries = [
        make_audit_entry(1, 1, 2016, 50, 60),
        make_audit_entry(2, 1, 2017, 60, None),
        make_audit_entry(3, 1, 2018, None, 100),
    ]
    seed_warehouse(
        warehouse,
        [line(1, profit=450), line(2), line(3)],
        sales_audit_log=[*consistent_entries, make_audit_entry(4, 2, 2017, 1, 2)],
    )
    for _ in range(2):
        with warehouse.transaction() as tx:
            revert_sales_changes(tx, since=datetime(2017, 1, 1))
    star = warehouse.star()
    assert collect_by_key(star.sales_orders, "row_id", "sales", "profit") == {
        1: (60, 446),
        2: (100, 10),
        3: (100, 10),
    }
    assert collect_rows(
        star.sales_audit_log.filter("log_id > 4"), "row_id", "old_sales", "new_sales"
    ) == [(1, 100, 60)]


@pytest.mark.usefixtures("any_size")
def test_account_merge_reassigns_lines_to_lowest_existing_customer_id(spark, warehouse):
    seed_warehouse(
        warehouse,
        [
            line(1),
            line(2, customer_id="C2"),
            line(3, customer_id="C3"),
            line(4, customer_id=None),
        ],
    )
    groups_df = spark.sql(
        "select explode(array('C0', 'C2', 'C3')) as customer_id, 'C0' as group_id"
    )
    with warehouse.transaction() as tx:
        assert collect_rows(merge_accounts(tx, groups_df)) == [("C3", "C2", 1)]
    star = warehouse.star()
    assert collect_by_key(star.sales_orders, "row_id", "customer_id") == {
        1: "C1",
        2: "C2",
        3: "C2",
        4: None,
    }
    assert sorted(collect_rows(star.customers, "customer_id")) == ["C1", "C2"]
    assert check_star(star).isEmpty()


def test_later_loads_map_merged_accounts_to_surviving_customer_id(spark, warehouse):
    seed_warehouse(warehouse)
    for pair in ("'C2', 'C3'", "'C1', 'C2'"):
        with warehouse.transaction() as tx:
            merge_accounts(
                tx,
                spark.sql(
                    f"select explode(array({pair})) as customer_id, 'G' as group_id"
                ),
            )
    with warehouse.transaction() as tx:
        load_files(
            tx,
            make_df(
                spark,
                ORDER_EXTRACT,
                [
                    make_flat_record(1, customer_id="C3"),
                    make_flat_record(2, customer_id="C2"),
                ],
            ),
        )
    assert collect_rows(warehouse.star().customers, "customer_id") == ["C1"]
    assert collect_rows(warehouse.star().sales_orders, "customer_id") == ["C1", "C1"]


@pytest.mark.usefixtures("any_size")
def test_retraction_falls_back_to_remaining_files_and_is_permanent(spark, warehouse):
    file_a_records = [
        make_flat_record(1, sales="1"),
        make_flat_record(2, sales="2", customer_id="C8"),
        make_flat_record(3, product_id="P9"),
    ]
    file_b_records = [
        make_flat_record(
            4,
            file_name="b.csv",
            row_id="2",
            sales="4",
            customer_id="C8",
            region_name="East",
        )
    ]
    extract_df = make_df(spark, ORDER_EXTRACT, file_a_records + file_b_records)
    with seed_warehouse(warehouse, [line(1)]).transaction() as tx:
        load_files(tx, extract_df)

    def retract_file(file_name: str) -> dict:
        with warehouse.transaction() as tx:
            changes_df = retract_files(
                tx, extract_df, spark.sql(f"select '{file_name}' as file_name")
            )
        return collect_by_key(changes_df, "row_key", "new_record_no", "changed_columns")

    deleted = (None, None)
    assert retract_file("a.csv") == {
        "2": (4, "order_id,sales"),
        "3": deleted,
        "C8": (4, "region_id"),
        "P9": deleted,
    }
    assert collect_rows(
        warehouse.star().sales_audit_log, "row_id", "old_sales", "new_sales"
    ) == [(2, 2, 4)]
    assert retract_file("a.csv") == {}
    assert retract_file("b.csv") == {"2": deleted, "C8": deleted}
    assert collect_by_key(warehouse.star().sales_orders, "row_id", "sales") == {1: 100}
