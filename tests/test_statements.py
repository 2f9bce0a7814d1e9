"""Inserts and conditional updates and deletes either apply atomically or raise."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import collect_by_key, make_df, collect_rows, line, seed_warehouse
from tillbook.jobs.setup import ConstraintError
from tillbook.jobs.statements import delete_rows, insert_rows, update_rows
from tillbook.plans.reports import customer_orders
from tillbook.schema import CUSTOMERS, PRODUCTS, REGIONS, SALES_ORDERS, STAR_TABLES


@pytest.mark.usefixtures("any_size")
def test_insert_read_update_delete_round_trip(spark, warehouse):
    seed_warehouse(warehouse, [line(1)])
    with warehouse.transaction() as tx:
        insert_rows(
            tx,
            CUSTOMERS,
            make_df(
                spark, CUSTOMERS, [{"customer_id": "C7", "customer_name": "Sam Dunn"}]
            ),
        )
        insert_rows(
            tx,
            PRODUCTS,
            spark.sql("select 'P7' as product_id, 'Laptop' as product_name"),
        )
        insert_rows(
            tx,
            SALES_ORDERS,
            make_df(spark, SALES_ORDERS, [line(7, customer_id="C7", product_id="P7")]),
        )
        update_rows(
            tx,
            CUSTOMERS,
            "customer_id = 'C7'",
            {"city": "Erie", "state": "Pennsylvania"},
        )
        update_rows(
            tx, SALES_ORDERS, "row_id = 7", {"discount": D("0.15"), "profit": 45}
        )
    star = warehouse.star()
    assert collect_rows(
        customer_orders(star, "C7"), "product_name", "sales", "profit"
    ) == [("Laptop", 100, 45)]
    assert collect_by_key(star.customers, "customer_id", "city") == {
        "C1": "Reno",
        "C2": None,
        "C3": None,
        "C7": "Erie",
    }

    with warehouse.transaction() as tx:
        delete_rows(tx, SALES_ORDERS, "row_id = 7")
        delete_rows(tx, CUSTOMERS, "customer_id = 'C7'")
        delete_rows(tx, PRODUCTS, "product_id = 'P7'")
    for table in STAR_TABLES:
        assert sorted(warehouse.star()[table].collect()) == sorted(
            warehouse.star(version=1)[table].collect()
        )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([line(1)], "row_id duplicate_key"),
        ([line(3), line(3)], "row_id duplicate_key"),
        ([line(3, order_date=None)], "order_date missing_value"),
        ([line(3, order_id="x" * 21)], "order_id too_long"),
        ([line(3, ship_mode="Courier")], "ship_mode bad_ship_mode"),
        ([line(3, product_id="P9")], "product_id unknown_product"),
    ],
)
def test_one_invalid_row_fails_entire_insert(spark, warehouse, rows, complaint):
    with pytest.raises(ConstraintError, match=complaint), seed_warehouse(
        warehouse, [line(1)]
    ).transaction() as tx:
        insert_rows(tx, SALES_ORDERS, make_df(spark, SALES_ORDERS, [line(2), *rows]))
    assert warehouse.snapshot().version == 1


def test_insert_defaults_omitted_columns_and_preserves_explicit_nulls(spark, warehouse):
    with seed_warehouse(warehouse).transaction() as tx:
        insert_rows(tx, REGIONS, spark.sql("select 'North' as region_name"))
        insert_rows(
            tx, REGIONS, spark.sql("select 'South' as region_name, null as country")
        )
    inserted_df = warehouse.star().regions.filter("region_id > 4").orderBy("region_id")
    assert collect_rows(inserted_df) == [
        (5, "North", "United States"),
        (6, "South", None),
    ]


def test_update_reads_old_values_and_audits_only_sales_changes(warehouse):
    seed_warehouse(
        warehouse,
        [line(1), line(2, sales=10), line(3, sales=None), line(4, quantity=None)],
    )
    with warehouse.transaction() as tx:
        update_rows(
            tx,
            SALES_ORDERS,
            F.col("quantity") > 0,
            {"sales": F.col("profit"), "profit": F.col("sales")},
        )
    star = warehouse.star()
    assert collect_by_key(star.sales_orders, "row_id", "profit") == {
        1: 100,
        2: 10,
        3: None,
        4: 10,
    }
    audit_entries = collect_by_key(
        star.sales_audit_log, "log_id", "row_id", "old_sales", "new_sales"
    )
    assert audit_entries == {1: (1, 100, 10), 2: (3, None, 10)}


@pytest.mark.parametrize(
    ("table", "assignments", "error"),
    [
        (REGIONS, {"region_name": "East"}, ConstraintError),
        (SALES_ORDERS, {"customer_id": "C9"}, ConstraintError),
        (SALES_ORDERS, {"sales": 1_000_000}, PySparkException),
        (SALES_ORDERS, {"row_id": 2}, ValueError),
    ],
)
def test_invalid_update_rolls_back(warehouse, table, assignments, error):
    with pytest.raises(error), seed_warehouse(warehouse, [line(1)]).transaction() as tx:
        update_rows(tx, table, f"{table.key} = 1", assignments)
    assert warehouse.snapshot().version == 1


def test_delete_rejects_referenced_parent_and_keeps_rows_with_null_predicate(warehouse):
    seed_warehouse(warehouse, [line(1)])
    with pytest.raises(
        ConstraintError, match="still_in_use"
    ), warehouse.transaction() as tx:
        delete_rows(tx, CUSTOMERS, "true")
    with warehouse.transaction() as tx:
        delete_rows(tx, CUSTOMERS, "region_id != 1")
    assert sorted(collect_rows(warehouse.star().customers, "customer_id")) == [
        "C1",
        "C3",
    ]
