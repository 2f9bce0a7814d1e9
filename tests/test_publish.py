"""Test that materialized reports change only on refresh and that interrupted runs resume to completion."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_sql
from tests.helpers import (
    Crash,
    simulate_large_tables,
    collect_by_key,
    crash_after_writing,
    make_df,
    collect_rows,
    line,
    make_flat_record,
    make_star,
    seed_warehouse,
)
from tillbook import Warehouse
from tillbook.jobs import names, publish
from tillbook.jobs.closing import close_period
from tillbook.jobs.end_to_end import extract_to_dashboard
from tillbook.jobs.export import export_sales_csv
from tillbook.plans.discounts import Campaign
from tillbook.queries.catalog import load_sql
from tillbook.runtime.files import Location
from tillbook.schema import ORDER_EXTRACT, SALES_ORDERS
from tillbook.sources.csv_files import read_csv_extract
from tillbook.sources.tables import open_tables

YEAR = (date(2016, 1, 1), date(2016, 12, 31))


def append_order_lines(warehouse: Warehouse, *lines: dict) -> None:
    with warehouse.transaction() as tx:
        tx.append(SALES_ORDERS.name, make_df(tx.spark, SALES_ORDERS, lines))


def refresh(warehouse: Warehouse) -> None:
    with warehouse.transaction() as tx:
        publish.refresh_dashboard(tx)


def yearly_sales(warehouse: Warehouse) -> dict:
    return collect_by_key(warehouse.read(names.DASHBOARD), "year", "total_sales")


def test_report_snapshot_survives_source_overwrite_and_can_be_kept_or_replaced(
    spark, tmp_path
):
    path = str(tmp_path / "numbers")
    spark.range(3).write.parquet(path)
    publish.snapshot_report(spark.read.parquet(path), "frozen")
    spark.range(5).write.parquet(path, mode="overwrite")

    assert (
        publish.snapshot_report(
            spark.read.parquet(path), "frozen", keep_existing=True
        ).count()
        == 3
    )
    assert publish.snapshot_report(spark.read.parquet(path), "frozen").count() == 5
    assert not spark.newSession().catalog.tableExists("frozen")


def test_dashboard_changes_only_after_successful_refresh(warehouse, monkeypatch):
    refresh(seed_warehouse(warehouse, [line(1)]))
    append_order_lines(warehouse, line(2))
    with crash_after_writing(monkeypatch, names.DASHBOARD), pytest.raises(Crash):
        refresh(warehouse)
    assert yearly_sales(warehouse) == {2016: 100}
    refresh(warehouse)
    assert yearly_sales(warehouse) == {2016: 200}


def test_upsert_refreshes_only_affected_years(spark, warehouse):
    refresh(seed_warehouse(warehouse, [line(1, order_date="2014-05-05"), line(2)]))
    append_order_lines(warehouse, line(3))
    with warehouse.transaction() as tx:
        updates_df = make_df(
            spark, SALES_ORDERS, [line(1, order_date="2017-05-05"), line(2)]
        )
        assert publish.upsert_and_refresh(tx, updates_df) == [2014, 2017]
    assert yearly_sales(warehouse) == {2016: 100, 2017: 100}


def test_publish_resumes_from_original_source_version(warehouse, tmp_path, monkeypatch):
    args = (
        seed_warehouse(warehouse, [line(1)]),
        str(tmp_path / "reports"),
        *YEAR,
        date(2018, 1, 1),
    )
    with crash_after_writing(monkeypatch, "top_customers"), pytest.raises(Crash):
        publish.publish_reports(*args)
    committed_tables = Warehouse(warehouse.spark, args[1]).snapshot().tables
    assert len(committed_tables) == 10 and "top_customers" not in committed_tables

    append_order_lines(warehouse, line(2))
    output = publish.publish_reports(*args)
    assert collect_rows(output.read("top_customers"), "total_sales") == [100]
    assert all(
        output.snapshot().tables[name] == table
        for name, table in committed_tables.items()
    )
    assert collect_rows(
        publish.publish_reports(*args).read("top_customers"), "total_sales"
    ) == [200]


def test_pipeline_resumes_after_last_completed_stage(spark, warehouse, monkeypatch):
    args = (
        warehouse,
        make_df(spark, ORDER_EXTRACT, [make_flat_record(1, discount="0.1")]),
        Campaign(),
        *YEAR,
        "first",
    )
    with crash_after_writing(monkeypatch, names.DASHBOARD), pytest.raises(Crash):
        extract_to_dashboard(*args)
    assert extract_to_dashboard(*args) == ["report"]
    assert extract_to_dashboard(*args) == []
    assert collect_rows(warehouse.read(names.SALES_REPORT), "avg_discount") == [
        D("0.15")
    ]


def test_report_snapshot_is_readable_after_transaction_ends(spark, warehouse):
    with warehouse.transaction():
        publish.snapshot_report(spark.range(3), "frozen_inside")
    assert spark.table("frozen_inside").count() == 3


def test_close_period_resumes_after_last_completed_stage(
    spark, warehouse, data_dir, tmp_path, monkeypatch
):
    folder = str(data_dir / "sf0.001")
    source_tables = open_tables(spark, folder)
    args = (
        warehouse.adopt(source_tables),
        source_tables,
        str(tmp_path / "reports"),
        *YEAR,
        date(2018, 1, 1),
        "january",
    )
    with crash_after_writing(monkeypatch, names.CONTROL_TOTALS, skip=2), pytest.raises(
        Crash
    ):
        close_period(*args)
    assert close_period(*args) == ["merged", "closed", "published"]
    assert close_period(*args) == []
    assert_matches_sql(
        warehouse.read(names.CONTROL_TOTALS).drop("run_id"),
        load_sql("close_period"),
        folder,
    )
    assert len(Warehouse(spark, args[2]).snapshot().tables) == 11


def test_export_is_atomic_and_round_trips_special_characters(
    spark, tmp_path, monkeypatch
):
    product_names = [' a,"b"\\', "x\r\ny\n\r", '"', "#ÿ\x00", "Łó😀"]
    products = [
        {"product_id": str(i), "product_name": name}
        for i, name in enumerate(product_names)
    ]
    star = make_star(
        spark,
        [line(i, product_id=str(i)) for i in range(len(product_names))],
        products=products,
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Location, "move_to", Mock(side_effect=Crash))
        export_sales_csv(star, str(tmp_path / "export"))
    assert not (tmp_path / "export").exists()

    assert collect_rows(export_sales_csv(star, str(tmp_path / "export"))) == [
        (4, "product_name")
    ]
    exported_df = read_csv_extract(spark, str(tmp_path / "export" / "records")).orderBy(
        "row_id"
    )
    assert collect_rows(exported_df, "product_name") == [*product_names[:-1], "?ó?"]


def test_export_detects_lossy_encoding_without_materializing_all_lines(
    spark, tmp_path, monkeypatch
):
    lines = [
        line(0, order_id="Ł"),
        line(1, customer_id="C2"),
        line(2, product_id="P2"),
        *map(line, range(3, 50)),
    ]
    regions = [
        {"region_id": 1, "region_name": "Süd"},
        {"region_id": 4, "region_name": "Łódź"},
    ]
    star = make_star(
        spark,
        lines,
        regions=regions,
        products=[{"product_id": "P2", "product_name": "€"}],
    )
    write_parquet = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(self, path):
        write_parquet(self, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    with simulate_large_tables(spark):
        lossy_df = export_sales_csv(star, str(tmp_path / "export"))
    assert sorted(collect_rows(lossy_df)) == [
        (0, "order_id"),
        (1, "region_name"),
        (2, "product_name"),
    ]
    assert max(row_counts) == 3
