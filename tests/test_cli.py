"""Tests that CLI commands run their jobs and report success or failure through the exit code."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.helpers import (
    collect_rows,
    line,
    make_flat_record,
    write_sample_tables,
    seed_warehouse,
    write_csv,
    write_rows,
)
from tillbook import Warehouse
from tillbook.cli import main
from tillbook.jobs import names
from tillbook.queries.catalog import discover_queries, load_sql
from tillbook.schema import SALES_ORDERS

pytestmark = pytest.mark.usefixtures("spark")

PERIOD = ("--start", "2016-01-01", "--end", "2016-12-31")


def tillbook(*args) -> int:
    return main([str(arg) for arg in args])


def test_csv_ingestion_to_sales_report(warehouse, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    write_csv(
        tmp_path / "in" / "good.csv",
        [make_flat_record(1), make_flat_record(2, order_date="1/1/2017")],
    )
    write_csv(tmp_path / "in" / "bad.csv", [make_flat_record(3, segment="Retail")])
    location = warehouse.location
    output_dir = tmp_path / "report"

    assert tillbook("create", location) == 0
    assert tillbook("load-csv", tmp_path / "in", location) == 0
    assert "bad.csv" in capsys.readouterr().out
    for _ in range(2):
        assert (
            tillbook("discount", location, "Technology,West,0.25", "--run-id", "spring")
            == 0
        )
    assert (
        tillbook(
            "query",
            "sales_report",
            location,
            "--param",
            "end=2017-01-01",
            "--output",
            output_dir,
        )
        == 0
    )
    (report,) = pq.read_table(output_dir).to_pylist()
    assert (report["total_orders"], str(report["avg_discount"])) == (2, "0.350")


def test_nightly_maintenance_and_publishing(
    spark, warehouse, data_dir, tmp_path, capsys
):
    input_dir = data_dir / "sf0.001"
    location = warehouse.location
    reports_dir = tmp_path / "reports"
    assert tillbook("import", input_dir, location) == 0
    assert (
        tillbook(
            "maintain",
            input_dir,
            location,
            "--run-id",
            "night",
            "--campaign",
            "Technology,West,0.05",
        )
        == 0
    )
    expected_sql = f"select {', '.join(SALES_ORDERS.columns)} from ({load_sql('maintain_warehouse')})"
    assert_matches_sql(warehouse.star().sales_orders, expected_sql, str(input_dir))

    for command in (
        ("apply", input_dir, location, "--table", "products", "--ops", "insert"),
        ("upsert", input_dir / "order_snapshot.parquet", location),
        ("load", input_dir / "order_extract.parquet", location, "--by-row", "--repair"),
        ("merge-accounts", input_dir / "order_extract.parquet", location),
        ("retract", input_dir / "order_extract.parquet", location, "no such file"),
        ("export-csv", location, tmp_path / "export"),
        ("undo", location, "--since", "2018-01-10T12:00"),
        ("compact", location, "sales_orders"),
        ("refresh", location, "--years", "2016", "2017"),
        ("check", location),
        ("cluster", location, tmp_path / "clustered"),
        ("publish", location, reports_dir, *PERIOD, "--as-of", "2018-01-01"),
        ("describe", location),
        ("show", reports_dir, "customer_rfm"),
    ):
        assert tillbook(*command) == 0
    stdout = capsys.readouterr().out
    assert names.DASHBOARD in stdout and "High Value" in stdout
    assert len(Warehouse(spark, str(reports_dir)).snapshot().tables) == 11


def test_end_to_end_and_backlog_load_write_same_order_lines(spark, data_dir, tmp_path):
    extract_path = data_dir / "sf0.001" / "order_extract.parquet"
    assert (
        tillbook(
            "end-to-end",
            extract_path,
            tmp_path / "a",
            "Technology,West,0",
            "--run-id",
            "first",
            *PERIOD,
        )
        == 0
    )
    assert tillbook("load-backlog", extract_path, tmp_path / "b") == 0
    end_to_end_rows, backlog_rows = (
        Warehouse(spark, str(tmp_path / name)).star().sales_orders.collect()
        for name in "ab"
    )
    assert end_to_end_rows and sorted(end_to_end_rows) == sorted(backlog_rows)


def test_sql_command_is_read_only(warehouse, capsys):
    location = seed_warehouse(warehouse, [line(1)]).location
    assert (
        tillbook(
            "sql",
            location,
            "select product_name from sales_orders join products using (product_id);",
        )
        == 0
    )
    assert "Handset" in capsys.readouterr().out
    assert tillbook("sql", location, "insert into regions select * from regions") == 1
    assert (
        "PARSE_SYNTAX_ERROR" in capsys.readouterr().err
        and warehouse.star().regions.count() == 2
    )


def test_stream_processes_available_files_and_stops(warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    for i in range(2):
        write_rows(
            str(tmp_path / "inbox" / f"{i}.parquet"),
            SALES_ORDERS,
            [line(i, order_id="O")],
        )
    assert tillbook("create", warehouse.location) == 0
    assert (
        tillbook(
            "stream",
            "customer-rfm",
            tmp_path / "inbox",
            warehouse.location,
            "--files-per-batch",
            1,
        )
        == 0
    )
    assert collect_rows(
        warehouse.read(names.CUSTOMER_ACTIVITY), "frequency", "sales"
    ) == [(1, 200)]


def test_failed_commands_exit_with_code_one_and_print_error(spark, tmp_path, capsys):
    invalid_dir = write_sample_tables(spark, sales_orders=[line(1, customer_id="C9")])
    for command, expected_error in {
        ("check", invalid_dir): "break the declared rules: 1",
        ("import", invalid_dir, tmp_path / "new"): "break the declared rules: 1",
        ("refresh", tmp_path / "new"): "no warehouse at",
        ("query", "top_customers", tmp_path / "new"): "Path does not exist",
        (
            "query",
            "top_customers",
            invalid_dir,
            "--param",
            "count=3",
        ): "no parameter 'count'",
        (
            "query",
            "top_customers",
            invalid_dir,
            "--param",
            "n=many",
        ): "must be of type int",
    }.items():
        assert tillbook(*command) == 1
        assert expected_error in capsys.readouterr().err


def test_malformed_campaign_raises_usage_error(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        tillbook("discount", tmp_path, "Technology,West,five", "--run-id", "spring")


def test_list_prints_every_query_with_description(capsys):
    assert tillbook("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(discover_queries())
