"""Commits are atomic, reports and changes prune year partitions, and adopted files are never modified."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows
from tests.helpers import (
    Crash,
    simulate_large_tables,
    collect_by_key,
    make_df,
    collect_rows,
    line,
    get_query_plan,
    make_flat_record,
    make_change_request,
    settings,
    make_star,
    write_sample_tables,
    seed_warehouse,
    write_rows,
)
from tillbook import Warehouse, read_star
from tillbook.jobs import load, maintain, publish, setup
from tillbook.jobs.statements import delete_rows, update_rows
from tillbook.plans.reports import sales_report
from tillbook.runtime.scratch import materialize, new_scratch_path, temporary_scratch
from tillbook.runtime.session import open_output_files
from tillbook.schema import ORDER_CHANGES, ORDER_EXTRACT, SALES_ORDERS, STAR_TABLES
from tillbook.sources.tables import open_tables
from tillbook.sources.warehouse import ConcurrentWriteError, UnknownTableError

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_writes_are_invisible_until_commit_and_old_versions_stay_readable(
    spark, warehouse
):
    for version in range(1, 6):
        with warehouse.transaction() as tx:
            tx.append("numbers", spark.range(1))
            assert (warehouse.snapshot().version, tx.read("numbers").count()) == (
                version - 1,
                version,
            )
    assert warehouse.snapshot(2).read("numbers").count() == 2
    assert (
        warehouse.snapshot().appended_since(warehouse.snapshot(2), "numbers").count()
        == 3
    )


def test_failed_transaction_rolls_back(spark, warehouse):
    with pytest.raises(Crash), warehouse.transaction() as tx:
        tx.append("numbers", spark.range(1))
        raise Crash
    with pytest.raises(UnknownTableError):
        warehouse.read("numbers")


def test_second_concurrent_commit_is_rejected(warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as slow_tx:
        with warehouse.transaction() as fast_tx:
            fast_tx.marks["writer"] = "fast"
        slow_tx.marks["writer"] = "slow"
    assert warehouse.snapshot().marks == {"writer": "fast"}


def test_append_rejects_column_type_change(spark, warehouse):
    with pytest.raises(TypeError), warehouse.transaction() as tx:
        tx.append("numbers", spark.range(1))
        tx.append("numbers", spark.sql("select 'one' as id"))


@pytest.fixture
def four_years(spark, tmp_path) -> Warehouse:
    """Return a warehouse with one order line per year from 2014 to 2017, using the year as the row ID."""
    warehouse = Warehouse(spark, str(tmp_path / "odd name [1] 100%"))
    records = [
        make_flat_record(year, order_date=f"6/1/{year}") for year in range(2014, 2018)
    ]
    with warehouse.transaction() as tx:
        load.load_files(tx, make_df(spark, ORDER_EXTRACT, records))
    return warehouse


def parse_partition_years(paths) -> set[int]:
    return set(map(int, re.findall(r"order_year=(\d+)", " ".join(paths))))


def test_report_and_refresh_prune_year_partitions(four_years, monkeypatch):
    assert parse_partition_years(
        sales_report(
            four_years.star(), date(2016, 1, 1), date(2016, 12, 31)
        ).inputFiles()
    ) == {2016}
    input_files, original_write = [], Warehouse.write

    def spy_write(self, name, rows):
        input_files.extend(rows.inputFiles())
        return original_write(self, name, rows)

    with four_years.transaction() as tx:
        publish.refresh_dashboard(tx)
        monkeypatch.setattr(Warehouse, "write", spy_write)
        publish.refresh_dashboard(tx, [2015])
    assert parse_partition_years(input_files) == {2015}


def test_changes_rewrite_only_affected_partitions(spark, four_years):
    move_requests = [
        make_change_request(1, "delete", row_id=2014),
        make_change_request(2, "insert") | line(2014, sales=1),
    ]
    changes = {
        2014: lambda tx: maintain.apply_requests(
            tx, SALES_ORDERS, make_df(spark, ORDER_CHANGES, move_requests)
        ),
        2015: lambda tx: maintain.upsert_snapshot(
            tx, make_df(spark, SALES_ORDERS, [line(2015, sales=2)])
        ),
        2017: lambda tx: update_rows(
            tx, SALES_ORDERS, "row_id = 2017", {"order_date": date(2013, 1, 1)}
        ),
        2016: lambda tx: delete_rows(tx, SALES_ORDERS, "row_id = 2016"),
    }
    for year, apply_change in changes.items():
        with four_years.transaction() as tx:
            apply_change(tx)
        paths_before, paths_after = (
            set(snapshot.tables[SALES_ORDERS.name].paths) for snapshot in (tx.base, tx)
        )
        assert parse_partition_years(paths_before - paths_after) == {year}
        assert all(re.search(r"/order_year=\d+$", path) for path in paths_after)
    actual = collect_by_key(
        four_years.star().sales_orders, "row_id", "year(order_date)", "sales"
    )
    assert actual == {2014: (2016, 1), 2015: (2016, 2), 2017: (2013, 100)}


def test_rewrite_writes_year_partitions_without_sorting(spark, warehouse, monkeypatch):
    lines = [
        line(row_id, order_date=f"{2014 + row_id % 3}-06-15") for row_id in range(9)
    ]
    original_write = DataFrameWriter.parquet
    write_calls = []

    def spy_write(self, path, **options):
        write_calls.append(
            (get_query_plan(self._df), int(spark.conf.get(MAX_FILE_WRITERS_KEY)))
        )
        original_write(self, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    with seed_warehouse(warehouse, lines).transaction() as tx:
        tx.rewrite(SALES_ORDERS.name, lambda df: df.filter("row_id != 4"))
    [(plan, max_file_writers)] = write_calls
    assert "Sort" not in plan and max_file_writers > 3
    assert tx.star().sales_orders.count() == 8


@pytest.mark.parametrize("years", [0, 3, 40])
def test_rewrite_preserves_nulls_and_duplicates_for_any_partition_count(
    spark, warehouse, years
):
    edge_cases = (
        [line(None), line(1, order_date=None), line(1, order_id=None)] if years else []
    )
    lines = [
        *edge_cases,
        *(line(-i, order_date=f"{1990 + i}-06-15") for i in range(years)),
    ] * 2
    with seed_warehouse(warehouse, lines).transaction() as tx:
        tx.rewrite(SALES_ORDERS.name, lambda df: df)
    assert_same_rows(
        tx.rows(SALES_ORDERS).collect(), tx.base.rows(SALES_ORDERS).collect()
    )
    assert collect_rows(
        tx.rows(SALES_ORDERS, [1991]).dropna(subset="order_date"), "row_id"
    ) == ([-1, -1] if years else [])


@pytest.mark.parametrize("store", ["append", "replace"])
def test_lines_are_sorted_by_row_id_and_rewrite_preserves_order(
    spark, warehouse, store
):
    lines = [
        line(row_id, order_date=f"{2014 + row_id % 2}-06-15")
        for row_id in (3, 4, 0, 5, 1, 2)
    ]
    with warehouse.transaction() as tx:
        getattr(tx, store)(SALES_ORDERS.name, make_df(spark, SALES_ORDERS, lines))
        tx.rewrite(SALES_ORDERS.name, lambda df: df.filter("row_id != 2"))
    partition_row_ids = [
        pq.read_table(path)["row_id"].to_pylist()
        for path in tx.tables[SALES_ORDERS.name].paths
    ]
    assert partition_row_ids == [[0, 4], [1, 3, 5]]


def test_open_output_files_restores_config_and_respects_session_override(spark):
    with pytest.raises(Crash), open_output_files(spark, 5):
        raise Crash
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
    with settings(spark, {MAX_FILE_WRITERS_KEY: "0"}):
        with open_output_files(spark, 5):
            assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
        assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) == "0"


def test_amendments_are_merged_on_read_and_compacted_on_next_write(
    spark, four_years, warehouse
):
    for sales in (1, 2):
        with four_years.transaction() as tx:
            keys_df = spark.range(2014, 2016).toDF("row_id")
            tx.amend(
                SALES_ORDERS.name,
                keys_df,
                make_df(spark, SALES_ORDERS, [line(2015, sales=sales)]),
            )
    assert tx.tables[SALES_ORDERS.name] == tx.base.tables[SALES_ORDERS.name]
    assert collect_rows(
        sales_report(tx.star(), date(2016, 1, 1), date(2016, 12, 31)), "total_sales"
    ) == [102]

    for target in (warehouse.adopt(four_years.snapshot()), four_years):
        with target.transaction() as tx:
            tx.append(
                SALES_ORDERS.name, make_df(spark, SALES_ORDERS, [line(2014, sales=3)])
            )
        assert collect_by_key(tx.star().sales_orders, "row_id", "sales") == {
            2014: 3,
            2015: 2,
            2016: 100,
            2017: 100,
        }
        assert "sales_orders_amendments" not in tx.tables


def test_reads_adopted_files_with_special_characters_in_names(
    spark, warehouse, tmp_path
):
    (tmp_path / "sales_orders.parquet").mkdir()
    for row_id, file_name in enumerate(["a b+c", "100% [é]", "plain"]):
        write_rows(
            str(tmp_path / "sales_orders.parquet" / file_name),
            SALES_ORDERS,
            [line(row_id), line(row_id + 10)],
        )
    with simulate_large_tables(spark), warehouse.adopt(
        open_tables(spark, str(tmp_path))
    ).transaction() as tx:
        delete_rows(tx, SALES_ORDERS, "row_id < 2")
    assert sorted(collect_rows(warehouse.star().sales_orders, "row_id")) == [
        2,
        10,
        11,
        12,
    ]


def test_reset_truncates_tables_drops_dashboard_and_preserves_adopted_files(
    spark, warehouse
):
    source_dir = write_sample_tables(spark, sales_orders=[line(1), line(2)])
    original_contents = {file: file.read_bytes() for file in Path(source_dir).iterdir()}
    with warehouse.adopt(open_tables(spark, source_dir)).transaction() as tx:
        delete_rows(tx, SALES_ORDERS, "row_id = 1")
        publish.refresh_dashboard(tx)
    with warehouse.transaction() as tx:
        setup.create_tables(tx)

    row_counts_df = (
        setup.describe_tables(warehouse.snapshot())
        .select("table_name", "row_count")
        .distinct()
    )
    assert collect_by_key(row_counts_df, "table_name", "row_count") == {
        table.name: 0 for table in STAR_TABLES
    }
    assert {
        file: file.read_bytes() for file in Path(source_dir).iterdir()
    } == original_contents


def test_tables_are_published_only_if_all_are_valid(spark, warehouse):
    violations_df = setup.write_star(
        make_star(spark, [line(1), line(2, customer_id="C9", ship_mode="Courier")]),
        warehouse,
    )
    assert collect_rows(violations_df, "row_key", "violations.rule") == [
        ("2", ["bad_ship_mode", "unknown_customer"])
    ]
    assert warehouse.snapshot().version == 0

    valid_star = make_star(spark, [line(1)])
    assert setup.write_star(valid_star, warehouse).isEmpty()
    for table in STAR_TABLES:
        assert (
            read_star(spark, str(warehouse.location))[table].collect()
            == valid_star[table].collect()
        )


def test_rejects_destination_that_is_also_an_input(spark, warehouse):
    with warehouse.transaction() as tx:
        lines_df = tx.replace(
            SALES_ORDERS.name, make_df(spark, SALES_ORDERS, [line(1)])
        )
    with pytest.raises(ValueError, match="is read from it"):
        setup.write_star(make_star(spark).replace(sales_orders=lines_df), warehouse)


def test_temporary_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        materialize(spark.range(3))
        scratch_dir = Path(new_scratch_path(spark)).parent
        assert scratch_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        ) and any(scratch_dir.iterdir())
    assert not scratch_dir.exists() and outer_df.count() == 3
