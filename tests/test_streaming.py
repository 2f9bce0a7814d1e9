"""Streaming jobs update their tables after each micro-batch, with exactly-once results across crashes and replays."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    collect_by_key,
    crash_after_commit,
    crash_after_writing,
    collect_rows,
    line,
    make_flat_record,
    make_change_request,
    seed_warehouse,
    write_rows,
)
from tillbook.jobs import names
from tillbook.jobs.statements import update_rows
from tillbook.schema import (
    CUSTOMERS,
    ORDER_CHANGES,
    ORDER_EXTRACT,
    PRODUCTS,
    CHANGE_TABLES,
    SALES_ORDERS,
    Table,
)
from tillbook.streaming import feeds, ingest, metrics
from tillbook.streaming.runner import read_inbox


class StreamHarness:
    """Writes input files for a streaming job and restarts the job for each one.

    On the second file, two crashes are injected before the successful run: one before the commit and one right after it.
    """

    def __init__(self, warehouse, inbox: Path, monkeypatch):
        self.warehouse = warehouse
        self.inbox = inbox
        self.monkeypatch = monkeypatch
        inbox.mkdir()

    def to(self, job, table: Table, output_table: str) -> StreamHarness:
        self.job, self.table, self.output = job, table, output_table
        return self

    def deliver(self, *rows: dict):
        """Write the rows to a new input file, run the job and return its output table."""
        file_index = len(list(self.inbox.iterdir()))
        write_rows(str(self.inbox / f"{file_index}.parquet"), self.table, rows)
        if file_index == 1:
            for crash in (
                crash_after_writing(self.monkeypatch, self.output),
                crash_after_commit(self.monkeypatch),
            ):
                with crash, pytest.raises(StreamingQueryException, match="Crash"):
                    self._run()
        self._run()
        return self.warehouse.read(self.output)

    def _run(self) -> None:
        self.job(
            self.warehouse,
            read_inbox(self.warehouse.spark, str(self.inbox), self.table),
        ).awaitTermination()


@pytest.fixture
def feed(warehouse, tmp_path, monkeypatch) -> StreamHarness:
    return StreamHarness(
        seed_warehouse(warehouse, [line(1)]), tmp_path / "inbox", monkeypatch
    )


def make_sales_update(change_id: int, row_id: int, sales: int) -> dict:
    return make_change_request(
        change_id, "update", row_id=row_id, sales=sales, set_columns=["sales"]
    )


def test_loads_flat_records_once_and_quarantines_invalid_ones(feed):
    feed.to(ingest.stream_load_extract, ORDER_EXTRACT, "sales_orders").deliver(
        make_flat_record(2, sales="2")
    )
    lines_df = feed.deliver(
        make_flat_record(3, row_id="2"),
        make_flat_record(4, sales="x"),
        make_flat_record(5, customer_id="C9", region_name="North"),
    )
    assert collect_by_key(lines_df, "row_id", "sales") == {1: 100, 2: 2, 5: 100}
    assert (
        collect_by_key(feed.warehouse.star().customers, "customer_id", "region_id")[
            "C9"
        ]
        == 5
    )
    assert collect_rows(feed.warehouse.read(names.QUARANTINE), "record_no") == [4]


def test_late_request_revises_outcomes_of_subsequent_requests(feed):
    feed.to(ingest.stream_apply_changes, ORDER_CHANGES, "sales_orders")
    first_batch = [
        make_sales_update(5, 2, 55),
        make_sales_update(6, 1, 66),
        make_change_request(7, "insert") | line(1, sales=77),
    ]
    assert collect_by_key(feed.deliver(*first_batch), "row_id", "sales") == {1: 66}
    late_batch = [
        make_change_request(1, "insert") | line(2),
        make_change_request(2, "delete", row_id=1),
        first_batch[1],
    ]
    assert collect_by_key(feed.deliver(*late_batch), "row_id", "sales") == {
        1: 77,
        2: 55,
    }


def test_audit_log_continues_across_batches(feed):
    feed.to(ingest.stream_audit_log, ORDER_CHANGES, "sales_audit_log").deliver(
        make_sales_update(1, 1, 5), make_sales_update(2, 1, 6)
    )
    audit_df = feed.deliver(
        make_sales_update(1, 1, 5),
        make_sales_update(3, 1, 6),
        make_sales_update(4, 1, 7),
    )
    assert collect_by_key(audit_df, "log_id", "old_sales", "new_sales") == {
        1: (100, 5),
        2: (5, 6),
        3: (6, 7),
    }


@pytest.mark.parametrize("job", [ingest.stream_apply_changes, ingest.stream_audit_log])
def test_batch_writes_only_affected_lines(feed, job):
    original_paths = (
        seed_warehouse(feed.warehouse, list(map(line, range(50))))
        .snapshot()
        .tables["sales_orders"]
        .paths
    )
    amendments_df = feed.to(job, ORDER_CHANGES, "sales_orders_amendments").deliver(
        make_sales_update(1, 7, 5)
    )
    assert collect_rows(amendments_df, "row_id") == [7]
    assert feed.warehouse.snapshot().tables["sales_orders"].paths == original_paths


def test_stream_preserves_external_updates(feed):
    feed.to(ingest.stream_apply_changes, ORDER_CHANGES, names.CHANGE_JOURNAL).deliver(
        make_sales_update(5, 1, 55)
    )
    with feed.warehouse.transaction() as tx:
        update_rows(tx, SALES_ORDERS, "row_id = 1", {"quantity": 3})
    stale_request = make_change_request(
        2, "update", row_id=1, quantity=9, set_columns=["quantity"]
    )
    journal_df = feed.deliver(
        make_sales_update(8, 1, 88), make_sales_update(5, 1, 55), stale_request
    )
    assert collect_rows(journal_df.filter("is_superseded"), "change_id") == [2]
    feed.deliver(make_sales_update(7, 1, 77))
    assert collect_rows(feed.warehouse.star().sales_orders, "sales", "quantity") == [
        (88, 3)
    ]


def test_line_stays_pending_until_customer_and_product_arrive(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_stream() -> None:
        streams = (
            read_inbox(spark, str(tmp_path / table.name), table)
            for table in CHANGE_TABLES.values()
        )
        feeds.stream_await_parents(warehouse, *streams).awaitTermination()

    def write_requests(table: Table, *rows: dict) -> None:
        write_rows(
            str(tmp_path / CHANGE_TABLES[table].name / f"{len(rows)}.parquet"),
            CHANGE_TABLES[table],
            rows,
        )

    for change_table in CHANGE_TABLES.values():
        (tmp_path / change_table.name).mkdir()
    seed_warehouse(warehouse)
    early_insert = make_change_request(1, "insert") | line(
        7, customer_id="C9", product_id="P9"
    )
    write_requests(SALES_ORDERS, early_insert)
    write_requests(
        PRODUCTS, make_change_request(5, "insert", product_id="P9", product_name="Lamp")
    )
    run_stream()
    assert (
        collect_rows(warehouse.read(names.PENDING_LINES), "row_id") == [7]
        and warehouse.star().sales_orders.isEmpty()
    )

    write_requests(
        SALES_ORDERS, early_insert, make_change_request(2, "insert") | line(7)
    )
    missing_name_insert = make_change_request(3, "insert", customer_id="C9")
    write_requests(
        CUSTOMERS,
        missing_name_insert,
        make_change_request(4, "insert", customer_id="C9", customer_name="Jo Dale"),
    )
    with crash_after_writing(monkeypatch, "sales_orders"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        run_stream()
    run_stream()
    outcomes_df = warehouse.read(names.INSERT_OUTCOMES)
    assert collect_by_key(
        outcomes_df, "change_id", "coalesce(reason, outcome)", "minute(ready_at)"
    ) == {
        1: ("inserted", 5),
        2: ("duplicate_key", None),
        3: ("missing_value", None),
        4: ("inserted", 4),
        5: ("inserted", 5),
    }
    assert (
        collect_rows(warehouse.star().sales_orders, "row_id") == [7]
        and warehouse.read(names.PENDING_LINES).isEmpty()
    )


def test_dashboard_counts_distinct_orders_and_customers_across_batches(feed):
    metric_columns = [
        "total_orders",
        "unique_customers",
        "total_sales",
        "avg_profit_margin_pct",
    ]
    feed.to(metrics.stream_kpi_dashboard, SALES_ORDERS, names.LIVE_DASHBOARD)
    first_df = feed.deliver(line(1), line(2, product_id="P3"), line(3, product_id="P2"))
    assert set(collect_by_key(first_df, "category", *metric_columns).values()) == {
        (1, 1, 100, 10)
    }
    second_df = feed.deliver(
        line(4, order_id="O1", profit=30), line(5, product_id="P3")
    )
    assert collect_by_key(second_df, "category", *metric_columns) == {
        "Technology": (1, 1, 200, 20),
        None: (2, 1, 200, 10),
        "Furniture": (1, 1, 100, 10),
    }


def test_late_line_updates_subsequent_running_totals(feed):
    feed.to(metrics.stream_monthly_sales, SALES_ORDERS, names.MONTHLY_SALES).deliver(
        line(1)
    )
    monthly_df = feed.deliver(line(2, order_date="2014-01-01", sales=50))
    assert collect_by_key(monthly_df, "year(month)", "running_total", "growth_pct") == {
        2014: (50, None),
        2016: (150, 100),
    }


def test_customer_activity_accumulates_across_batches(feed):
    feed.to(metrics.stream_customer_rfm, SALES_ORDERS, names.CUSTOMER_ACTIVITY)
    feed.deliver(line(1), line(2, customer_id="C2"))
    activity_df = feed.deliver(
        line(3, order_id="O1", order_date="2014-01-01"),
        line(4, order_date="2015-01-01"),
    )
    actual = collect_by_key(
        activity_df, "customer_id", "year(last_order_date)", "frequency", "sales"
    )
    assert actual == {"C1": (2016, 2, 300), "C2": (2016, 1, 100)}


def test_hourly_counts_ignore_duplicates_and_include_late_requests(feed):
    anonymous_request = make_change_request(1, "insert", changed_by=None)
    feed.to(
        metrics.stream_change_activity, ORDER_CHANGES, names.CHANGE_ACTIVITY
    ).deliver(anonymous_request, anonymous_request)
    counts_df = feed.deliver(
        anonymous_request,
        make_change_request(
            2, "delete", changed_by=None, received_at="2018-03-01 00:00:00"
        ),
    )
    assert collect_rows(
        counts_df, "requests", "inserts", "deletes", "late_requests"
    ) == [(2, 1, 1, 1)]


def test_running_stream_ingests_files_as_they_arrive(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    stream_df = read_inbox(spark, str(inbox), SALES_ORDERS)
    query = metrics.stream_kpi_dashboard(
        seed_warehouse(warehouse), stream_df, every="100 milliseconds"
    )
    try:
        for file_number in (1, 2, 3):
            write_rows(
                str(tmp_path / "draft"), SALES_ORDERS, [line(file_number, order_id="O")]
            )
            (tmp_path / "draft").rename(inbox / f"{file_number}.parquet")
            # Wait twice: the first call can return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_rows(
                warehouse.read(names.LIVE_DASHBOARD), "total_orders", "total_sales"
            ) == [(1, 100 * file_number)]
    finally:
        query.stop()
