"""Tests that loads are atomic, idempotent and resumable, and keep the first record for each key."""

from __future__ import annotations

import pytest

from tests.helpers import (
    Crash,
    collect_by_key,
    dump_warehouse,
    crash_after_writing,
    make_df,
    collect_rows,
    line,
    make_flat_record,
    seed_warehouse,
    write_csv,
)
from tillbook.jobs import load, names
from tillbook.schema import ORDER_EXTRACT


def run(warehouse, job, records: list[dict]) -> None:
    with warehouse.transaction() as tx:
        job(tx, make_df(tx.spark, ORDER_EXTRACT, records))


def test_csv_folder_loads_into_star_schema(spark, tmp_path):
    (tmp_path / "in").mkdir()
    records = [
        make_flat_record(
            1,
            customer_name="Zoë Ames",
            postal_code="05672",
            product_name='Handset 6", black',
        ),
        make_flat_record(
            2, region_name="East", postal_code="84601", product_name="Renamed"
        ),
        make_flat_record(2, customer_id="C2", region_name="Central", order_id="lost"),
    ]
    write_csv(tmp_path / "in" / "orders.csv", records)
    star = load.load_csv_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).star()

    assert collect_by_key(star.regions, "region_id", "region_name") == {
        1: "West",
        2: "East",
        3: "Central",
    }
    assert collect_by_key(
        star.customers, "customer_id", "customer_name", "postal_code", "region_id"
    ) == {
        "C1": ("Zoë Ames", "05672", 1),
        "C2": ("Ada Ames", None, 3),
    }
    assert collect_rows(star.products, "product_name") == ['Handset 6", black']
    assert collect_by_key(star.sales_orders, "row_id", "order_id") == {1: "O1", 2: "O2"}


@pytest.mark.usefixtures("any_size")
def test_load_rejects_file_with_invalid_record_and_preserves_existing_rows(warehouse):
    valid_file_records = [
        make_flat_record(1, sales="5"),
        make_flat_record(2, customer_id="C9", region_name="North"),
    ]
    invalid_file_records = [
        make_flat_record(3, file_name="b.csv", region_name="South"),
        make_flat_record(4, file_name="b.csv", quantity="2.5"),
    ]
    run(
        seed_warehouse(warehouse, [line(1)]),
        load.load_files,
        valid_file_records + invalid_file_records,
    )

    assert collect_by_key(warehouse.star().sales_orders, "row_id", "sales") == {
        1: 100,
        2: 100,
    }
    assert collect_by_key(warehouse.star().regions, "region_id", "region_name") == {
        1: "West",
        4: "East",
        5: "North",
    }
    assert collect_rows(warehouse.read(names.REJECTED_FILES)) == [("b.csv", 1)]
    quarantined = collect_rows(
        warehouse.read(names.QUARANTINE), "quantity", "inline(faults)"
    )
    assert quarantined == [("2.5", "quantity", "unreadable")]


def test_row_level_load_reports_outcome_for_every_record(warehouse):
    records = [
        make_flat_record(1),
        make_flat_record(2, row_id="7", sales="x"),
        make_flat_record(3, row_id="7"),
        make_flat_record(4, row_id="007"),
    ]
    run(seed_warehouse(warehouse, [line(1)]), load.load_valid_rows, records)
    outcomes = collect_by_key(
        warehouse.read(names.LOAD_OUTCOMES), "record_no", "outcome"
    )
    assert outcomes == {
        1: "already_stored",
        2: "quarantined",
        3: "loaded",
        4: "repeated",
    }


@pytest.mark.parametrize("job", [load.load_files, load.load_valid_rows])
def test_load_is_idempotent(warehouse, job):
    records = [
        make_flat_record(1),
        make_flat_record(2, customer_id="C9"),
        make_flat_record(3, file_name="b.csv", order_date="soon"),
    ]
    run(warehouse, job, records)
    after_first_load = dump_warehouse(warehouse)
    run(warehouse, job, records)
    assert dump_warehouse(warehouse) == after_first_load


def test_quarantine_adds_only_new_violations_when_files_are_resent_or_added(
    spark, tmp_path
):
    def load_and_get_quarantined_sales(file_name: str, *sales: str) -> list:
        write_csv(
            tmp_path / "in" / file_name,
            [make_flat_record(1, sales=amount) for amount in sales],
        )
        warehouse = load.load_csv_folder(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return sorted(collect_rows(warehouse.read(names.QUARANTINE), "sales"))

    (tmp_path / "in").mkdir()
    assert load_and_get_quarantined_sales("b.csv", "x", "x") == ["x", "x"]
    assert load_and_get_quarantined_sales("b.csv", "y", "x") == ["x", "x", "y"]
    assert load_and_get_quarantined_sales("a.csv", "1", "2", "3") == ["x", "x", "y"]


def test_failed_load_leaves_warehouse_unchanged(warehouse, monkeypatch):
    before = dump_warehouse(seed_warehouse(warehouse, [line(1)]))
    with crash_after_writing(monkeypatch, "customers"), pytest.raises(Crash):
        run(
            warehouse,
            load.load_files,
            [
                make_flat_record(
                    2, customer_id="C9", product_id="P9", region_name="North"
                )
            ],
        )
    assert dump_warehouse(warehouse) == before


def test_backlog_resumes_after_crash_without_reloading_committed_files(
    spark, warehouse, monkeypatch
):
    records = [
        make_flat_record(1, file_name="z.csv"),
        make_flat_record(2, file_name="y.csv", row_id="9", sales="2"),
        make_flat_record(3, file_name="z.csv", row_id="9", sales="3"),
        make_flat_record(4, file_name="x.csv", segment="Retail"),
        make_flat_record(5, file_name="y.csv", customer_id="C2"),
    ]
    with crash_after_writing(monkeypatch, names.LOAD_MANIFEST, skip=1), pytest.raises(
        Crash
    ):
        load.load_backlog(
            warehouse, make_df(spark, ORDER_EXTRACT, records), files_per_commit=1
        )
    assert collect_by_key(warehouse.star().sales_orders, "row_id", "sales") == {
        1: 100,
        9: 3,
    }

    load.load_backlog(
        warehouse,
        make_df(
            spark, ORDER_EXTRACT, [*records, make_flat_record(6, file_name="z.csv")]
        ),
    )
    assert collect_by_key(warehouse.star().sales_orders, "row_id", "sales") == {
        1: 100,
        9: 3,
        5: 100,
    }
    assert collect_rows(warehouse.read(names.LOAD_MANIFEST).orderBy("file_name")) == [
        ("x.csv", "refused", 1, 1, 0, 0, 0, 0),
        ("y.csv", "loaded", 2, 0, 1, 1, 0, 0),
        ("z.csv", "loaded", 2, 0, 2, 1, 1, 1),
    ]
