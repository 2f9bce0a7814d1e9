"""Tests that change requests match sequential execution and that nothing is applied or audited twice."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D
from random import Random

import pytest

from tests.helpers import (
    Crash,
    collect_by_key,
    dump_warehouse,
    crash_after_writing,
    make_df,
    collect_rows,
    line,
    make_change_request,
    seed_warehouse,
)
from tillbook.jobs import audit, maintain, names
from tillbook.plans.discounts import Campaign
from tillbook.schema import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ORDER_CHANGES,
    PRODUCT_CHANGES,
    SALES_ORDERS,
)


def random_requests(rng: Random, count: int) -> list[dict]:
    return [
        make_change_request(
            change_id, rng.choice(["insert", "update", "update", "delete"])
        )
        | line(
            rng.choice([1, 1, 1, 2, 3, 4, 5]),
            customer_id=rng.choice(["C1", "C2", None, "unknown"]),
            sales=rng.choice([None, 1, 2]),
            profit=rng.choice([None, 3, 4]),
            set_columns=rng.sample(["sales", "profit"], rng.randint(0, 2)),
        )
        for change_id in range(count)
    ]


def replay_sequentially(lines: list[dict], requests: list[dict]) -> tuple[dict, list]:
    """Apply requests in order and return the final (sales, profit) by row ID and the ordered audit entries."""
    table = {row["row_id"]: row for row in lines}
    audit_log = []
    for request in requests:
        key, old_row = request["row_id"], table.get(request["row_id"])
        if (
            request["op"] == "insert"
            and not old_row
            and request["customer_id"] != "unknown"
        ):
            table[key] = request
        elif request["op"] == "delete" and old_row:
            del table[key]
        elif request["op"] == "update" and old_row:
            new_row = table[key] = old_row | {
                column: request[column] for column in request["set_columns"]
            }
            if new_row["sales"] != old_row["sales"]:
                audit_log.append(
                    (
                        key,
                        old_row["sales"],
                        new_row["sales"],
                        old_row["profit"],
                        new_row["profit"],
                    )
                )
    return {key: (row["sales"], row["profit"]) for key, row in table.items()}, audit_log


@pytest.mark.usefixtures("any_size")
def test_overlapping_batches_apply_each_request_exactly_once_in_order(spark, warehouse):
    rng = Random(11)
    lines = [line(1), line(2), line(9)]
    requests = random_requests(rng, 200)
    seed_warehouse(warehouse, lines)
    for batch in (requests[:120], requests[80:] + requests[150:]):
        with warehouse.transaction() as tx:
            unordered_df = make_df(spark, ORDER_CHANGES, rng.sample(batch, len(batch)))
            maintain.apply_requests(tx, SALES_ORDERS, unordered_df)

    expected_amounts, expected_log = replay_sequentially(lines, requests)
    assert (
        collect_by_key(warehouse.star().sales_orders, "row_id", "sales", "profit")
        == expected_amounts
    )
    audit_columns = ["row_id", "old_sales", "new_sales", "old_profit", "new_profit"]
    assert collect_by_key(
        warehouse.star().sales_audit_log, "log_id", *audit_columns
    ) == dict(enumerate(expected_log, 1))


def test_rejected_requests_are_reported_with_reasons(spark, warehouse):
    requests_by_reason = {
        "missing_value": make_change_request(1, "insert", customer_id="C7"),
        "bad_segment": make_change_request(
            2, "insert", customer_id="C7", customer_name="N", segment="Retail"
        ),
        "unknown_region": make_change_request(
            3, "insert", customer_id="C7", customer_name="N", region_id=2
        ),
        "duplicate_key": make_change_request(
            4, "insert", customer_id="C1", customer_name="N"
        ),
        "too_long": make_change_request(5, "update", customer_id="C1", city="x" * 51),
        "not_found": make_change_request(6, "update", customer_id="C7"),
        "still_in_use": make_change_request(7, "delete", customer_id="C1"),
    }
    with seed_warehouse(warehouse, [line(1)]).transaction() as tx:
        maintain.apply_requests(
            tx,
            CUSTOMERS,
            make_df(spark, CUSTOMER_CHANGES, list(requests_by_reason.values())),
        )
    assert collect_rows(
        maintain.get_rejected_requests(warehouse.snapshot()).orderBy("change_id"),
        "outcome",
    ) == list(requests_by_reason)
    assert set(warehouse.star().customers.collect()) == set(
        warehouse.star(version=1).customers.collect()
    )


def test_order_lines_and_audit_entries_commit_atomically(spark, warehouse, monkeypatch):
    before = dump_warehouse(seed_warehouse(warehouse, [line(1)]))
    update_df = make_df(
        spark,
        ORDER_CHANGES,
        [make_change_request(1, "update", row_id=1, sales=5, set_columns=["sales"])],
    )
    with crash_after_writing(monkeypatch, "sales_audit_log"), pytest.raises(
        Crash
    ), warehouse.transaction() as tx:
        maintain.apply_requests(tx, SALES_ORDERS, update_df)
    assert dump_warehouse(warehouse) == before


@pytest.mark.usefixtures("any_size")
def test_campaign_updates_only_matching_lines_and_aborts_on_overflow(warehouse):
    unaffected_lines = [
        line(3, discount=None),
        line(4, customer_id="C2"),
        line(5, product_id="P2"),
        line(6, product_id=None),
    ]
    seed_warehouse(warehouse, [line(1), line(2, discount="99.94"), *unaffected_lines])
    for expected in (True, False):
        with warehouse.transaction() as tx:
            assert maintain.adjust_discount(tx, Campaign()) == expected
        discounts = collect_by_key(warehouse.star().sales_orders, "row_id", "discount")
        assert discounts == {1: D("0.05"), 2: D("99.99"), 3: None, 4: 0, 5: 0, 6: 0}


def test_maintenance_runs_in_phases_and_applies_discount_once_across_restarts(
    spark, warehouse, monkeypatch
):
    seed_warehouse(warehouse, [line(1), line(2, customer_id="C2")])
    customer_changes = [
        make_change_request(1, "delete", customer_id="C2"),
        make_change_request(9, "insert", customer_id="C7", customer_name="N"),
    ]
    order_changes = [
        make_change_request(
            2,
            "update",
            row_id=3,
            sales=5,
            discount="0.2",
            set_columns=["sales", "discount"],
        ),
        make_change_request(3, "insert") | line(3),
        make_change_request(4, "insert") | line(4, customer_id="C7"),
        make_change_request(5, "delete", row_id=2),
    ]
    pending_dfs = [
        make_df(spark, CUSTOMER_CHANGES, customer_changes),
        make_df(spark, PRODUCT_CHANGES, []),
    ]
    pending_dfs.append(make_df(spark, ORDER_CHANGES, order_changes))

    with crash_after_writing(monkeypatch, "sales_orders"), pytest.raises(Crash):
        maintain.maintain_warehouse(warehouse, *pending_dfs, Campaign(), "january")
    assert warehouse.snapshot().version == 1
    assert maintain.maintain_warehouse(warehouse, *pending_dfs, Campaign(), "january")
    assert not maintain.maintain_warehouse(
        warehouse, *pending_dfs, Campaign(), "january"
    )

    star = warehouse.star()
    assert collect_by_key(star.sales_orders, "row_id", "discount") == {
        1: D("0.05"),
        3: D("0.25"),
        4: 0,
    }
    assert set(collect_rows(star.customers, "customer_id")) == {"C1", "C3", "C7"}
    assert collect_rows(star.sales_audit_log, "row_id", "old_sales", "new_sales") == [
        (3, 100, 5)
    ]


def test_line_deleted_in_same_maintenance_run_can_still_block_campaign(
    spark, warehouse
):
    seed_warehouse(warehouse, [line(1), line(2)])
    order_changes = [
        make_change_request(1, "delete", row_id=2),
        make_change_request(
            2, "update", row_id=2, discount="99.99", set_columns=["discount"]
        ),
    ]
    empty_dfs = [
        make_df(spark, table, []) for table in (CUSTOMER_CHANGES, PRODUCT_CHANGES)
    ]
    maintain.maintain_warehouse(
        warehouse,
        *empty_dfs,
        make_df(spark, ORDER_CHANGES, order_changes),
        Campaign(),
        "january",
    )
    assert collect_by_key(warehouse.star().sales_orders, "row_id", "discount") == {1: 0}


def test_upsert_audits_changed_sales_and_rejects_orphan_rows(spark, warehouse):
    seed_warehouse(
        warehouse,
        [line(1), line(2), line(3), line(4)],
        sales_audit_log=[{"log_id": 40}],
    )
    export_rows = [
        line(1, sales=None),
        line(2, profit=0),
        line(3, sales=1, product_id="unknown"),
        line(5),
    ]
    changed_at = datetime(2018, 1, 1, 12)
    for _ in range(2):
        with warehouse.transaction() as tx:
            maintain.upsert_snapshot(
                tx, make_df(spark, SALES_ORDERS, export_rows), changed_at, "clerk"
            )

    star = warehouse.star()
    assert collect_by_key(star.sales_orders, "row_id", "sales") == {
        1: None,
        2: 100,
        3: 100,
        4: 100,
        5: 100,
    }
    assert collect_rows(star.sales_audit_log.filter("log_id != 40")) == [
        (41, 1, 100, None, 10, 10, changed_at, "clerk")
    ]
    assert collect_rows(warehouse.read(names.REJECTED_LINES), "row_id", "reason") == [
        (3, "unknown_product")
    ]


def test_audit_order_updates_is_idempotent(spark, warehouse):
    seed_warehouse(warehouse, [line(1)])
    updates = [
        make_change_request(
            change_id, "update", row_id=1, sales=change_id, set_columns=["sales"]
        )
        for change_id in (1, 2)
    ]
    for _ in range(2):
        with warehouse.transaction() as tx:
            audit.audit_order_updates(tx, make_df(spark, ORDER_CHANGES, updates))
    assert collect_by_key(
        warehouse.star().sales_audit_log, "log_id", "old_sales", "new_sales"
    ) == {1: (100, 1), 2: (1, 2)}


def test_snapshot_diff_is_audited_once_with_session_timestamp_and_user(
    spark, warehouse
):
    seed_warehouse(warehouse, [line(1), line(2)])
    updated_df = make_df(spark, SALES_ORDERS, [line(1, sales=1), line(2, sales=2)])
    assert [
        audit.audit_sales_changes(warehouse, updated_df, "nightly") for _ in range(2)
    ] == [True, False]
    first_entry, second_entry = collect_rows(
        warehouse.star().sales_audit_log, "changed_at", "changed_by"
    )
    assert first_entry == second_entry and all(first_entry)
