"""Period close: ingest all pending data into the warehouse, recording control totals between stages."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import functions as F

from tillbook.jobs import load, maintain, names, publish
from tillbook.plans.quality import control_totals
from tillbook.runtime.session import run_concurrently
from tillbook.schema import (
    CUSTOMERS,
    ORDER_EXTRACT,
    ORDER_SNAPSHOT,
    PRODUCTS,
    CHANGE_TABLES,
    SALES_ORDERS,
    Table,
)
from tillbook.sources.warehouse import Snapshot, Transaction, Warehouse


def close_period(
    warehouse: Warehouse,
    pending: Snapshot,
    reports_folder: str,
    start: date,
    end: date,
    as_of: date,
    run_id: str,
) -> list[str]:
    """Ingest the extract, order snapshot and change requests in `pending`, then publish the standard reports.

    Customers and products are inserted before, and deleted after, the order lines that may reference them.
    Each stage commits atomically with its `control_totals` rows and completion marker, so
    rerunning with the same `run_id` resumes after the last completed stage. Returns the names of
    the stages run by this call.
    """

    def apply_pending(tx: Transaction, table: Table, *ops: str) -> None:
        maintain.apply_requests(
            tx, table, pending.rows(CHANGE_TABLES[table]), ops, by_op=True
        )

    def run_merge_stage(tx: Transaction) -> None:
        run_concurrently(
            tx.spark,
            partial(apply_pending, tx, CUSTOMERS, "insert", "update"),
            partial(apply_pending, tx, PRODUCTS, "insert"),
        )
        maintain.upsert_snapshot(tx, pending.rows(ORDER_SNAPSHOT))

    def run_close_stage(tx: Transaction) -> None:
        maintain.apply_requests(
            tx, SALES_ORDERS, pending.rows(CHANGE_TABLES[SALES_ORDERS])
        )
        run_concurrently(
            tx.spark,
            *(
                partial(apply_pending, tx, table, "delete")
                for table in (CUSTOMERS, PRODUCTS)
            ),
        )

    ingest_stages = {
        "opening": lambda tx: None,
        "loaded": lambda tx: load.load_valid_rows(tx, pending.rows(ORDER_EXTRACT)),
        "merged": run_merge_stage,
        "closed": run_close_stage,
    }

    def run_with_control_totals(stage: str, tx: Transaction) -> None:
        ingest_stages[stage](tx)
        metadata_columns = F.lit(run_id).alias("run_id"), F.lit(stage).alias("stage")
        tx.append(
            names.CONTROL_TOTALS,
            control_totals(tx.star()).select(*metadata_columns, "*"),
        )

    stages = {stage: partial(run_with_control_totals, stage) for stage in ingest_stages}
    stages["published"] = lambda tx: publish.publish_reports(
        warehouse, reports_folder, start, end, as_of
    )
    return [
        stage
        for stage, job in stages.items()
        if warehouse.run_once(f"close_period/{run_id}/{stage}", job)
    ]
