"""Resumable end-to-end pipeline from flat files to the dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillbook.jobs import load, maintain, names, publish, setup
from tillbook.plans import reports
from tillbook.plans.discounts import Campaign
from tillbook.runtime.session import run_concurrently
from tillbook.sources.warehouse import Transaction, Warehouse


def extract_to_dashboard(
    warehouse: Warehouse,
    extract: DataFrame,
    campaign: Campaign,
    start: date,
    end: date,
    run_id: str,
) -> list[str]:
    """Reset the warehouse, load the extract, apply the campaign, and write the sales report and dashboard.

    Each stage commits atomically with its completion marker. Rerunning with the same `run_id`
    resumes after the last completed stage, so the campaign is never applied twice. Returns the names of
    the stages run by this call.
    """

    def write_reports(tx: Transaction) -> None:
        run_concurrently(
            tx.spark,
            lambda: tx.replace(
                names.SALES_REPORT, reports.sales_report_figures(tx.star(), start, end)
            ),
            lambda: publish.refresh_dashboard(tx),
        )

    stages = {
        "create": setup.create_tables,
        "load": lambda tx: load.load_files(tx, extract),
        "discount": lambda tx: maintain.adjust_discount(tx, campaign),
        "report": write_reports,
    }
    return [
        name
        for name, stage in stages.items()
        if warehouse.run_once(f"end_to_end/{run_id}/{name}", stage)
    ]
