"""Materialize reports so that readers get stable results without querying the base tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import is_ordered_in_years
from tillbook.jobs import names
from tillbook.jobs.maintain import upsert_snapshot
from tillbook.plans import reports, sketches
from tillbook.plans.analysis import get_standard_report_builders
from tillbook.runtime.scratch import materialize, session_scratch, temporary_scratch
from tillbook.runtime.session import run_concurrently
from tillbook.schema import Star
from tillbook.sources.warehouse import Transaction, Warehouse

_REPORT_EDITION = "report_edition"


def snapshot_report(
    report: DataFrame, name: str, keep_existing: bool = False
) -> DataFrame:
    """Materialize a report as the temporary view `name`, and return the view's contents.

    The view is unaffected by later changes to the base tables and outlives any enclosing transaction.
    With `keep_existing`, an existing snapshot of that name is reused and `report` is not computed.
    """
    spark = report.sparkSession
    if not (
        keep_existing
        and spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).isTemporary
    ):
        with session_scratch():
            materialize(report).createOrReplaceTempView(name)
    return spark.table(name)


def generate_sales_report(
    star: Star,
    start: date,
    end: date,
    name: str = "current_sales_report",
    keep_existing: bool = False,
) -> DataFrame:
    """Snapshot the sales report for a date range as a temporary view, and return it sorted by sales descending."""
    snapshot = snapshot_report(
        reports.sales_report_figures(star, start, end), name, keep_existing
    )
    return snapshot.orderBy(F.desc_nulls_first("total_sales"))


def refresh_dashboard(tx: Transaction, years: Collection[int] | None = None) -> None:
    """Recompute the dashboard from the current tables. With `years`, stored rows for other years are preserved."""
    star = tx.star()
    if years is None or names.DASHBOARD not in tx.tables:
        tx.replace(names.DASHBOARD, reports.round_kpis(reports.aggregate_kpis(star)))
    elif years:
        unchanged = tx.read(names.DASHBOARD).filter(~F.col("year").isin(*years))
        recomputed = reports.round_kpis(
            reports.aggregate_kpis(
                star, star.lines_covering(years).filter(is_ordered_in_years(years))
            )
        )
        tx.replace(names.DASHBOARD, unchanged.unionByName(recomputed))


def upsert_and_refresh(tx: Transaction, snapshot: DataFrame) -> list[int]:
    """Upsert a newer export, refresh the dashboard for the changed lines' old and new years, and return those years."""
    changed = upsert_snapshot(tx, snapshot).filter("action != 'refused'")
    affected_years = changed.selectExpr(
        "explode(array(year(order_date), year(before.order_date))) as year"
    )
    years = sorted(row.year for row in affected_years.dropna().distinct().collect())
    refresh_dashboard(tx, years)
    return years


def store_kpi_summaries(tx: Transaction) -> None:
    """Store the mergeable summaries that `roll_up_summaries` aggregates to each level of the dashboard."""
    tx.replace(names.KPI_SUMMARIES, sketches.build_kpi_summaries(tx.star()))


def publish_reports(
    source: Warehouse, output_folder: str, start: date, end: date, as_of: date
) -> Warehouse:
    """Compute the standard reports from one version of `source` and store each under its name.

    Each report becomes visible as soon as it is complete. If the last run with these arguments was
    interrupted, only the missing reports are built, from the same source version. Otherwise a new
    edition begins, and its first commit drops the previous edition's reports, so the output
    never mixes two versions of the warehouse.
    """
    output = Warehouse(source.spark, output_folder)
    arguments = [str(value) for value in (source.location, start, end, as_of)]
    edition = output.snapshot().marks.get(_REPORT_EDITION)
    if not edition or edition["arguments"] != arguments or not edition["missing"]:
        edition = {"arguments": arguments, "source_version": source.snapshot().version}
    builders = get_standard_report_builders(
        source.star(edition["source_version"]), start, end, as_of
    )
    missing = set(edition.get("missing", builders))
    commit_lock = Lock()

    def publish(name: str) -> None:
        written = output.write(name, builders[name]())
        with commit_lock:
            with output.transaction() as tx:
                for stale_report in missing:
                    tx.drop(stale_report)
                tx.tables[name] = written
                tx.marks[_REPORT_EDITION] = edition | {
                    "missing": sorted(missing - {name})
                }
            missing.remove(name)

    with temporary_scratch(source.spark):
        run_concurrently(
            source.spark,
            *[partial(publish, name) for name in builders if name in missing],
        )
    return output
