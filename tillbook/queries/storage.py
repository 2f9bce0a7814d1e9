"""Queries that write, publish and cluster warehouse tables and reports."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs import closing, end_to_end, export, names, publish, setup
from tillbook.jobs.layout import ClusteredTables
from tillbook.operators.keys import union_all, union_labelled
from tillbook.operators.lookup import flag_members
from tillbook.plans.records import cast_extract
from tillbook.plans.reports import DASHBOARD_KEYS
from tillbook.queries import defaults
from tillbook.queries.defaults import (
    AS_OF,
    REPORT_END,
    REPORT_START,
    get_or_create_warehouse,
    get_or_seed_warehouse,
)
from tillbook.runtime.scratch import new_scratch_path
from tillbook.runtime.session import run_concurrently
from tillbook.schema import (
    FLAT_FIELDS,
    ORDER_EXTRACT,
    ORDER_SNAPSHOT,
    SALES_ORDERS,
    STAR_TABLES,
    Star,
)
from tillbook.sources.csv_files import read_csv_extract
from tillbook.sources.tables import open_tables, read_star

# Column summed for each report's control total. Reports not listed here use `total_sales`.
_CONTROL_COLUMNS = {
    "monthly_running_total": "monthly_sales",
    "customer_rfm": "monetary",
    "above_average_lines": "sales",
    "profit_segments": "sales",
}


def read_table(
    spark: SparkSession, folder: str, name: str = SALES_ORDERS.name
) -> DataFrame:
    """Read a table as stored in a table folder or warehouse. Defaults to the order lines."""
    return open_tables(spark, folder).read(name)


def write_star(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Try to publish the star schema twice: as stored, and with the order snapshot as its fact table.

    Returns the input, invalid and written row counts for each candidate and table.
    """
    location = location or new_scratch_path(spark)
    source = open_tables(spark, folder)
    candidates = {
        "stored": source.star(),
        "snapshot": source.star().replace(sales_orders=source.rows(ORDER_SNAPSHOT)),
    }

    def write_and_count(candidate: str, star: Star) -> DataFrame:
        destination = get_or_create_warehouse(spark, f"{location}/{candidate}")
        count_dfs = [
            setup.write_star(star, destination).selectExpr(
                "table_name", "1L as bad_rows"
            )
        ]
        for column, tables in (
            ("rows_offered", star),
            ("rows_written", destination.snapshot().star()),
        ):
            count_dfs += [
                tables[t].selectExpr(
                    f"'{t.name}' as table_name", f"count(*) as {column}"
                )
                for t in STAR_TABLES
            ]
        return union_all(count_dfs).withColumn("candidate", F.lit(candidate))

    results = run_concurrently(
        spark,
        *(partial(write_and_count, name, star) for name, star in candidates.items()),
    )
    counts = (
        F.expr(f"coalesce(sum({name}), 0) as {name}")
        for name in ("rows_offered", "bad_rows", "rows_written")
    )
    return union_all(results).groupBy("candidate", "table_name").agg(*counts)


def write_clustered(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write clustered tables, then look up order lines by date, customer, product and region."""
    tables = ClusteredTables(spark, location or new_scratch_path(spark)).write(
        read_star(spark, folder)
    )
    lookup_results = {
        "date": tables.by_date(REPORT_START, REPORT_END),
        "customer": tables.by_customer(defaults.CUSTOMER_ID),
        "product": tables.by_product(defaults.PRODUCT_ID),
        "region": tables.by_region(defaults.CAMPAIGN.region),
    }
    output_columns = ["row_id", "order_date", "customer_id", "product_id", "sales"]
    return union_labelled("lookup", lookup_results).select("lookup", *output_columns)


def snapshot_report(
    spark: SparkSession, folder: str, year: int = REPORT_START.year
) -> DataFrame:
    """Snapshot a year's sales report, then request the next year's with and without `keep_existing`.

    Returns the results of all three calls, labelled by `call_no`.
    """
    star = read_star(spark, folder)

    def generate_report(report_year: int, keep_existing: bool = False) -> DataFrame:
        start = date(report_year, 1, 1)
        end = date(report_year, 12, 31)
        return publish.generate_sales_report(
            star, start, end, "yearly_report", keep_existing
        )

    return union_labelled(
        "call_no",
        {
            1: generate_report(year),
            2: generate_report(year + 1, keep_existing=True),
            3: generate_report(year + 1),
        },
    )


def refresh_kpis_incremental(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the dashboard, upsert the order snapshot, refresh only the affected years, and flag `changed` rows."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        publish.refresh_dashboard(tx)
    before_df = warehouse.read(names.DASHBOARD).selectExpr("struct(*) as before")
    with warehouse.transaction() as tx:
        publish.upsert_and_refresh(tx, open_tables(spark, folder).rows(ORDER_SNAPSHOT))
    after_df = warehouse.read(names.DASHBOARD)
    joined_df = after_df.join(
        before_df, F.struct(*after_df.columns) == F.col("before"), "left"
    )
    return joined_df.selectExpr(*after_df.columns, "before is null as changed")


def publish_reports(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    start: date = REPORT_START,
    end: date = REPORT_END,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the eleven standard reports and return each stored report's row count and control total."""
    output = publish.publish_reports(
        get_or_seed_warehouse(spark, folder),
        location or new_scratch_path(spark),
        start,
        end,
        as_of,
    )
    snapshot = output.snapshot()
    return union_all(
        snapshot.read(name).selectExpr(
            f"'{name}' as report_name",
            "count(*) as row_count",
            f"cast(sum({_CONTROL_COLUMNS.get(name, 'total_sales')}) as decimal(30,4)) as control_total",
        )
        for name in snapshot.tables
    )


def extract_to_dashboard(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    year: int = REPORT_START.year,
) -> DataFrame:
    """Build the dashboard from the flat extract and return it with the yearly report's average discounts."""
    warehouse = get_or_create_warehouse(spark, location)
    extract_df = open_tables(spark, folder).rows(ORDER_EXTRACT)
    end_to_end.extract_to_dashboard(
        warehouse,
        extract_df,
        defaults.CAMPAIGN,
        date(year, 1, 1),
        date(year, 12, 31),
        folder,
    )
    report_df = warehouse.read(names.SALES_REPORT).selectExpr(
        f"struct(region_name, category, {year} as year) as cell",
        "avg_discount as report_avg_discount",
    )
    return (
        warehouse.read(names.DASHBOARD)
        .join(report_df, F.struct(*DASHBOARD_KEYS) == F.col("cell"), "left")
        .drop("cell")
    )


def close_period(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    start: date = REPORT_START,
    end: date = REPORT_END,
    as_of: date = AS_OF,
) -> DataFrame:
    """Ingest the extract, snapshot and change requests, publish the reports, and return each stage's yearly totals."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    reports_path = str(warehouse.location / "reports")
    closing.close_period(
        warehouse,
        open_tables(spark, folder),
        reports_path,
        start,
        end,
        as_of,
        run_id=folder,
    )
    return (
        warehouse.read(names.CONTROL_TOTALS)
        .filter(F.col("run_id") == folder)
        .drop("run_id")
    )


def export_sales_csv(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Round-trip all order lines through flat Latin-1 CSV files, flagging rows that lost characters as `lossy`."""
    location = location or new_scratch_path(spark)
    star = read_star(spark, folder)
    lossy_df = export.export_sales_csv(star, location)
    records_df = cast_extract(read_csv_extract(spark, f"{location}/{export.RECORDS}"))
    flat_df = records_df.select(*(field.name for field in FLAT_FIELDS.values()))
    # `row_id` is the primary key, so there is no need to rescan the order lines for hot keys.
    return flag_members(flat_df, lossy_df, "row_id", "lossy", keys_from=lossy_df)
