"""CLI command implementations. The docstrings are used as the commands' help text."""

from __future__ import annotations

import inspect
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs import (
    closing,
    corrections,
    end_to_end,
    layout,
    load,
    maintain,
    names,
    publish,
    setup,
)
from tillbook.jobs.export import export_sales_csv
from tillbook.plans.affinity import customer_identity_groups
from tillbook.plans.constraints import check_star
from tillbook.plans.discounts import Campaign
from tillbook.plans.records import cast_extract
from tillbook.plans.repairs import repair_extract
from tillbook.queries.catalog import discover_queries
from tillbook.runtime.files import read_parquet
from tillbook.runtime.scratch import materialize, temporary_scratch
from tillbook.schema import (
    CUSTOMERS,
    ORDER_CHANGES,
    ORDER_EXTRACT,
    PRODUCTS,
    CHANGE_TABLES,
    SALES_ORDERS,
    TABLES,
)
from tillbook.sources.tables import open_tables, read_star, read_table
from tillbook.sources.warehouse import Transaction, Warehouse
from tillbook.streaming import feeds, ingest, metrics
from tillbook.streaming.runner import read_inbox

# Maps each streaming job name to its entry point and the table that defines its input schema.
STREAM_JOBS = {
    "load-extract": (ingest.stream_load_extract, ORDER_EXTRACT),
    "apply-changes": (ingest.stream_apply_changes, ORDER_CHANGES),
    "audit-log": (ingest.stream_audit_log, ORDER_CHANGES),
    "kpi-dashboard": (metrics.stream_kpi_dashboard, SALES_ORDERS),
    "monthly-sales": (metrics.stream_monthly_sales, SALES_ORDERS),
    "customer-rfm": (metrics.stream_customer_rfm, SALES_ORDERS),
    "change-activity": (metrics.stream_change_activity, ORDER_CHANGES),
}

# String parsers for query parameters, keyed by type name.
_PARAMETER_TYPES = {
    "str": str,
    "int": int,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Campaign": Campaign.parse,
}
_MAX_DISPLAY_ROWS = 50


class CommandError(Exception):
    """An expected command failure that is reported without a stack trace."""


def create(spark: SparkSession, location: str) -> None:
    """Reset a warehouse to five empty tables. Earlier versions remain readable."""
    with Warehouse(spark, location).transaction() as tx:
        setup.create_tables(tx)


def import_tables(spark: SparkSession, folder: str, location: str) -> None:
    """Import five existing tables into a warehouse, provided they satisfy all constraints."""
    with temporary_scratch(spark):
        _fail_on_violations(
            setup.write_star(read_star(spark, folder), Warehouse(spark, location))
        )


def load_csv(spark: SparkSession, csv_folder: str, location: str) -> None:
    """Load each raw CSV file atomically and list the rejected files."""
    _write_or_show(
        load.load_csv_folder(spark, csv_folder, location).read(names.REJECTED_FILES)
    )


def load_extract(
    spark: SparkSession, extract: str, location: str, by_row: bool, repair: bool
) -> None:
    """Load flat order records, skipping existing keys. Invalid records go to the `quarantine` table."""
    load_fn = load.load_valid_rows if by_row else load.load_files
    records = read_parquet(spark, ORDER_EXTRACT.ddl, extract)
    with Warehouse(spark, location).transaction() as tx:
        load_fn(tx, repair_extract(records) if repair else records)


def load_backlog(
    spark: SparkSession, extract: str, location: str, files_per_commit: int
) -> None:
    """Load a large backlog in batches. Rerun after an interruption to resume from the last commit."""
    load.load_backlog(
        Warehouse(spark, location),
        read_parquet(spark, ORDER_EXTRACT.ddl, extract),
        files_per_commit,
    )


def apply_requests(
    spark: SparkSession, folder: str, location: str, table: str, ops: Sequence[str]
) -> None:
    """Apply one table's change requests in submission order and record their outcomes in `request_log`."""
    with Warehouse.existing(spark, location).transaction() as tx:
        maintain.apply_requests(
            tx,
            TABLES[table],
            read_table(spark, folder, CHANGE_TABLES[TABLES[table]].name),
            ops,
        )


def run_maintenance(
    spark: SparkSession,
    folder: str,
    location: str,
    run_id: str,
    campaign: Campaign | None,
) -> None:
    """Apply all pending inserts, updates, an optional campaign and all deletes in one transaction."""
    requests = [
        read_table(spark, folder, CHANGE_TABLES[table].name)
        for table in (CUSTOMERS, PRODUCTS, SALES_ORDERS)
    ]
    maintain.maintain_warehouse(
        Warehouse.existing(spark, location), *requests, campaign=campaign, run_id=run_id
    )


def discount(
    spark: SparkSession, location: str, campaign: Campaign, run_id: str
) -> None:
    """Add a discount to all order lines for one product category and customer region."""

    def apply_campaign(tx: Transaction) -> None:
        if not maintain.adjust_discount(tx, campaign):
            raise CommandError(
                "the campaign would push a discount out of range, so no line was changed"
            )

    Warehouse.existing(spark, location).run_once(f"discount/{run_id}", apply_campaign)


def upsert(spark: SparkSession, export: str, location: str) -> None:
    """Upsert a newer export into the order lines and refresh the dashboard for the affected years."""
    with Warehouse.existing(spark, location).transaction() as tx:
        publish.upsert_and_refresh(tx, read_parquet(spark, SALES_ORDERS.ddl, export))


def undo(spark: SparkSession, location: str, since: datetime) -> None:
    """Revert the sales changes logged since a timestamp. The reversal is also audited."""
    with Warehouse.existing(spark, location).transaction() as tx:
        corrections.revert_sales_changes(tx, since)


def merge_accounts(spark: SparkSession, extract: str, location: str) -> None:
    """Merge duplicate customer accounts, matched by name and postal code in an extract."""
    records = cast_extract(read_parquet(spark, ORDER_EXTRACT.ddl, extract))
    with Warehouse.existing(spark, location).transaction() as tx:
        corrections.merge_accounts(tx, customer_identity_groups(records))


def retract(
    spark: SparkSession, extract: str, location: str, files: Sequence[str]
) -> None:
    """Retract files from a loaded extract as if they had never been loaded, and list the affected rows."""
    retracted_files = spark.range(1).select(
        F.explode(F.lit(list(files))).alias("file_name")
    )
    with Warehouse.existing(spark, location).transaction() as tx:
        retractions = corrections.retract_files(
            tx, read_parquet(spark, ORDER_EXTRACT.ddl, extract), retracted_files
        )
    _write_or_show(retractions)


def refresh(spark: SparkSession, location: str, years: Sequence[int] | None) -> None:
    """Refresh the `sales_kpi_dashboard` table from the current tables."""
    with Warehouse.existing(spark, location).transaction() as tx:
        publish.refresh_dashboard(tx, years)


def publish_reports(
    spark: SparkSession,
    location: str,
    destination: str,
    start: date,
    end: date,
    as_of: date,
) -> None:
    """Compute and write the eleven standard reports from a single warehouse snapshot."""
    publish.publish_reports(
        Warehouse.existing(spark, location), destination, start, end, as_of
    )


def run_end_to_end(
    spark: SparkSession,
    extract: str,
    location: str,
    campaign: Campaign,
    run_id: str,
    start: date,
    end: date,
) -> None:
    """Reset a warehouse, load an extract, apply a campaign, and write the report and dashboard."""
    records = read_parquet(spark, ORDER_EXTRACT.ddl, extract)
    end_to_end.extract_to_dashboard(
        Warehouse(spark, location), records, campaign, start, end, run_id
    )


def close_period(
    spark: SparkSession,
    folder: str,
    location: str,
    destination: str,
    run_id: str,
    start: date,
    end: date,
    as_of: date,
) -> None:
    """Ingest a folder's extract, export and change requests, publish the reports, and print the control totals."""
    warehouse = Warehouse.existing(spark, location)
    closing.close_period(
        warehouse, open_tables(spark, folder), destination, start, end, as_of, run_id
    )
    _write_or_show(
        warehouse.read(names.CONTROL_TOTALS)
        .filter(F.col("run_id") == run_id)
        .orderBy("year")
    )


def export_csv(spark: SparkSession, location: str, destination: str) -> None:
    """Export all order lines as flat Latin-1 CSV files and list the lines with unencodable characters."""
    _write_or_show(
        export_sales_csv(Warehouse.existing(spark, location).star(), destination)
    )


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    location: str,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    """Run a streaming job on files arriving in a folder, resuming from its last checkpoint."""
    start_stream, table = STREAM_JOBS[job]
    stream_df = read_inbox(spark, inbox, table, files_per_batch)
    start_stream(
        Warehouse.existing(spark, location), stream_df, every
    ).awaitTermination()


def stream_inserts(
    spark: SparkSession,
    inbox: str,
    location: str,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    """Stream customer, product and order line inserts, buffering order lines until their parent rows exist.

    The inbox contains the subfolders customer_changes, product_changes and order_changes.
    """
    streams = [
        read_inbox(spark, f"{inbox}/{table.name}", table, files_per_batch)
        for table in CHANGE_TABLES.values()
    ]
    feeds.stream_await_parents(
        Warehouse.existing(spark, location), *streams, every
    ).awaitTermination()


def cluster(spark: SparkSession, location: str, destination: str) -> None:
    """Write a clustered copy optimized for lookups by date, customer, product and region."""
    layout.ClusteredTables(spark, destination).write(
        Warehouse.existing(spark, location).star()
    )


def compact(spark: SparkSession, location: str, table: str) -> None:
    """Compact a table into evenly sized files sorted by key, merging in amendments from streaming jobs."""
    with Warehouse.existing(spark, location).transaction() as tx:
        layout.compact(tx, table)


def check(spark: SparkSession, folder: str, output: str | None) -> None:
    """Validate the five tables against all declared constraints and fail on any violation."""
    with temporary_scratch(spark):
        _fail_on_violations(materialize(check_star(read_star(spark, folder))), output)


def describe(spark: SparkSession, location: str, version: int | None) -> None:
    """List the warehouse tables with their columns and row counts."""
    snapshot = Warehouse.existing(spark, location).snapshot(version)
    column_count = sum(len(table.types) for table in snapshot.tables.values())
    setup.describe_tables(snapshot).orderBy("table_name", "position").show(
        column_count, truncate=False
    )


def show(
    spark: SparkSession,
    location: str,
    table: str,
    version: int | None,
    output: str | None,
) -> None:
    """Read a warehouse table or a published report."""
    _write_or_show(
        Warehouse.existing(spark, location).snapshot(version).read(table), output
    )


def sql(
    spark: SparkSession,
    location: str,
    statement: str,
    version: int | None,
    output: str | None,
) -> None:
    """Run an ad hoc Spark SQL query. Each warehouse table is registered as a view with the same name."""
    Warehouse.existing(spark, location).snapshot(version).create_views()
    # The parentheses restrict the statement to a query. An insert would write to files shared between versions.
    _write_or_show(spark.sql(f"({statement.rstrip().removesuffix(';')}\n)"), output)


def query(
    spark: SparkSession,
    name: str,
    folder: str,
    output: str | None,
    param: Sequence[tuple[str, str]],
) -> None:
    """Run a named query without modifying the input folder."""
    param_types = _get_query_parameters(name)
    query_kwargs = {}
    for key, raw_value in param:
        if key not in param_types:
            raise CommandError(
                f"{name} has no parameter {key!r}; it has {sorted(param_types)}"
            )
        try:
            query_kwargs[key] = _PARAMETER_TYPES[param_types[key]](raw_value)
        except ValueError as error:
            raise CommandError(
                f"{key} must be of type {param_types[key]}: {error}"
            ) from error
    with temporary_scratch(spark):
        _write_or_show(discover_queries()[name](spark, folder, **query_kwargs), output)


def list_queries() -> None:
    """List the named queries with their parameters and descriptions."""
    for name, query_fn in discover_queries().items():
        print(
            f"{name}({', '.join(_get_query_parameters(name))})\n    {inspect.getdoc(query_fn).splitlines()[0]}"
        )


def _get_query_parameters(name: str) -> dict[str, str]:
    """Map a query's parameters to their type names, excluding the leading session and folder."""
    parameters = list(inspect.signature(discover_queries()[name]).parameters.values())[
        2:
    ]
    return {
        parameter.name: parameter.annotation.removesuffix(" | None")
        for parameter in parameters
    }


def _fail_on_violations(violations: DataFrame, output: str | None = None) -> None:
    violation_count = violations.count()
    if violation_count:
        _write_or_show(violations, output)
        raise CommandError(f"rows that break the declared rules: {violation_count}")


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
