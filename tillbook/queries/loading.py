"""Queries that ingest source files into warehouse tables, as individual steps and end-to-end loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs import load, names
from tillbook.operators import ordered
from tillbook.operators.keys import union_labelled
from tillbook.plans import normalize
from tillbook.plans.joins import with_attributes
from tillbook.plans.records import cast_extract
from tillbook.queries.defaults import get_or_create_warehouse, get_or_seed_warehouse
from tillbook.schema import PRODUCTS, REGIONS, SALES_ORDERS, Table
from tillbook.sources.csv_files import parse_records
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Transaction


def read_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw CSV records into one typed flat table in file order, flagging malformed records."""
    return cast_extract(parse_records(read_table(spark, folder, "csv_records"))).drop(
        "raw_text"
    )


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct combination of customer attributes in the extract, with its first occurrence."""
    return normalize.distinct_members(_read_typed_records(spark, folder))


def build_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the region dimension from the extract, assigning ids in order of first occurrence."""
    return normalize.build_new_regions(_read_typed_records(spark, folder)).drop(
        *normalize.LINEAGE_COLUMNS
    )


def extend_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return existing regions plus new ones from the extract, which get sequential ids and the default country."""
    existing = read_table(spark, folder, "regions")
    new_regions = normalize.build_new_regions(
        _read_typed_records(spark, folder), existing
    )
    return union_labelled("is_new", {False: existing, True: new_regions}).select(
        *existing.columns, "is_new"
    )


def lookup_region_id(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each extract record's region id by region name. The id is null for new regions."""
    records = _read_typed_records(spark, folder).select(
        "record_no", "customer_id", "region_name"
    )
    return normalize.lookup_region_id(records, read_table(spark, folder, "regions"))


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extract's distinct region names, filling the missing country with its schema default."""
    region_names = (
        _read_typed_records(spark, folder).select("region_name").dropna().distinct()
    )
    return normalize.apply_defaults(region_names, REGIONS).drop(REGIONS.key)


def assign_serial(spark: SparkSession, folder: str) -> DataFrame:
    """Replace unreliable source row ids with sequential ids in arrival order, continuing after the existing ids."""
    extract = read_table(spark, folder, "order_extract")
    records = extract.selectExpr("record_no", "file_name", "row_id as delivered_row_id")
    existing = read_table(spark, folder, "sales_orders")
    return ordered.assign_serial(
        records, "row_id", normalize.ARRIVAL_ORDER, after=existing
    )


def build_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension from each product's first record in the extract."""
    return normalize.new_products(_read_typed_records(spark, folder)).drop(
        *normalize.LINEAGE_COLUMNS
    )


def build_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension from the extract, using each customer's first address and its region id."""
    records = _read_typed_records(spark, folder)
    return normalize.new_customers(records, normalize.build_new_regions(records)).drop(
        *normalize.LINEAGE_COLUMNS
    )


def build_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build typed order lines from the extract, deduplicated by row id."""
    return normalize.new_order_lines(_read_typed_records(spark, folder)).drop(
        *normalize.LINEAGE_COLUMNS
    )


def insert_if_absent(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Insert products from the extract whose ids don't exist yet and return the product table."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        load.insert_if_absent(tx, PRODUCTS, _read_typed_records(spark, folder))
    return _read_with_new_flag(tx, PRODUCTS)


def load_star(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load raw CSV records into an empty warehouse, atomically per file, and return the order lines."""
    warehouse = get_or_create_warehouse(spark, location)
    with warehouse.transaction() as tx:
        load.load_csv_records(tx, read_table(spark, folder, "csv_records"))
    attributes = [
        "customer_name",
        "postal_code",
        "region_id",
        "region_name",
        "country",
        "product_name",
        "category",
    ]
    return with_attributes(warehouse.star(), attributes, "left")


def load_star_incremental(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Incrementally load the extract, atomically per file, and return both existing and new order lines."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        load.load_files(tx, read_table(spark, folder, "order_extract"))
    attributes = ["customer_name", "region_id", "region_name", "product_name"]
    return with_attributes(
        warehouse.star(), attributes, "left", _read_with_new_flag(tx, SALES_ORDERS)
    )


def load_with_quarantine(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load valid extract records, quarantine the rest, and return each record's outcome."""
    warehouse = get_or_seed_warehouse(spark, folder, location)
    with warehouse.transaction() as tx:
        load.load_valid_rows(tx, read_table(spark, folder, "order_extract"))
    return warehouse.read(names.LOAD_OUTCOMES).select(
        "record_no", "file_name", "outcome", "row_id", "bad_columns"
    )


def resume_load(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load half the extract files (at most one commit), resume from the stored manifest alone, and return it."""
    extract = read_table(spark, folder, "order_extract")
    midpoint = extract.agg(F.count_distinct("file_name")).first()[0] // 2
    first_run = get_or_create_warehouse(spark, location)
    load.load_backlog(
        first_run,
        extract,
        files_per_commit=min(max(midpoint, 1), load.FILES_PER_COMMIT),
        max_commits=1,
    )
    second_run = get_or_create_warehouse(spark, str(first_run.location))
    load.load_backlog(second_run, extract)
    return second_run.read(names.LOAD_MANIFEST)


def _read_typed_records(spark: SparkSession, folder: str) -> DataFrame:
    return cast_extract(read_table(spark, folder, "order_extract"))


def _read_with_new_flag(tx: Transaction, table: Table) -> DataFrame:
    """Read a table after a committed load, flagging the appended rows with `is_new`."""
    rows_by_flag = {
        False: tx.base.rows(table),
        True: tx.appended_since(tx.base, table.name),
    }
    return union_labelled("is_new", rows_by_flag).select(*table.columns, "is_new")
