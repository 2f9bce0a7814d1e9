"""Partitioning, clustering and compaction for data skipping, in place of database indexes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.lookup import lookup
from tillbook.operators.ranges import RangePartitioner
from tillbook.runtime.files import Location, read_parquet
from tillbook.runtime.scratch import materialize_if_large
from tillbook.runtime.session import run_concurrently
from tillbook.schema import CUSTOMERS, REGIONS, SALES_ORDERS, Star, Table
from tillbook.sources.warehouse import Transaction

_CURVE_BITS = 10
_COMPLETION_MARKER = "_COMPLETE"


class ClusteredTables:
    """A copy of the order lines, customers and regions under `location`, optimized for four access patterns.

    Order lines are partitioned by order year and Z-ordered by customer and product within each year.
    Each file covers a narrow range of both IDs, so Parquet statistics let a filter on either one skip most
    files. Customers are partitioned by region.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = Location(spark, location)

    def write(self, star: Star) -> ClusteredTables:
        """Write the tables to this location, which must be new. Lookups fail until all writes complete."""
        run_concurrently(
            self._spark,
            lambda: self._write_lines(star.sales_orders),
            lambda: self._write_sorted(
                CUSTOMERS, star.customers, ["region_id", "customer_id"]
            ),
            lambda: star.regions.write.parquet(str(self._location / REGIONS.name)),
        )
        (self._location / _COMPLETION_MARKER).publish_text("")
        return self

    def by_date(self, start: date, end: date) -> DataFrame:
        """Return the lines ordered between `start` and `end` inclusive, pruning partitions for other years."""
        pruned_df = self._lines().filter(
            F.col("order_year").between(start.year, end.year)
        )
        return pruned_df.filter(F.col("order_date").between(start, end)).drop(
            "order_year"
        )

    def by_customer(self, customer_id: str) -> DataFrame:
        return (
            self._lines().filter(F.col("customer_id") == customer_id).drop("order_year")
        )

    def by_product(self, product_id: str) -> DataFrame:
        return (
            self._lines().filter(F.col("product_id") == product_id).drop("order_year")
        )

    def by_region(self, region_name: str) -> DataFrame:
        """Return the order lines for a region's customers, scanning only that region's customer partition."""
        region_ids = (
            self._read(REGIONS)
            .filter(F.col("region_name") == region_name)
            .select("region_id")
            .collect()
        )
        customers = self._read(CUSTOMERS).filter(
            F.col("region_id").isin([row.region_id for row in region_ids])
        )
        lines = lookup(
            self._lines(),
            materialize_if_large(customers.select("customer_id")),
            "customer_id",
            "left_semi",
        )
        return lines.select(*SALES_ORDERS.columns)

    def _write_lines(self, lines: DataFrame) -> None:
        df, max_buckets = lines, 1 << _CURVE_BITS
        for bucket_col, key_col in {
            "_customer": "customer_id",
            "_product": "product_id",
        }.items():
            partitioner = RangePartitioner.of(lines, [F.col(key_col)], most=max_buckets)
            df = partitioner.number(df, bucket_col).withColumn(
                bucket_col, F.col(bucket_col) * (max_buckets // len(partitioner))
            )
        z_order_expr = " | ".join(
            f"shiftleft(_customer & {1 << bit}, {bit + 1}) | shiftleft(_product & {1 << bit}, {bit})"
            for bit in range(_CURVE_BITS)
        )
        df = df.selectExpr(
            *lines.columns,
            "year(order_date) as order_year",
            f"{z_order_expr} as _curve",
        )
        # Use row_id as the final sort key so that even a skewed customer/product pair can be split across files.
        self._write_sorted(
            SALES_ORDERS, df, ["order_year", "_curve", "order_date", "row_id"]
        )

    def _write_sorted(self, table: Table, df: DataFrame, sort_keys: list[str]) -> None:
        sorted_df = (
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("_curve")
        )
        sorted_df.write.partitionBy(sort_keys[0]).parquet(
            str(self._location / table.name)
        )

    def _lines(self) -> DataFrame:
        return self._read(SALES_ORDERS, "order_year int")

    def _read(self, table: Table, *partition_columns: str) -> DataFrame:
        if not (self._location / _COMPLETION_MARKER).exists():
            raise FileNotFoundError(f"no complete tables at {self._location}")
        return read_parquet(
            self._spark,
            ", ".join([table.ddl, *partition_columns]),
            str(self._location / table.name),
        )


def compact(tx: Transaction, table_name: str) -> None:
    """Compact a warehouse table and its amendments into evenly sized files sorted by its leading columns.

    Appends create many small files, and joins scatter keys across them. Sorting by key lets lookups skip most
    files using their statistics. Order lines are sorted by order year, then by key.
    """
    df = tx.read(table_name)
    sort_keys = (
        [F.year("order_date"), SALES_ORDERS.key]
        if table_name == SALES_ORDERS.name
        else df.columns[:2]
    )
    tx.replace(
        table_name, df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
