"""Readers for table folders, the input to the named queries. Tables are read with their declared schemas.

A table folder stores each table as `<name>.parquet`, either a single file or a folder of files. It may
also be a warehouse location, in which case the five star schema tables come from the latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import INBOUND_TABLES, TABLES, Star
from tillbook.sources.warehouse import Snapshot, StoredTable, Warehouse


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def open_tables(spark: SparkSession, folder: str) -> Snapshot:
    """Return a snapshot of all tables in a table folder. A table's files are not listed until it is read."""
    warehouse = Warehouse(spark, folder)
    latest = warehouse.snapshot()
    unversioned_tables = {
        table.name: StoredTable.of(
            table, table_path(str(warehouse.location), table.name)
        )
        for table in (INBOUND_TABLES if latest.version else TABLES.values())
    }
    return Snapshot(
        spark, latest.version, unversioned_tables | latest.tables, latest.marks
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a warehouse, inbound data or change request table from a table folder."""
    return open_tables(spark, folder).rows(TABLES[name])


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the five star schema tables from a table folder."""
    return open_tables(spark, folder).star()
