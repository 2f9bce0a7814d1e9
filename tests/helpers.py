"""Helpers for building small test tables. All names, addresses and amounts in the tests are synthetic."""

from __future__ import annotations

import csv
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillbook.runtime.files import Location, read_parquet
from tillbook.runtime.scratch import new_scratch_path
from tillbook.runtime.session import SPLIT_ROWS_KEY
from tillbook.schema import FLAT_FIELDS, STAR_TABLES, Star, Table
from tillbook.sources.tables import open_tables, read_star, table_path
from tillbook.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(4,2)": pa.decimal128(4, 2),
    "array<string>": pa.list_(pa.string()),
}


def exhaustive(case: str):
    """Mark a test case that repeats a check on more data. Run it with `-m ""` or `-m exhaustive`."""
    return pytest.param(case, marks=pytest.mark.exhaustive)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def simulate_large_tables(spark: SparkSession, split_rows: int = 4):
    """Disable automatic broadcast joins and lower the split threshold so that even small groups count as skewed."""
    return settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", SPLIT_ROWS_KEY: str(split_rows)},
    )


def write_rows(path: str, table: Table, rows: list[dict]) -> None:
    """Write rows as Parquet. Omitted columns are null; decimals, dates and timestamps may be given as strings."""

    def cast_value(value, dtype: str):
        if value is not None and dtype.startswith("decimal"):
            return Decimal(str(value))
        if isinstance(value, str) and dtype in ("date", "timestamp_ntz"):
            return (date if dtype == "date" else datetime).fromisoformat(value)
        return value

    columns = {
        field.name: pa.array(
            [cast_value(row.get(field.name), field.type) for row in rows],
            _ARROW_TYPES[field.type],
        )
        for field in table.fields
    }
    pq.write_table(pa.table(columns), path)


def write_csv(
    path: Path,
    records: list[dict],
    header: Iterable[str] = FLAT_FIELDS,
    line_sep: str = "\r\n",
) -> None:
    """Write flat records as a Latin-1 CSV file. Unknown header columns are filled with placeholder text."""
    with open(path, "w", encoding="latin-1", newline="") as file:
        writer = csv.writer(file, lineterminator=line_sep)
        writer.writerow(header)
        for row in records:
            writer.writerow(
                row.get(FLAT_FIELDS[col].name) if col in FLAT_FIELDS else "a, b"
                for col in header
            )


def make_temp_dir(spark: SparkSession) -> str:
    temp_dir = new_scratch_path(spark)
    Location(spark, temp_dir).make_folder()
    return temp_dir


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    path = table_path(make_temp_dir(spark), table.name)
    write_rows(path, table, rows)
    return read_parquet(spark, table.ddl, path)


def line(row_id: int | None, **values) -> dict:
    """Build an order line, defaulting to customer C1, product P1 and an order id derived from `row_id`."""
    defaults = {
        "order_id": f"O{row_id}",
        "order_date": "2016-06-15",
        "customer_id": "C1",
        "product_id": "P1",
    }
    return {
        "row_id": row_id,
        **defaults,
        "sales": 100,
        "quantity": 1,
        "discount": 0,
        "profit": 10,
    } | values


def make_change_request(change_id: int, op: str, **values) -> dict:
    """Build a change request whose `changed_at` and `received_at` default to `change_id` minutes past midnight."""
    timestamp = datetime(2018, 1, 1, change_id // 60 % 24, change_id % 60)
    defaults = {
        "changed_at": timestamp,
        "received_at": timestamp,
        "changed_by": "clerk",
    }
    return {"change_id": change_id, "op": op} | defaults | values


def make_flat_record(record_no: int, **values) -> dict:
    """Build a valid flat record whose `row_id` defaults to `record_no`."""
    defaults = {
        "file_name": "a.csv",
        "row_id": str(record_no),
        "order_id": f"O{record_no}",
        "order_date": "6/15/2016",
        "customer_id": "C1",
        "customer_name": "Ada Ames",
        "region_name": "West",
        "product_id": "P1",
        "product_name": "Handset",
        "category": "Technology",
        "sales": "100",
        "discount": "0.1",
    }
    return {"record_no": record_no} | defaults | values


def write_sample_tables(spark: SparkSession, **tables: list[dict]) -> str:
    """Write a table directory, defaulting to two regions, three customers, three products and no order lines."""
    defaults = {
        "regions": [
            {"region_id": 1, "region_name": "West", "country": "United States"},
            {"region_id": 4, "region_name": "East"},
        ],
        "customers": [
            {
                "customer_id": "C1",
                "customer_name": "Ada Ames",
                "city": "Reno",
                "state": "Nevada",
                "region_id": 1,
            },
            {
                "customer_id": "C2",
                "customer_name": "Kim Bell",
                "segment": "Corporate",
                "region_id": 4,
            },
            {"customer_id": "C3", "customer_name": "Lee Cruz"},
        ],
        "products": [
            {
                "product_id": "P1",
                "product_name": "Handset",
                "category": "Technology",
                "sub_category": "Phones",
            },
            {
                "product_id": "P2",
                "product_name": "Stool",
                "category": "Furniture",
                "sub_category": "Chairs",
            },
            {"product_id": "P3", "product_name": "Oddment"},
        ],
    }
    table_dir = make_temp_dir(spark)
    for table in STAR_TABLES:
        write_rows(
            table_path(table_dir, table.name),
            table,
            (defaults | tables).get(table.name, []),
        )
    return table_dir


def make_star(
    spark: SparkSession, lines: list[dict] = (), **tables: list[dict]
) -> Star:
    return read_star(spark, write_sample_tables(spark, sales_orders=lines, **tables))


def seed_warehouse(
    warehouse: Warehouse, lines: list[dict] = (), **tables: list[dict]
) -> Warehouse:
    return warehouse.adopt(
        open_tables(
            warehouse.spark,
            write_sample_tables(warehouse.spark, sales_orders=lines, **tables),
        )
    )


def collect_rows(df: DataFrame, *columns: str) -> list:
    """Collect rows in result order as tuples, or as scalars if there is only one column."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect `columns` into a dict indexed by `key`, which must be unique."""
    rows = df.selectExpr(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def dump_warehouse(warehouse: Warehouse) -> dict[str, list[str]]:
    """Return the sorted row reprs of every table in the current snapshot."""
    snapshot = warehouse.snapshot()
    return {
        name: sorted(map(repr, snapshot.read(name).collect()))
        for name in snapshot.tables
    }


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the `explain` output as a string. Calls the JVM directly because capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written by its plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


class Crash(RuntimeError):
    """Simulated job failure."""


@contextmanager
def crash_after_writing(monkeypatch, table_name: str, skip: int = 0):
    """Raise `Crash` after files are written for the table or its amendments. The first `skip` such writes succeed."""
    original_write = Warehouse.write
    matching_writes = []

    def write_then_crash(self, name, df):
        result = original_write(self, name, df)
        if name.removesuffix("_amendments") == table_name:
            matching_writes.append(name)
            if len(matching_writes) > skip:
                raise Crash(name)
        return result

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "write", write_then_crash)
        yield


@contextmanager
def crash_after_commit(monkeypatch):
    """Raise `Crash` after a version is published but before the commit is acknowledged."""
    original_publish = Location.publish_text

    def publish_then_crash(self, text):
        original_publish(self, text)
        raise Crash(str(self))

    with monkeypatch.context() as patch:
        patch.setattr(Location, "publish_text", publish_then_crash)
        yield
