"""Table schemas: columns, data types and constraints.

Parquet does not enforce constraints, so all validation, load and change logic derives them from this module.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame

AMOUNT_TYPE = "decimal(10,4)"
FRACTION_TYPE = "decimal(4,2)"

# The allowed customer segments, product categories and ship modes.
SEGMENTS = ("Consumer", "Corporate", "Home Office")
CATEGORIES = ("Furniture", "Technology", "Office Supplies")
SHIP_MODES = ("Same Day", "First Class", "Second Class", "Standard Class")


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Null values violate only `required`.

    `limit` is the maximum length in code points, excluding trailing spaces. `parent` makes the column a foreign
    key to that table's primary key of the same name. `default` is a SQL expression for rows that omit the column.
    """

    name: str
    type: str = "string"
    limit: int | None = None
    required: bool = False
    unique: bool = False
    allowed: tuple[str, ...] = ()
    parent: Table | None = None
    default: str | None = None


@dataclass(frozen=True)
class Table:
    """A table schema whose first field is the primary key. Update requests may set the `updatable` columns."""

    name: str
    fields: tuple[Field, ...]
    updatable: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


REGIONS = Table(
    "regions",
    (
        Field("region_id", "bigint", required=True, unique=True),
        Field("region_name", limit=20, required=True, unique=True),
        Field("country", limit=50, default="'United States'"),
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", limit=20, required=True, unique=True),
        Field("customer_name", limit=50, required=True),
        Field("segment", limit=20, allowed=SEGMENTS),
        Field("city", limit=50),
        Field("state", limit=50),
        Field("postal_code", limit=10),
        Field("region_id", "bigint", parent=REGIONS),
    ),
    updatable=("city", "state"),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", limit=20, required=True, unique=True),
        Field("product_name", limit=200, required=True),
        Field("category", limit=30, allowed=CATEGORIES),
        Field("sub_category", limit=20),
    ),
)

SALES_ORDERS = Table(
    "sales_orders",
    (
        Field("row_id", "bigint", required=True, unique=True),
        Field("order_id", limit=20, required=True),
        Field("order_date", "date", required=True),
        Field("ship_date", "date"),
        Field("ship_mode", limit=20, allowed=SHIP_MODES),
        Field("customer_id", limit=20, parent=CUSTOMERS),
        Field("product_id", limit=20, parent=PRODUCTS),
        Field("sales", AMOUNT_TYPE),
        Field("quantity", "int"),
        Field("discount", FRACTION_TYPE),
        Field("profit", AMOUNT_TYPE),
    ),
    updatable=("sales", "quantity", "discount", "profit"),
)

AUDIT_LOG = Table(
    "sales_audit_log",
    (
        Field("log_id", "bigint", required=True, unique=True),
        Field("row_id", "bigint"),
        Field("old_sales", AMOUNT_TYPE),
        Field("new_sales", AMOUNT_TYPE),
        Field("old_profit", AMOUNT_TYPE),
        Field("new_profit", AMOUNT_TYPE),
        Field("changed_at", "timestamp_ntz", default="localtimestamp()"),
        Field("changed_by", limit=50, default="current_user()"),
    ),
)

STAR_TABLES = (REGIONS, CUSTOMERS, PRODUCTS, SALES_ORDERS, AUDIT_LOG)

# Fields of a flat order record, keyed by CSV header name. A flat record also defines its customer
# and product, so both IDs are required even though they are nullable in `sales_orders`.
FLAT_FIELDS = {
    "Row ID": SALES_ORDERS["row_id"],
    "Order ID": SALES_ORDERS["order_id"],
    "Order Date": SALES_ORDERS["order_date"],
    "Ship Date": SALES_ORDERS["ship_date"],
    "Ship Mode": SALES_ORDERS["ship_mode"],
    "Customer ID": CUSTOMERS["customer_id"],
    "Customer Name": CUSTOMERS["customer_name"],
    "Segment": CUSTOMERS["segment"],
    "City": CUSTOMERS["city"],
    "State": CUSTOMERS["state"],
    "Postal Code": CUSTOMERS["postal_code"],
    "Region": REGIONS["region_name"],
    "Product ID": PRODUCTS["product_id"],
    "Category": PRODUCTS["category"],
    "Sub-Category": PRODUCTS["sub_category"],
    "Product Name": PRODUCTS["product_name"],
    "Sales": SALES_ORDERS["sales"],
    "Quantity": SALES_ORDERS["quantity"],
    "Discount": SALES_ORDERS["discount"],
    "Profit": SALES_ORDERS["profit"],
}

_LINEAGE_FIELDS = (Field("record_no", "bigint"), Field("file_name"))
_REQUEST_FIELDS = (
    Field("change_id", "bigint"),
    Field("changed_at", "timestamp_ntz"),
    Field("received_at", "timestamp_ntz"),
    Field("changed_by"),
    Field("op"),
)

ORDER_SNAPSHOT = replace(SALES_ORDERS, name="order_snapshot")
ORDER_EXTRACT = Table(
    "order_extract",
    (*_LINEAGE_FIELDS, *(Field(field.name) for field in FLAT_FIELDS.values())),
)
CSV_RECORDS = Table("csv_records", (*_LINEAGE_FIELDS, Field("raw_bytes", "binary")))
ORDER_CHANGES = Table(
    "order_changes",
    (*_REQUEST_FIELDS, Field("set_columns", "array<string>"), *SALES_ORDERS.fields),
)
CUSTOMER_CHANGES = Table("customer_changes", (*_REQUEST_FIELDS, *CUSTOMERS.fields))
PRODUCT_CHANGES = Table("product_changes", (*_REQUEST_FIELDS, *PRODUCTS.fields))

CHANGE_TABLES = {
    CUSTOMERS: CUSTOMER_CHANGES,
    PRODUCTS: PRODUCT_CHANGES,
    SALES_ORDERS: ORDER_CHANGES,
}
INBOUND_TABLES = (
    ORDER_SNAPSHOT,
    ORDER_EXTRACT,
    CSV_RECORDS,
    ORDER_CHANGES,
    CUSTOMER_CHANGES,
    PRODUCT_CHANGES,
)
TABLES = {table.name: table for table in (*STAR_TABLES, *INBOUND_TABLES)}


def get_child_tables(parent: Table) -> list[Table]:
    """Return the warehouse tables that have a foreign key to `parent`."""
    return [
        table
        for table in STAR_TABLES
        if any(field.parent == parent for field in table.fields)
    ]


class Star:
    """The five star schema tables as DataFrames.

    `read_table` loads each table lazily on first access. If given order years, it may prune lines from other years.
    """

    def __init__(self, read_table: Callable[[Table, frozenset[int] | None], DataFrame]):
        self._read = cache(read_table)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table, None)

    def replace(self, **overrides: DataFrame) -> Star:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Star(
            lambda table, years: (
                overrides[table.name]
                if table.name in overrides
                else self._read(table, years)
            )
        )

    def lines_covering(self, years: Iterable[int]) -> DataFrame:
        """Read the order lines for `years` with partition pruning. May return extra rows, so also filter by date."""
        return self._read(SALES_ORDERS, frozenset(years))

    @property
    def regions(self) -> DataFrame:
        return self[REGIONS]

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def sales_orders(self) -> DataFrame:
        return self[SALES_ORDERS]

    @property
    def sales_audit_log(self) -> DataFrame:
        return self[AUDIT_LOG]
