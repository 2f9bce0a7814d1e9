"""Normalize typed flat records into the warehouse tables.

Records are deduplicated by key, keeping the entire first record to arrive. New rows include
the lineage columns `file_name` and `record_no`, which identify their source record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.keys import anti_join_stored, get_first_per_key
from tillbook.operators.lookup import lookup
from tillbook.operators.ordered import assign_serial
from tillbook.runtime.scratch import materialize
from tillbook.schema import CUSTOMERS, PRODUCTS, REGIONS, SALES_ORDERS, Field, Table

ARRIVAL_ORDER = ("record_no",)
LINEAGE_COLUMNS = ("file_name", "record_no")
CUSTOMER_SOURCE_COLUMNS = (*CUSTOMERS.columns[:-1], "region_name")


def apply_defaults(
    df: DataFrame, table: Table, overrides: Mapping[str, Any] | None = None
) -> DataFrame:
    """Add the columns of `table` missing from `df`, set to their default or null. Existing nulls are preserved."""
    overrides = overrides or {}

    def get_default(field: Field) -> Column:
        value = overrides.get(field.name)
        return (
            F.expr(field.default or "null") if value is None else F.lit(value)
        ).cast(field.type)

    return df.withColumns(
        {
            field.name: get_default(field)
            for field in table.fields
            if field.name not in df.columns
        }
    )


def distinct_members(
    records: DataFrame, columns: Sequence[str] = CUSTOMER_SOURCE_COLUMNS
) -> DataFrame:
    """Return each distinct combination of `columns` with its first record number and record count."""
    counts = records.groupBy(*columns).agg(
        F.min("record_no").alias("first_record_no"), F.count("*").alias("occurrences")
    )
    return counts.select("first_record_no", *columns, "occurrences")


def build_new_regions(
    records: DataFrame,
    stored: DataFrame | None = None,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the regions whose names aren't in `stored`, continuing the id sequence in order of first appearance."""
    region_names = _get_first_new_records(records, ["region_name"], stored, order_by)
    with_ids = assign_serial(
        materialize(region_names), "region_id", order_by, after=stored
    )
    return apply_defaults(with_ids, REGIONS).select(*REGIONS.columns, *LINEAGE_COLUMNS)


def new_products(
    records: DataFrame,
    stored: DataFrame | None = None,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the products whose ids aren't in `stored`."""
    return _get_first_new_records(records, PRODUCTS.columns, stored, order_by).select(
        *PRODUCTS.columns, *LINEAGE_COLUMNS
    )


def new_customers(
    records: DataFrame,
    regions: DataFrame,
    stored: DataFrame | None = None,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the customers whose ids aren't in `stored`, with the address and region from their first record."""
    customers = _get_first_new_records(
        records, CUSTOMER_SOURCE_COLUMNS, stored, order_by
    )
    return lookup_region_id(customers, regions, keys_from=records).select(
        *CUSTOMERS.columns, *LINEAGE_COLUMNS
    )


def new_order_lines(
    records: DataFrame,
    stored: DataFrame | None = None,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the order lines whose row ids aren't in `stored`."""
    return _get_first_new_records(
        records, SALES_ORDERS.columns, stored, order_by
    ).select(*SALES_ORDERS.columns, *LINEAGE_COLUMNS)


def lookup_region_id(
    df: DataFrame, regions: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the `region_id` for each row's `region_name`, or null if the name is unknown."""
    return lookup(
        df, regions.select("region_name", "region_id"), "region_name", "left", keys_from
    )


def _get_first_new_records(
    records: DataFrame,
    columns: Sequence[str],
    stored: DataFrame | None,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first record per key (`columns[0]`), excluding keys already in `stored`."""
    first_records = get_first_per_key(
        records.selectExpr(*dict.fromkeys([*columns, *LINEAGE_COLUMNS, *order_by])),
        columns[0],
        order_by,
    )
    return (
        first_records
        if stored is None
        else anti_join_stored(first_records, stored, columns[:1], keys_from=records)
    )
