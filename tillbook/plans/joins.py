"""Join order lines to the customer, region and product dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.operators.lookup import lookup
from tillbook.schema import CUSTOMERS, PRODUCTS, REGIONS, Star


def with_attributes(
    star: Star,
    attributes: Sequence[str],
    how: str = "inner",
    lines: DataFrame | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the named dimension columns to `lines` (default: all stored lines).

    Only the dimensions needed for `attributes` are joined. An inner join drops lines that are
    unmatched in any of them; a left join keeps them with nulls. See `lookup` for `keys_from`.
    """
    lines = star.sales_orders if lines is None else lines
    keys_from = lines if keys_from is None else keys_from
    product_columns, customer_columns, region_columns = (
        [name for name in attributes if name in table.columns[1:]]
        for table in (PRODUCTS, CUSTOMERS, REGIONS)
    )
    if region_columns and "region_id" not in customer_columns:
        customer_columns.append("region_id")

    joined = lines
    if product_columns:
        joined = lookup(
            joined,
            star.products.select("product_id", *product_columns),
            "product_id",
            how,
            keys_from,
        )
    if customer_columns:
        joined = lookup(
            joined,
            star.customers.select("customer_id", *customer_columns),
            "customer_id",
            how,
            keys_from,
        )
    if region_columns:
        joined = lookup(
            joined,
            star.regions.select("region_id", *region_columns),
            "region_id",
            how,
            star.customers,
        )
    return joined.selectExpr(*lines.columns, *attributes)


def reported_lines(
    star: Star, lines: DataFrame | None = None, keys_from: DataFrame | None = None
) -> DataFrame:
    """Return the lines included in regional reports, with `region_name` and `category`.

    Sales are attributed to the customer's region. Lines without a customer, region or product are dropped.
    """
    return with_attributes(
        star, ["region_name", "category"], lines=lines, keys_from=keys_from
    )
