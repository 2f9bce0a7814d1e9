"""Default reporting parameters and warehouse helpers for named queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from tillbook.plans.discounts import Campaign
from tillbook.runtime.scratch import new_scratch_path
from tillbook.sources.tables import open_tables
from tillbook.sources.warehouse import Warehouse

AS_OF = date(2018, 1, 1)
YEAR_BEFORE = date(2017, 1, 1)
REPORT_START = date(2016, 1, 1)
REPORT_END = date(2016, 12, 31)
CAMPAIGN = Campaign()
CUSTOMER_ID = "CU-000000001"
PRODUCT_ID = "PR-000000001"


def get_or_create_warehouse(
    spark: SparkSession, location: str | None = None
) -> Warehouse:
    """Return the warehouse at `location`, or a new one in the shared scratch folder if no location is given."""
    return Warehouse(spark, location or new_scratch_path(spark))


def get_or_seed_warehouse(
    spark: SparkSession, folder: str, location: str | None = None
) -> Warehouse:
    """Like `get_or_create_warehouse`, but seed a new warehouse with the five tables in `folder`."""
    warehouse = get_or_create_warehouse(spark, location)
    return (
        warehouse
        if warehouse.snapshot().version
        else warehouse.adopt(open_tables(spark, folder))
    )
