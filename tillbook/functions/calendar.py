"""Calendar expressions on the order date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_month() -> Column:
    """Return the first day of the order month, aliased as `month`."""
    return F.expr("trunc(order_date, 'month') as month")


def order_year() -> Column:
    """Return the order year, aliased as `year`."""
    return F.expr("year(order_date) as year")


def is_ordered_in_years(years: Iterable[int]) -> Column:
    """Match order dates in any of `years`, using date ranges to allow Parquet predicate pushdown."""
    predicates = [
        f"order_date between make_date({year}, 1, 1) and make_date({year}, 12, 31)"
        for year in years
    ]
    return F.expr(" or ".join(predicates) or "false")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, independent of the system and session time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
