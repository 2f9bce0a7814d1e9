"""Business labels for profit categories and customer recency and value segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default thresholds for profit per order line, days since the last order, and total spend.
PROFIT_THRESHOLDS = (500, 100)
RECENCY_THRESHOLDS = (30, 90, 180)
VALUE_THRESHOLDS = (5000, 1000)

# Recency segments, most recent first.
RECENCY_SEGMENTS = ("Active", "Warm", "Cooling", "Inactive")


def profit_category(
    profit: Column, thresholds: tuple[int, int] = PROFIT_THRESHOLDS
) -> Column:
    """Categorize an order line by profit. Null profit is treated as a loss."""
    high, medium = thresholds
    return (
        F.when(profit > high, "High Profit")
        .when(profit > medium, "Medium Profit")
        .when(profit > 0, "Low Profit")
        .when(profit == 0, "Break Even")
        .otherwise("Loss")
    )


def recency_segment(
    days: Column, thresholds: tuple[int, int, int] = RECENCY_THRESHOLDS
) -> Column:
    """Segment a customer by days since their last order. Thresholds are inclusive upper bounds."""
    cases = [
        F.when(days <= threshold, segment)
        for threshold, segment in zip(thresholds, RECENCY_SEGMENTS)
    ]
    return F.coalesce(*cases, F.lit(RECENCY_SEGMENTS[-1]))


def value_segment(
    spend: Column, thresholds: tuple[int, int] = VALUE_THRESHOLDS
) -> Column:
    """Segment a customer by spend. Thresholds are inclusive lower bounds; null spend is treated as low value."""
    high, mid = thresholds
    return (
        F.when(spend >= high, "High Value")
        .when(spend >= mid, "Mid Value")
        .otherwise("Low Value")
    )
