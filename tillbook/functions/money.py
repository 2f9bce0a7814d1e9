"""Decimal arithmetic for reports. Results are rounded once using HALF_UP (ties away from zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,2)"
EXACT_SUM_TYPE = "decimal(20,4)"


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def total(amount: Column | str) -> Column:
    """Return the sum rounded to cents, or null if the group has no non-null amounts."""
    return round_to_cents(F.sum(amount))


def exact_sum(amount: Column | str) -> Column:
    """Return the unrounded sum, or null if the group has no non-null amounts."""
    return F.sum(amount).cast(EXACT_SUM_TYPE)


def money_totals() -> list[Column]:
    """Return the `total_sales` and `total_profit` aggregates, rounded to cents."""
    return [total("sales").alias("total_sales"), total("profit").alias("total_profit")]


def exact_mean(value: Column | str) -> Column:
    """Return a mean precise enough to round safely. Spark's decimal `avg` adds only four digits of scale."""
    return F.try_divide(F.sum(value), F.count(value))


def mean_discount(discount: Column | str = "discount") -> Column:
    """Return the unweighted mean discount, rounded to three decimal places."""
    return exact_mean(discount).cast("decimal(6,3)")


def mean_margin_pct() -> Column:
    """Return the unweighted mean profit margin percentage over order lines with nonzero sales."""
    return round_to_cents(exact_mean(F.expr("try_divide(100 * profit, sales)")))


def growth_pct(current: Column, base: Column) -> Column:
    """Return the percentage change from `base` to `current`, or null if `base` is null or zero."""
    return round_to_cents(F.try_divide((current - base) * 100, base))


def share_pct(count: Column, total_count: Column) -> Column:
    """Return `count` as a percentage of `total_count`."""
    return (count.cast("decimal(19,0)") * 100 / total_count).cast("decimal(5,2)")
