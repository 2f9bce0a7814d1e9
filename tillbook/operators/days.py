"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_missing_days(
    df: DataFrame, series_keys: Sequence[str], end_date: date | None = None
) -> DataFrame:
    """Sum the measures of each series by `day`, filling missing days with zeros.

    Each series runs from its own first day to `end_date`, which defaults to the latest day across all
    series. `df` is scanned several times.
    """
    measures = [name for name in df.columns if name not in (*series_keys, "day")]
    last_day = df.agg(F.max("day")).scalar() if end_date is None else F.lit(end_date)
    date_ranges = (
        df.groupBy(*series_keys)
        .agg(F.min("day").alias("first_day"))
        .withColumn("last_day", last_day)
    )
    date_spine = date_ranges.select(
        *series_keys, F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
    combined = date_spine.unionByName(df, allowMissingColumns=True)
    return combined.groupBy(*series_keys, "day").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures)
    )
