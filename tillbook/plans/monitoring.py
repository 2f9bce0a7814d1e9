"""Detect data drift in delivered files and anomalies in daily order volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.days import fill_missing_days
from tillbook.operators.lookup import lookup
from tillbook.plans.joins import with_attributes
from tillbook.runtime.scratch import materialize
from tillbook.schema import Star

# Features whose distributions are compared. Null is treated as a separate value.
_DRIFT_FEATURES = {
    "ship_mode": "ship_mode",
    "quantity": "quantity",
    "discount": "discount",
    "sales_digits": "length(string(floor(abs(sales))))",
    "shipping_days": "datediff(ship_date, order_date)",
}


def delivery_drift(records: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Measure distribution drift per delivered file and feature, using the stored lines as the baseline.

    A file can pass validation and still be wrong, e.g. with amounts in cents or an empty column.
    `distance` is the total variation distance: the share of the file's records that would have to
    change to match the baseline. `most_excess` is the most overrepresented value.
    """
    stack_args = ", ".join(
        f"'{name}', string({expr})" for name, expr in _DRIFT_FEATURES.items()
    )

    def count_feature_values(df: DataFrame, *keys: str) -> DataFrame:
        unpivoted = df.selectExpr(
            *keys, f"stack({len(_DRIFT_FEATURES)}, {stack_args}) as (trait, value)"
        )
        return unpivoted.groupBy(
            *keys, F.struct("trait", "value").alias("cell")
        ).count()

    stored_count = stored_lines.agg(F.count("*")).scalar()
    baseline = materialize(
        count_feature_values(stored_lines).select(
            "cell", (F.col("count") / stored_count).alias("usual_share")
        )
    )
    record_counts = materialize(
        records.groupBy("file_name").agg(F.count("*").alias("records"))
    )
    value_counts = materialize(count_feature_values(records, "file_name"))
    return (
        lookup(
            lookup(value_counts, record_counts, "file_name"),
            baseline,
            "cell",
            "left",
            keys_from=value_counts,
        )
        .withColumn(
            "excess", F.expr("greatest(count / records - coalesce(usual_share, 0), 0)")
        )
        .groupBy("file_name", "cell.trait", "records")
        .agg(
            F.sum("excess").alias("distance"),
            F.expr("max(struct(excess, cell.value)).value as most_excess"),
        )
    )


def unusual_order_days(star: Star, weeks: int = 8, threshold: float = 4.0) -> DataFrame:
    """Compare each region's daily orders with the same-weekday mean of the prior `weeks`, and add a `finding`.

    A day is a 'spike' or a 'slump' if it is at least `threshold` Poisson standard deviations from that mean.
    Consecutive days without orders are evaluated as one run, against the daily mean of the prior `weeks`.
    If the run reaches the threshold, in the region or across all regions, its days are an 'outage' and are
    excluded from later weekday means. Each region's first `weeks` are omitted as a warm-up period. The
    windows hold at most one row per calendar day.
    """
    daily_counts = (
        with_attributes(star, ["region_name"])
        .groupBy("region_name", F.col("order_date").alias("day"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    daily_counts = materialize(daily_counts)
    # A null region name represents the total across all regions.
    daily_series = fill_missing_days(
        daily_counts.union(daily_counts.withColumn("region_name", F.lit(None))),
        ["region_name"],
    )
    region_window = Window.partitionBy("region_name").orderBy("day")
    daily_mean = F.avg("orders").over(region_window.rowsBetween(1 - 7 * weeks, 0))
    runs = daily_series.withColumns(
        {
            "run": F.count_if(F.col("orders") > 0).over(region_window),
            "mean_before_run": F.when(F.col("orders") > 0, daily_mean),
            "age": F.row_number().over(region_window) - 1,
        }
    )
    run_window = Window.partitionBy("region_name", "run")
    missed_orders = F.when(
        F.col("orders") == 0,
        (F.count("*").over(run_window) - 1) * F.max("mean_before_run").over(run_window),
    )
    overall_missed_orders = F.max(
        F.when(F.isnull("region_name"), F.col("missed"))
    ).over(Window.partitionBy("day"))
    is_outage = F.greatest("missed", overall_missed_orders, F.lit(0)) >= threshold**2
    flagged = (
        runs.withColumn("missed", missed_orders)
        .withColumn("is_outage", is_outage)
        .filter("region_name is not null")
    )

    weekday_window = Window.partitionBy("region_name", F.dayofweek("day"))
    prior_non_outage_days = F.count_if(~F.col("is_outage")).over(
        weekday_window.orderBy("day")
    ) - (~F.col("is_outage")).cast("int")
    baseline_window = weekday_window.orderBy("sound_before").rangeBetween(-weeks, -1)
    expected_orders = F.avg(F.when(~F.col("is_outage"), F.col("orders"))).over(
        baseline_window
    )
    with_baseline = flagged.withColumn(
        "sound_before", prior_non_outage_days
    ).withColumn("expected_orders", expected_orders)

    z_score = F.expr("(orders - expected_orders) / sqrt(greatest(expected_orders, 1))")
    finding = (
        F.when(F.col("is_outage"), "outage")
        .when(z_score >= threshold, "spike")
        .when(z_score <= -threshold, "slump")
        .otherwise("usual")
    )
    after_warmup = with_baseline.filter(F.col("age") >= 7 * weeks)
    return after_warmup.select(
        "region_name", "day", "orders", "expected_orders", finding.alias("finding")
    )
