"""Anomaly detection on the sales audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.keys import semi_join_stored
from tillbook.operators.lookup import lookup
from tillbook.operators.ordered import with_rank
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.schema import Star

# Categorical features, each with at most a few dozen values. Magnitudes and ages use log2 or log3 buckets.
_FEATURE_EXPRESSIONS = {
    "relative_change": """
        case
            when old_sales is null then 'filled in'
            when new_sales is null then 'blanked'
            when old_sales = 0 then 'from zero'
            when new_sales = 0 then 'to zero'
            when sign(old_sales) != sign(new_sales) then 'sign flipped'
            else 'times 2^' || round(log2(double(new_sales) / double(old_sales)))
        end""",
    "amount_changed": "floor(log(3, greatest(abs(coalesce(new_sales, 0) - coalesce(old_sales, 0)), 10)))",
    "profit_effect": """
        case
            when old_profit <=> new_profit then 'none'
            when abs((new_profit - old_profit) - (new_sales - old_sales)) <= 0.01 then 'same amount'
            when sign(new_profit - old_profit) = sign(new_sales - old_sales) then 'same direction'
            when sign(new_profit - old_profit) != sign(new_sales - old_sales) then 'opposite'
        end""",
    "line_age": """
        case
            when order_date is null then 'line gone'
            when date(changed_at) < order_date then 'before the order'
            else string(floor(log(3, greatest(datediff(date(changed_at), order_date), 9))))
        end""",
    "edits_of_line": "floor(log2(line_edits))",
    "time_of_day": "hour(changed_at) div 6",
    "user_missing": "changed_by is null",
}


def detect_suspicious_edits(star: Star) -> DataFrame:
    """Return each audit entry with its `anomaly_score`, `review_rank` and top contributing feature (`main_reason`).

    Feature value frequencies are computed from the audit log itself. An entry's score is
    log(count of the mode / count of its value), summed over the features (the histogram-based outlier
    score of Goldstein and Dengel, 2012). An entry that matches the mode of every feature scores 0.
    """
    audit_log = star.sales_audit_log
    lines = semi_join_stored(
        star.sales_orders.select("row_id", "order_date"), audit_log, ["row_id"]
    )
    line_stats = (
        audit_log.groupBy("row_id")
        .agg(F.count("*").alias("line_edits"))
        .join(lines, "row_id", "left")
    )
    output_columns = [
        "log_id",
        "row_id",
        "changed_at",
        "changed_by",
        "old_sales",
        "new_sales",
    ]
    features_sql = ", ".join(
        f"'{name}: ' || coalesce(string({expr}), 'unknown')"
        for name, expr in _FEATURE_EXPRESSIONS.items()
    )
    entries = materialize(
        lookup(
            audit_log, materialize_if_large(line_stats), "row_id", "left"
        ).selectExpr(*output_columns, f"array({features_sql}) as traits")
    )

    counts = (
        entries.selectExpr("posexplode(traits) as (trait, value)")
        .groupBy("trait", "value")
        .count()
    )
    bin_score = F.log(F.max("count").over(Window.partitionBy("trait")) / F.col("count"))
    score_map = counts.select("value", bin_score.alias("surprise")).selectExpr(
        "map_from_entries(collect_list(struct(*)))"
    )
    scored = (
        entries.withColumn("learned", score_map.scalar())
        .selectExpr(
            "*",
            "transform(traits, value -> struct(learned[value] as surprise, value)) as parts",
        )
        .selectExpr(
            *output_columns,
            "round(aggregate(parts, 0D, (total, part) -> total + part.surprise), 6) as anomaly_score",
            "if(array_max(parts).surprise > 0, substring_index(array_max(parts).value, ':', 1), null) as main_reason",
        )
    )
    return with_rank(materialize_if_large(scored), "review_rank", "anomaly_score")
