"""Data quality checks beyond the declared constraints: attribute conflicts, duplicates and sales reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import order_year
from tillbook.functions.money import exact_sum
from tillbook.functions.rules import first_match
from tillbook.operators.keys import get_first_per_key, union_all, with_changes
from tillbook.operators.lookup import flag_members, lookup
from tillbook.plans.constraints import find_duplicate_values
from tillbook.plans.normalize import ARRIVAL_ORDER, CUSTOMER_SOURCE_COLUMNS
from tillbook.plans.records import checked_records
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.schema import CUSTOMERS, PRODUCTS, SALES_ORDERS, Star, Table


def dimension_conflicts(records: DataFrame) -> DataFrame:
    """Find customer and product attributes with conflicting values, along with the value that a load keeps."""

    def find_conflicts(table: Table, attributes: list[str]) -> DataFrame:
        variants = (
            records.filter(f"{table.key} is not null")
            .groupBy(F.col(table.key).alias("member_id"), *attributes)
            .agg(F.min("record_no").alias("record_no"), F.count("*").alias("records"))
        )
        value_counts = (
            variants.unpivot(
                ["member_id", "record_no", "records"],
                attributes,
                "column_name",
                "value",
            )
            .groupBy("member_id", "column_name", "value")
            .agg(
                F.min("record_no").alias("record_no"), F.sum("records").alias("records")
            )
        )
        return (
            value_counts.groupBy(
                F.lit(table.name).alias("table_name"), "member_id", "column_name"
            )
            .agg(
                F.min_by("value", "record_no").alias("kept_value"),
                F.count("*").alias("distinct_values"),
                (F.sum("records") - F.min_by("records", "record_no")).alias(
                    "overruled_rows"
                ),
            )
            .filter("distinct_values > 1")
        )

    return union_all(
        [
            find_conflicts(CUSTOMERS, list(CUSTOMER_SOURCE_COLUMNS[1:])),
            find_conflicts(PRODUCTS, PRODUCTS.columns[1:]),
        ]
    )


def region_attribution_shift(extract: DataFrame) -> DataFrame:
    """Aggregate sales by the region a load would attribute them to and the region they were shipped to."""
    checked = checked_records(extract).select(
        "record_no", "row_id", "customer_id", "region_name", "sales", "is_valid"
    )
    valid = materialize(checked).filter("is_valid")
    customers = get_first_per_key(
        valid.select("customer_id", "record_no", "region_name"),
        "customer_id",
        ARRIVAL_ORDER,
    )
    credited_regions = materialize_if_large(
        customers.selectExpr("customer_id", "region_name as credited_region")
    )
    return (
        lookup(
            get_first_per_key(valid, "row_id", ARRIVAL_ORDER),
            credited_regions,
            "customer_id",
            keys_from=valid,
        )
        .groupBy("credited_region", F.col("region_name").alias("shipped_region"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            exact_sum("sales").alias("total_sales"),
        )
    )


def double_entered_lines(lines: DataFrame) -> DataFrame:
    """Find lines that duplicate a line with a lower row id in every other column, treating nulls as equal.

    The table is prefiltered to lines with a duplicate hash, so only eight bytes are shuffled for each of
    the rest. Candidates are then compared by value, so hash collisions cannot cause false matches.
    """
    hashed = lines.select(
        "row_id", F.struct(*SALES_ORDERS.columns[1:]).alias("content")
    ).withColumn("fingerprint", F.xxhash64("content"))
    duplicate_hashes = materialize_if_large(
        find_duplicate_values(hashed, "fingerprint").select("fingerprint")
    )
    candidates = materialize_if_large(
        lookup(hashed, duplicate_hashes, "fingerprint", "left_semi").drop("fingerprint")
    )
    originals = candidates.groupBy("content").agg(
        F.min("row_id").alias("original_row_id")
    )
    duplicates = lookup(candidates, originals, "content").filter(
        "row_id != original_row_id"
    )
    return duplicates.select(
        "row_id", "original_row_id", "content.order_id", "content.sales"
    )


def control_totals(star: Star) -> DataFrame:
    """Return the line count, exact totals, sales covered by regional reports and audit entry count per order year.

    Nearly every line matches exactly one customer with a region and one product. Only keys are therefore
    compared with the dimensions, and lines are joined to the exceptions, which are usually few enough to broadcast.
    """
    lines = star.sales_orders
    audit_counts = materialize_if_large(
        star.sales_audit_log.groupBy("row_id").agg(F.count("*").alias("entries"))
    )
    audited = with_changes(
        lines.select("row_id", order_year()), audit_counts, "row_id"
    ).filter("entries is not null")
    customers_with_region = lookup(
        star.customers.select("customer_id", "region_id"), star.regions, "region_id"
    )
    joined = lines
    for key, dimension in {
        "customer_id": customers_with_region,
        "product_id": star.products,
    }.items():
        joined = lookup(
            joined,
            _find_non_unique_matches(lines, dimension, key),
            key,
            "left",
            keys_from=lines,
        )
        joined = joined.withColumn(
            f"{key}_matches", F.expr(f"coalesce({key}_matches, int({key} is not null))")
        )
    totals = (
        joined.groupBy(
            order_year(), F.expr("customer_id_matches * product_id_matches as matches")
        )
        .agg(
            F.count("row_id").alias("lines"),
            exact_sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
        )
        .withColumn("reported", F.expr("sales * nullif(matches, 0)"))
    )
    return (
        union_all([totals, audited])
        .groupBy("year")
        .agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("line_count"),
            exact_sum("sales").alias("total_sales"),
            exact_sum("profit").alias("total_profit"),
            exact_sum("reported").alias("reported_sales"),
            F.coalesce(F.sum("entries"), F.lit(0)).alias("audit_entries"),
        )
    )


def join_loss_reconciliation(star: Star) -> DataFrame:
    """Aggregate lines by year and by the first failed join, if any, that excludes them from regional reports."""
    lines = star.sales_orders
    customers = star.customers.selectExpr(
        "customer_id", "region_id", "true as has_customer"
    )
    joined = flag_members(lines, star.products, "product_id", "has_product")
    joined = lookup(joined, customers, "customer_id", "left", keys_from=lines)
    joined = flag_members(
        joined, star.regions, "region_id", "has_region", keys_from=customers
    )
    exclusion_reason = first_match(
        [
            ("has_customer is null", "no_customer"),
            ("not has_region", "no_region"),
            ("not has_product", "no_product"),
        ]
    )
    return joined.groupBy(
        order_year(), F.expr(f"coalesce({exclusion_reason}, 'reported') as status")
    ).agg(
        F.count("*").alias("line_count"),
        exact_sum("sales").alias("total_sales"),
        exact_sum("profit").alias("total_profit"),
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return exact row, null and distinct counts and the most frequent value for each column.

    Values are cast to strings before profiling. Ties for `top_value` go to the string that sorts first.
    """
    stack_args = ", ".join(
        f"{position}, string({name})" for position, name in enumerate(df.columns)
    )
    grouped = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) as (position, value)"
    ).groupBy("position", "value")
    column_stats = (
        grouped.count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(value is null, count, 0)) as null_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
            F.expr(
                "min(struct(-count as rarity, value)) filter (where value is not null) as top"
            ),
        )
    )
    return column_stats.select(
        F.lit(table_name).alias("table_name"),
        F.get(F.lit(df.columns), "position").alias("column_name"),
        "row_count",
        "null_count",
        "distinct_count",
        "max_length",
        F.col("top.value").alias("top_value"),
        (-F.col("top.rarity")).alias("top_count"),
    )


def _find_non_unique_matches(
    lines: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Find keys that are missing from or duplicated in `dimension`, with the match count as `<key>_matches`."""
    all_keys = union_all(
        [lines.selectExpr(key, "0 as held"), dimension.selectExpr(key, "1 as held")]
    )
    match_counts = all_keys.groupBy(key).agg(F.expr(f"int(sum(held)) as {key}_matches"))
    return materialize_if_large(match_counts.filter(f"{key}_matches != 1"))
