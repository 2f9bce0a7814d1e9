"""Data cleansing for unambiguous cases: normalizing field formats in flat records and imputing missing sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import EXACT_SUM_TYPE, round_to_cents
from tillbook.operators.lookup import lookup
from tillbook.runtime.scratch import materialize_if_large
from tillbook.schema import FLAT_FIELDS, Field


def repair_extract(extract: DataFrame) -> DataFrame:
    """Normalize formats from other source systems so that fewer records fail validation.

    Handles ISO dates, a '#' prefix on row ids, thousands separators, negative amounts in parentheses,
    whole-percent discounts, and allowed values with different casing or surrounding spaces. Ambiguous
    values, such as two-digit years or day-first dates, are left as is. Valid fields never change.
    """
    return extract.withColumns(_build_repair_columns())


def field_repairs(extract: DataFrame) -> DataFrame:
    """Return the original and repaired value of each field that `repair_extract` changes."""
    repair_structs = [
        F.when(
            repaired != F.col(name),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("value"),
                repaired.alias("repaired_value"),
            ),
        )
        for name, repaired in _build_repair_columns().items()
    ]
    return extract.select(
        "record_no", "file_name", F.inline(F.array_compact(F.array(*repair_structs)))
    )


def estimate_missing_sales(lines: DataFrame) -> DataFrame:
    """Estimate null sales from each line's quantity and discount and its product's inferred list price.

    The list price is the most frequent price, rounded to cents, implied by the product's other lines;
    ties go to the lowest. The estimate is null if the price, quantity or discount is unknown.
    """
    implied_price = round_to_cents(
        F.col("sales") / (F.col("quantity") * (1 - F.col("discount")))
    )
    list_prices = (
        lines.filter("sales > 0 and quantity > 0 and discount < 1")
        .groupBy("product_id", implied_price.alias("price"))
        .count()
        .groupBy("product_id")
        .agg(
            F.expr("min(struct(-count, price)).price as list_price"),
            F.max("count").alias("lines_at_price"),
        )
    )
    missing = materialize_if_large(
        lines.filter("sales is null").select(
            "row_id", "product_id", "quantity", "discount"
        )
    )
    return lookup(
        missing, materialize_if_large(list_prices), "product_id", "left"
    ).selectExpr(
        "row_id",
        "product_id",
        "list_price",
        "lines_at_price",
        f"try_cast(list_price * quantity * (1 - discount) as {EXACT_SUM_TYPE}) as estimated_sales",
    )


def _build_repair_columns() -> dict[str, Column]:
    return {
        "row_id": F.regexp_replace("row_id", r"\A#([0-9]+)\z", "$1"),
        "discount": _normalize_percent("discount"),
        **{name: _normalize_iso_date(name) for name in ("order_date", "ship_date")},
        **{name: _normalize_accounting_amount(name) for name in ("sales", "profit")},
        **{
            field.name: _normalize_allowed_value(field)
            for field in FLAT_FIELDS.values()
            if field.allowed
        },
    }


def _normalize_iso_date(column_name: str) -> Column:
    return F.regexp_replace(
        column_name, r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$2/$3/$1"
    )


def _normalize_accounting_amount(column_name: str) -> Column:
    signed = F.regexp_replace(column_name, r"\A\(([0-9][0-9,.]*)\)\z", "-$1")
    has_thousands_separator = signed.rlike(r"\A-?[0-9]{1,3}(,[0-9]{3})++\.[0-9]+\z")
    return F.when(has_thousands_separator, F.translate(signed, ",", "")).otherwise(
        signed
    )


def _normalize_percent(column_name: str) -> Column:
    fraction = F.concat(F.lit("0."), F.lpad(F.translate(column_name, "%", ""), 2, "0"))
    return F.when(F.col(column_name).rlike(r"\A[0-9]{1,2}%\z"), fraction).otherwise(
        F.col(column_name)
    )


def _normalize_allowed_value(field: Field) -> Column:
    normalized = F.lower(F.trim(field.name))
    return F.coalesce(
        *(F.when(normalized == value.lower(), value) for value in field.allowed),
        field.name,
    )
