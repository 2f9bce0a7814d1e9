"""Export a warehouse in the flat CSV format that the load jobs read."""

from __future__ import annotations

from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookup import flag_members
from tillbook.plans.joins import with_attributes
from tillbook.runtime.files import Location, read_parquet
from tillbook.runtime.scratch import materialize_if_large, temporary_scratch
from tillbook.runtime.session import run_concurrently
from tillbook.schema import FLAT_FIELDS, SALES_ORDERS, Field, Star, Table
from tillbook.sources.csv_files import ENCODING

RECORDS, LOSSY_LINES = "records", "lossy_lines"

_NON_LATIN_1_PATTERN = r"[^\x00-\xFF]"
_CSV_OPTIONS = {
    "header": True,
    "encoding": ENCODING,
    "lineSep": "\n",
    "quoteAll": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_sales_csv(star: Star, folder: str) -> DataFrame:
    """Write order lines joined to their customer, region and product as CSV to `records` under a new `folder`.

    Fields from unmatched dimensions are left empty. Characters outside Latin-1 are replaced with '?'.
    Lines with replaced characters are returned with their `lossy_columns` and written to `lossy_lines`.
    The export is staged next to `folder` and then renamed, so readers never see partial output.
    """
    spark = star.sales_orders.sparkSession
    target_dir = Location(spark, folder)
    if target_dir.exists():
        raise FileExistsError(folder)
    staging_dir = Location(spark, f"{target_dir}.{uuid4().hex}.draft")
    attributes = [
        field.name
        for field in FLAT_FIELDS.values()
        if field.name not in SALES_ORDERS.columns
    ]
    string_columns = [
        field.name for field in FLAT_FIELDS.values() if field.type == "string"
    ]

    with temporary_scratch(spark):
        denormalized_df = with_attributes(star, attributes, "left")
        records = denormalized_df.select(
            *(
                _format_as_string(field).alias(header)
                for header, field in FLAT_FIELDS.items()
            )
        )
        lossy_columns = F.concat_ws(
            ",", *(F.when(_is_unencodable(name), name) for name in string_columns)
        )
        affected_lines = with_attributes(
            star, attributes, "left", lines=_find_unencodable_rows(star, SALES_ORDERS)
        )
        lossy_lines = affected_lines.select(
            "row_id", lossy_columns.alias("lossy_columns")
        ).filter("lossy_columns != ''")
        run_concurrently(
            spark,
            lambda: records.write.options(**_CSV_OPTIONS).csv(
                str(staging_dir / RECORDS)
            ),
            lambda: lossy_lines.write.parquet(str(staging_dir / LOSSY_LINES)),
        )
    staging_dir.move_to(target_dir)
    return read_parquet(spark, lossy_lines.schema, str(target_dir / LOSSY_LINES))


def _find_unencodable_rows(star: Star, table: Table) -> DataFrame:
    """Return rows of `table` that contain non-Latin-1 characters or transitively reference a row that does."""
    df = star[table]
    conditions = [
        _is_unencodable(field.name) for field in table.fields if field.type == "string"
    ]
    for field in table.foreign_keys:
        parent_keys = (
            _find_unencodable_rows(star, field.parent).select(field.name).distinct()
        )
        df = flag_members(
            df, parent_keys, field.name, f"_lossy_{field.name}", keys_from=star[table]
        )
        conditions.append(F.col(f"_lossy_{field.name}"))
    return materialize_if_large(
        df.filter(reduce(or_, conditions)).select(*table.columns)
    )


def _is_ascii(column_name: str) -> Column:
    """Check for ASCII-only values. This is much cheaper than a regex, which must decode the string first."""
    return (F.octet_length(column_name) == F.length(column_name)) & F.is_valid_utf8(
        column_name
    )


def _is_unencodable(column_name: str) -> Column:
    return ~_is_ascii(column_name) & F.col(column_name).rlike(_NON_LATIN_1_PATTERN)


def _format_as_string(field: Field) -> Column:
    if field.type == "string":
        sanitized = F.regexp_replace(field.name, _NON_LATIN_1_PATTERN, "?")
        return F.when(_is_ascii(field.name), F.col(field.name)).otherwise(sanitized)
    return (
        F.date_format(field.name, "M/d/yyyy")
        if field.type == "date"
        else F.col(field.name).cast("string")
    )
