"""Shared document helpers for the corpus operators: keys, tokenisation and filtering by key.

A document table has `doc_id` and `text` columns, plus any others. Ids may be null or duplicated, so
operators identify documents by `DOC_KEY`, a composite key of the id and a hash of the text. Sorting
by this key orders ids ascending, with nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.execution import repartition_if_small

DOC_KEY = ["_id", "_version"]
DOC_KEY_SCHEMA = "_id bigint, _version bigint"
_MAX_DOC_ID = 2**63 - 1


def select_keyed_text(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the document key, `doc_id`, `text` (empty if null) and `extra_cols`. No other columns are read."""
    projected_df = repartition_if_small(
        docs.select(F.col("doc_id").cast("bigint"), _text().alias("text"), *extra_cols)
    )
    return projected_df.select(*_doc_key_columns(), "*")


def select_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Like `select_keyed_text`, with the text as UTF-8 bytes. Python splits and lowercases bytes by ASCII rules only."""
    return select_keyed_text(docs).withColumn("text", F.col("text").cast("binary"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and the full row, nested in a `row` struct to avoid column name collisions."""
    return docs.select(*_doc_key_columns(), F.struct("*").alias("row"))


def filter_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one unchanged row of `docs` per key in `keys_df`. Rows are shuffled once, after map-side deduplication."""
    dedup_window = Window.partitionBy(*DOC_KEY).orderBy(
        F.to_json(F.col("row").dropFields("text")), F.isnull("row.text")
    )
    deduped_df = (
        select_keyed_rows(docs)
        .withColumn("turn", F.row_number().over(dedup_window))
        .filter("turn = 1")
    )
    return deduped_df.join(keys_df.select(*DOC_KEY), DOC_KEY, "left_semi").select(
        "row.*"
    )


def split_on_whitespace(text: Column) -> Column:
    """Split `text` into non-empty tokens on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips single spaces, the most common case."""
    return F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _doc_key_columns() -> list[Column]:
    """Build the key columns. A 32-bit hash is cheap to shuffle and enough for one id's few texts; null ids use 64 bits."""
    doc_id = F.col("doc_id").cast("bigint")
    version = F.when(doc_id.isNull(), F.xxhash64(_text())).otherwise(F.hash(_text()))
    return [
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("_id"),
        version.alias("_version"),
    ]
