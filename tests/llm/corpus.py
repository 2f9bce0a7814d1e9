"""Small test corpora. All texts, including the edge cases and malformed ones, are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import make_temp_dir

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "_id",
    "_version",
    "_salt",
    "row",
    "turn",
    "count",
    "size",
    "first",
    "score",
    "kept",
    "rate",
    "copies",
    "origin",
    "tokens",
    "length",
    "offset",
    "place",
    "lines",
    "words",
    "found",
    "fingerprint",
    "host",
    "label",
    "rank",
    "a.b c",
)

Document = tuple[int | None, str | None]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a Parquet-backed DataFrame so that Spark has size statistics for it, as for a real table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    path = f"{make_temp_dir(spark)}/rows.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )
    return spark.read.parquet(path)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))


def random_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate `num_words` random words, about 10% of which end a sentence."""
    return " ".join(
        f"w{rng.randrange(vocabulary)}{'.' * (rng.random() < 0.1)}"
        for _ in range(num_words)
    )


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, unusual whitespace, very long text, duplicate rows and ids, and extreme ids."""
    rng = Random(0)
    duplicate_text = random_text(rng, 60)
    null_id_text = random_text(rng, 50)
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c"),
        (1003, "Ünï\u00a0cöde \u2003 \x1c \x85 \x00 😀 ǅ İ"),
        (1004, random_text(rng, 70_000, vocabulary=10**6)),
        (1005, "x" * 5000),
        (1006, duplicate_text),
        (1006, duplicate_text),
        (1007, "one text"),
        (1007, "another text"),
        (None, null_id_text),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
        (-(2**63), "lowest id"),
        (2**63 - 2, "lowest id"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_doc_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
