"""Exact deduplication by content-defined chunking, using only Spark SQL functions.

Each text is split into chunks at content-defined boundaries. The distinct chunks are shuffled once to
check for hash collisions. Each document is then represented by its recipe, the ordered list of its
chunk hashes, which is about 1% of its size. Equal recipes imply equal texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import (
    DOC_KEY,
    filter_documents_by_key,
    select_keyed_text,
    collapse_whitespace,
)
from tillbook.llm.execution import store
from tillbook.operators.lookup import lookup

Digest = Callable[[Column], Column]

# Candidate hash functions for chunk ids, shortest digest first.
DIGESTS: tuple[Digest, ...] = (
    lambda chunk: F.unhex(F.md5(chunk)),
    lambda chunk: F.unhex(F.sha2(chunk, 256)),
)
# A text can be split before sentence-ending punctuation, or after 1,024 characters without any.
_SENTENCE_PATTERN = r"(?s).[^.!?]{0,1023}+"


def find_exact_duplicates(
    docs: DataFrame, sentences_per_chunk: int = 32, digests: Sequence[Digest] = DIGESTS
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace.

    Returns one row per input row: the document key, `doc_id`, `keep_id` (the smallest id in its
    group), `group_size`, `kept` and the `text_sha256` of the normalised text.

    A null text is treated as empty. Exactly one row per group is kept, even if rows are duplicated. A row
    with a null id is kept only if all ids in its group are null. Texts may have any length, other columns
    are ignored, and an empty input gives an empty result.
    """
    chunked_df = chunk_texts(docs, sentences_per_chunk)
    recipe = F.transform(
        "chunks", _select_collision_free_digest(chunked_df, digests)
    ).alias("recipe")
    # The row id only breaks ties between duplicate rows. It is materialised before anything depends on it.
    row_id = F.monotonically_increasing_id().alias("serial")
    recipes_df = store(
        chunked_df.select(row_id, *DOC_KEY, "doc_id", "text_sha256", recipe)
    )

    sort_key = F.struct(*DOC_KEY, "serial", "doc_id")
    groups_df = (
        recipes_df.groupBy("recipe")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    canonical_row = F.coalesce("first", sort_key)
    return lookup(recipes_df, groups_df, "recipe", "left").select(
        *DOC_KEY,
        "doc_id",
        canonical_row["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (canonical_row["serial"] == F.col("serial")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    return filter_documents_by_key(docs, find_exact_duplicates(docs).filter("kept"))


def chunk_texts(docs: DataFrame, sentences_per_chunk: int = 32) -> DataFrame:
    """Split each document's normalised text into a `chunks` array and compute its `text_sha256`.

    A chunk starts at each sentence whose hash is divisible by `sentences_per_chunk`, so an edit
    only affects the chunk that contains it. An empty text produces one empty chunk.
    """
    sentences = F.col("sentences")
    starts = F.col("starts")

    def index_if_boundary(sentence: Column, index: Column) -> Column:
        return F.when(
            (index > 0) & (F.xxhash64(sentence) % sentences_per_chunk == 0), index
        )

    def build_chunk(start: Column, chunk_index: Column) -> Column:
        end = F.coalesce(F.get(starts, chunk_index + 1), F.size(sentences))
        return F.array_join(F.slice(sentences, start + 1, end - start), "")

    return (
        select_keyed_text(docs)
        .withColumn("text", collapse_whitespace(F.col("text")))
        .withColumn(
            "sentences", F.regexp_extract_all("text", F.lit(_SENTENCE_PATTERN), 0)
        )
        .withColumn(
            "starts",
            F.array_prepend(
                F.array_compact(F.transform(sentences, index_if_boundary)), 0
            ),
        )
        .withColumns(
            {
                "text_sha256": F.sha2("text", 256),
                "chunks": F.transform(starts, build_chunk),
            }
        )
        .select(*DOC_KEY, "doc_id", "text_sha256", "chunks")
    )


def build_chunk_dictionary(
    chunked_df: DataFrame, digest: Digest = DIGESTS[0]
) -> DataFrame:
    """Return each distinct `chunk` with its `chunk_id`. Each task deduplicates its chunks before the shuffle."""
    distinct_chunks_df = chunked_df.select(
        F.explode_outer("chunks").alias("chunk")
    ).distinct()
    return distinct_chunks_df.select(digest(F.col("chunk")).alias("chunk_id"), "chunk")


def _select_collision_free_digest(
    chunked_df: DataFrame, digests: Sequence[Digest]
) -> Digest:
    """The first of `digests` that gives no two different chunks of this corpus the same identifier."""
    for digest in digests:
        if store(
            build_chunk_dictionary(chunked_df, digest)
            .groupBy("chunk_id")
            .count()
            .filter("count > 1")
        ).isEmpty():
            return digest
    raise ValueError("every digest gives some different chunks the same identifier")
