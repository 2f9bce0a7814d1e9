"""Tests for exact deduplication: duplicate grouping, content-defined chunking and hash collision detection."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.helpers import collect_by_key, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    min_doc_id,
)
from tillbook.llm.exact_dedup import (
    DIGESTS,
    chunk_texts,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def brute_force_duplicates(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min_doc_id(ids),
            len(ids),
            position == ids.index(min_doc_id(ids)),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for position, doc_id in enumerate(ids)
    ]


def collect_dedup_results(docs, **options) -> list:
    return collect_rows(
        find_exact_duplicates(docs, **options),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


@pytest.mark.usefixtures("any_size")
def test_duplicate_groups_match_brute_force(spark):
    text = random_text(Random(1), 2000)
    first, _, rest = text.partition(". ")
    variants = [
        text,
        text.replace(" ", "\n\t "),
        f" {text}",
        f"{text} ",
        text.upper(),
        f"{rest}. {first}",
        text * 2,
    ]
    rows = [
        *enumerate(variants),
        *((doc_id, "hot  copy") for doc_id in range(100, 160)),
        *edge_case_documents(),
    ]
    assert_same_rows(
        collect_dedup_results(make_documents_df(spark, rows), sentences_per_chunk=4),
        brute_force_duplicates(rows),
    )


def test_distinguishes_texts_by_chunk_order_and_count(spark):
    rows = list(enumerate([".a.b", ".b.a", ".a.b.b", ".a.b"]))
    assert_same_rows(
        collect_dedup_results(make_documents_df(spark, rows), sentences_per_chunk=1),
        brute_force_duplicates(rows),
    )


def test_chunks_reconstruct_text_and_insertion_changes_only_one_chunk(spark):
    text = random_text(Random(2), 5000)
    chunks = collect_by_key(
        chunk_texts(make_documents_df(spark, [(1, text), (2, f"new {text}")]), 8),
        "doc_id",
        "chunks",
    )
    assert "".join(chunks[1]) == text
    assert len(chunks[1]) > 20 and chunks[1][1:] == chunks[2][1:]


def test_hash_collision_falls_back_to_next_digest_or_raises(spark):
    rows = [(1, "ab"), (2, "cd"), (3, "ab")]
    assert_same_rows(
        collect_dedup_results(
            make_documents_df(spark, rows), digests=[F.length, *DIGESTS]
        ),
        brute_force_duplicates(rows),
    )
    with pytest.raises(ValueError, match="same identifier"):
        find_exact_duplicates(make_documents_df(spark, rows), digests=[F.length])


@pytest.mark.usefixtures("any_size")
def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs = make_documents_df(
        spark,
        [
            (2, "a  b"),
            (2, "a  b"),
            (3, "a b"),
            (None, "a b"),
            (None, "c"),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.schema == docs.schema
    assert_same_rows(
        collect_rows(deduped_df, "doc_id", "text"),
        [(2, "a  b"), (None, "c"), (4, None)],
    )
