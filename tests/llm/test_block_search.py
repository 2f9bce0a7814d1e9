"""Tests that block-pruned top-k search returns exactly the same results as brute force."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.compare import assert_same_rows
from tests.helpers import collect_by_key, collect_rows
from tests.llm.corpus import table, with_conflicting_columns
from tillbook.llm.block_search import BlockIndex, quantize, top_inner_products

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("largest", [1, 10**8], ids=["many ties", "beyond floats"])
def test_matches_brute_force_across_shards_and_batches(spark, largest):
    rng = Random(largest)
    values = range(-largest, largest + 1)
    rows = [
        (vec_id, rng.choices(values, k=rng.choice([0, 3, 6, 6])))
        for vec_id in range(-50, 250)
    ]
    vectors_df = with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"),
        vectors_df,
        9,
        block_size=4,
        shard_size=70,
        batch_size=15,
    )
    assert_same_rows(
        result_df.collect(),
        brute_force_top_k([row for row in rows if row[0] % 7 == 0], rows, 9),
    )


def test_skips_nulls_and_duplicates_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [
            (1, [2]),
            (2, [3]),
            (2, [3]),
            (2, [9]),
            (None, [5]),
            (3, None),
            (4, [None, 1]),
        ],
    )
    result_df = top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 20)
    assert collect_rows(result_df.orderBy("rank")) == [(1, 1, 2, 6), (1, 2, 4, 0)]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 20).isEmpty()


def test_prunes_blocks_when_adjacent_ids_share_terms():
    rng = np.random.default_rng(0)
    vectors = np.repeat(np.eye(50), 40, axis=0) * 30 + rng.integers(0, 3, (2000, 50))
    ids = np.arange(2000)
    top_ids, _, blocks_scored = BlockIndex.of(ids, vectors, 20).search(
        ids[::100], vectors[::100], 5
    )
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert top_ids.ravel().tolist() == [
        hit[2] for hit in brute_force_top_k(rows[::100], rows, 5)
    ]
    assert blocks_scored == 2 * 20


def test_prunes_blocks_when_similar_vectors_have_scattered_ids():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-30, 31, (20, 32))[rng.integers(0, 20, 4000)] + rng.integers(
        -2, 3, (4000, 32)
    )
    ids = np.arange(4000)
    index = BlockIndex.of(ids, vectors, 32)
    top_ids, _, blocks_scored = index.search(ids[::200], vectors[::200], 5)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert top_ids.ravel().tolist() == [
        hit[2] for hit in brute_force_top_k(rows[::200], rows, 5)
    ]
    assert blocks_scored < 0.15 * 20 * len(index.ids)


def test_breaks_ties_by_id_for_heavily_duplicated_vector():
    rng = np.random.default_rng(0)
    ids = rng.permutation(900) - 450
    vectors = rng.integers(-9, 10, (900, 8))
    vectors[::3] = 9
    top_ids, _, _ = BlockIndex.of(ids, vectors, 8).search(ids[::20], vectors[::20], 20)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert top_ids.ravel().tolist() == [
        hit[2] for hit in brute_force_top_k(rows[::20], rows, 20)
    ]


def test_raises_when_scores_could_overflow(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(vectors_df, vectors_df, 1).collect()


def test_quantize_rounds_down_and_drops_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001], None, [None, 1.0], [math.nan], [-math.inf], []]
    quantized_df = quantize(
        table(spark, "vec_id bigint, embedding array<float>", enumerate(embeddings)), 64
    )
    assert collect_by_key(quantized_df, "vec_id", "vector") == {0: [32, -1], 5: []}
