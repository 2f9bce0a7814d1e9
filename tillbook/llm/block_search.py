"""Exact top-k search by block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

Each vector dimension is treated as a term. Candidates are ordered so that similar vectors are adjacent,
then split into blocks. Each block stores the minimum and maximum of every term, which give an upper
bound on the scores of its vectors. A query visits blocks in descending order of upper bound, scores
each using the block's forward index, and stops when the bounds fall below its kth score.

Spark partitions the candidates into shards and the queries into batches, both of bounded size. Each task
searches one shard for one batch, and only the top k results of each search are shuffled and merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.execution import store
from tillbook.llm.workers import ship_package

# Parallel arrays of query indices, candidate ids and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

_NO_SCORE = -(2**63 - 1)
# Together with the block size, these limit the number of scores a task holds in memory.
_QUERIES_AT_A_TIME, _BLOCKS_AT_A_TIME = 1024, 32
_REFINEMENT_ITERATIONS = 3
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and an integer `vector` holding floor(scale * x) for each component x of `embedding`.

    Embeddings that are null or contain a null, NaN or infinite component are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    vector = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = 64,
    shard_size: int = 16_384,
    batch_size: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller
    id, and a query never matches its own id. Rows with a null id or vector are dropped, and ids are
    deduplicated by keeping the smallest vector. Missing components are treated as 0. If there are fewer
    than `k` candidates, all are returned, and an empty input gives an empty result. The search fails
    if scores could overflow 64 bits.
    """
    ship_package(queries.sparkSession)
    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    num_batches = max(1, math.ceil(queries.count() / batch_size))
    num_shards = max(1, math.ceil(candidates.count() / shard_size))

    batches_df = queries.selectExpr(
        f"int(pmod(xxhash64(vec_id), {num_batches})) as batch",
        f"explode(sequence(0, {num_shards - 1})) as shard",
        "*",
    )
    shards_df = candidates.selectExpr(
        f"explode(sequence(0, {num_batches - 1})) as batch",
        f"int(pmod(xxhash64(vec_id div {block_size}), {num_shards})) as shard",
        "*",
    )

    def search(batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(batch, shard, k, block_size)

    hits_df = (
        batches_df.groupBy("batch", "shard")
        .cogroup(shards_df.groupBy("batch", "shard"))
        .applyInArrow(search, _HITS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class BlockIndex:
    """Block-max index over the candidates of one shard."""

    ids: list[np.ndarray]
    forward: list[np.ndarray]
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> BlockIndex:
        """Build an index with candidates grouped by id or by similarity, whichever gives tighter bounds."""

        def build_index(blocks: list[np.ndarray]) -> BlockIndex:
            forward = [vectors[rows] for rows in blocks]
            extrema = (
                np.array([reduce_fn(block, axis=0) for block in forward])
                for reduce_fn in (np.max, np.min)
            )
            return cls([ids[rows] for rows in blocks], forward, *extrema)

        id_order = np.argsort(ids)
        layouts = np.split(
            id_order, range(block_size, len(ids), block_size)
        ), _partition_into_blocks(vectors, id_order, block_size)
        return min(map(build_index, layouts), key=cls.looseness)

    def looseness(self) -> float:
        """Return the max-min range summed over all terms and blocks, weighted by block size."""
        return (self.maxima - self.minima).sum(axis=1, dtype=float) @ list(
            map(len, self.ids)
        )

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return the score upper bound for each query and block. Negative weights use the term's minimum."""
        return (
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        ).astype(np.int64)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of each query's top `k` candidates, and the total number of blocks scored.

        Queries run in lockstep, each with its own block order. The kth scores rise quickly at first and
        slowly later, so each step processes as many blocks as all previous steps combined, up to a limit.
        """
        bounds = self.bounds(queries)
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        top_k = _TopKCandidates(query_ids, k)
        num_visited = 0
        num_scored = 0
        while True:
            next_blocks = block_order[
                :, num_visited : num_visited + min(num_visited or 1, _BLOCKS_AT_A_TIME)
            ]
            # A block whose bound equals the kth score may still contain a tie with a smaller id.
            query_indices, block_offsets = np.nonzero(
                np.take_along_axis(bounds, next_blocks, 1) >= top_k.scores[:, -1:]
            )
            if not len(query_indices):
                return top_k.ids, top_k.scores, num_scored
            top_k.admit(
                self._score(
                    queries,
                    query_indices,
                    next_blocks[query_indices, block_offsets],
                    top_k.scores[:, -1:],
                )
            )
            num_visited = num_visited + next_blocks.shape[1]
            num_scored = num_scored + len(query_indices)

    def _score(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        blocks: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[Hits]:
        """Score each block against its queries in one matrix product, and yield hits that meet their thresholds."""
        block_order = np.argsort(blocks)
        thresholds = thresholds.astype(queries.dtype)
        unique_blocks, starts = np.unique(blocks[block_order], return_index=True)
        for block, rows in zip(
            unique_blocks, np.split(query_indices[block_order], starts[1:])
        ):
            scores = queries.take(rows, axis=0) @ self.forward[block].T
            hit_rows, hit_cols = np.divmod(
                np.flatnonzero(scores >= thresholds[rows]), scores.shape[1]
            )
            yield rows[hit_rows], self.ids[block][hit_cols], scores[
                hit_rows, hit_cols
            ].astype(np.int64)


class _TopKCandidates:
    """The running top `k` candidates for each query, in descending score order."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self._query_ids = query_ids
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.scores = np.full((len(query_ids), k), _NO_SCORE)

    def admit(self, hits: Iterable[Hits]) -> None:
        """Merge in hits that reach their query's kth score, excluding self-matches."""
        rows, ids, scores = map(np.concatenate, zip(*hits))
        improves_top_k = (ids != self._query_ids[rows]) & (
            (scores > self.scores[rows, -1]) | (ids < self.ids[rows, -1])
        )
        num_queries, k = self.ids.shape
        rows = np.append(np.arange(num_queries).repeat(k), rows[improves_top_k])
        ids = np.append(self.ids, ids[improves_top_k])
        scores = np.append(self.scores, scores[improves_top_k])
        order = np.lexsort((ids, -scores, rows))
        top_indices = order[
            np.searchsorted(rows[order], np.arange(num_queries))[:, None] + np.arange(k)
        ]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


def _partition_into_blocks(
    vectors: np.ndarray, rows: np.ndarray, block_size: int
) -> list[np.ndarray]:
    """Recursively bisect `rows` by projection until each part fits a block. Each side gets at least a quarter."""
    if len(rows) <= block_size:
        return [rows]
    centred = vectors[rows] - vectors[rows].mean(axis=0)
    projections = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(_REFINEMENT_ITERATIONS):
        projections = centred @ ((projections > 0) @ centred)
    min_size = math.ceil(len(rows) / 4)
    split_index = min(
        max(np.count_nonzero(projections <= 0), min_size), len(rows) - min_size
    )
    partitions = np.split(rows[np.argsort(projections, kind="stable")], [split_index])
    return [
        block
        for partition in partitions
        for block in _partition_into_blocks(vectors, partition, block_size)
    ]


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    ).dropna()
    return store(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _search_shard(
    batch: pa.Table, shard: pa.Table, k: int, block_size: int
) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if len(batch) and len(shard):
        queries, candidates = _to_exact_matrices(batch["vector"], shard["vector"])
        index = BlockIndex.of(shard["vec_id"].to_numpy(), candidates, block_size)
        query_ids = batch["vec_id"].to_numpy()
        for start in range(0, len(query_ids), _QUERIES_AT_A_TIME):
            query_slice = slice(start, start + _QUERIES_AT_A_TIME)
            ids, scores, _ = index.search(
                query_ids[query_slice], queries[query_slice], k
            )
            has_score = scores != _NO_SCORE
            hits.append(
                np.stack(
                    [
                        np.repeat(query_ids[query_slice], has_score.sum(axis=1)),
                        ids[has_score],
                        scores[has_score],
                    ]
                )
            )
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _to_exact_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad both inputs into matrices of equal width, using the fastest dtype that keeps inner products exact."""
    vectors = pa.chunked_array(queries.chunks + candidates.chunks)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        pc.list_flatten(vectors).fill_null(0).to_numpy()
    )

    query_matrix = matrix[: len(queries)]
    candidate_matrix = matrix[len(queries) :]
    score_bound = np.abs(query_matrix, dtype=float).max(axis=0) @ np.abs(
        candidate_matrix, dtype=float
    ).max(axis=0)
    if score_bound >= 2**62:
        raise OverflowError(
            "inner products of these vectors may not fit into 64 bits; use a smaller scale"
        )
    dtype = np.float32 if score_bound < 2**24 else np.int64
    return query_matrix.astype(dtype), candidate_matrix.astype(dtype)
