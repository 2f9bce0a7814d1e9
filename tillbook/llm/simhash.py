"""Near-duplicate detection by SimHash fingerprints and covering locality-sensitive hashing (Pagh, SODA 2016).

For any `radius` bits, a covering family has at least one mask that excludes them all. Two fingerprints
within that Hamming distance therefore share a bucket in some table, so there are no false negatives.
Buckets too large for one task are split again with masks over their remaining bits, never truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    filter_documents_by_key,
    select_keyed_bytes,
)
from tillbook.llm.execution import typed_literal, store
from tillbook.llm.workers import map_rows
from tillbook.operators.components import connected_components
from tillbook.operators.keys import union_all
from tillbook.operators.lookup import lookup

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 2, bucket_limit: int = 256
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `radius`.

    Returns one row per input row: the document key, `doc_id`, the 64-bit `fingerprint`, `component_id`
    (the smallest id in the component) and `kept` (whether this is the component's first document).

    Null or blank text has fingerprint 0 and is clustered as usual. Null ids sort last, and duplicate rows
    get identical results. Text length is unlimited, other columns are ignored, and empty input produces
    empty output. `bucket_limit` affects only performance, not the result.
    """

    def add_fingerprint(
        key: int, version: int, doc_id: int | None, text: bytes
    ) -> Iterator[tuple]:
        yield key, version, doc_id, fingerprint(text, shingle_size)

    fingerprints = store(
        map_rows(
            select_keyed_bytes(docs),
            add_fingerprint,
            f"{DOC_KEY_SCHEMA}, doc_id bigint, fingerprint bigint",
        )
    )
    components = connected_components(
        build_hamming_edges(fingerprints, radius, bucket_limit)
    )
    joined = lookup(
        fingerprints,
        components.withColumnRenamed("vertex", "fingerprint"),
        "fingerprint",
        "left",
    )
    members = store(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )

    sort_key = F.struct(*DOC_KEY, "doc_id")
    groups = (
        members.groupBy("component")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    canonical = F.coalesce("first", sort_key)
    return lookup(members, groups, "component", "left").select(
        *DOC_KEY,
        "doc_id",
        "fingerprint",
        canonical["doc_id"].alias("component_id"),
        (canonical == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row per cluster from `find_near_duplicates`, preserving all columns."""
    return filter_documents_by_key(
        docs, find_near_duplicates(docs, shingle_size, radius).filter("kept")
    )


def fingerprint(text: bytes, shingle_size: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half the XXH64 hashes of the text's word shingles.

    ASCII letters are lowercased. Text with fewer than `shingle_size` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
    ).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE])
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return 2^(radius + 1) - 1 signed masks containing `fixed_bits`. Any `radius` other bits are unset in some mask.

    Each free bit is assigned a nonzero binary vector of length radius + 1, and each mask includes the
    bits whose vector has an odd dot product with its own. Any `radius` vectors have a common orthogonal
    vector. Unit vectors are assigned first, so that every mask includes at least one free bit.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not fixed_bits & bit
    ]
    return [
        fixed_bits
        + sum(
            bit
            for bit, vector in zip(free_bits, cycle(vectors))
            if (vector & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = 256
) -> DataFrame:
    """Build edges (`source`, `target`) between `fingerprint` values within `radius`, so a path joins each such pair.

    Each bucket yields a spanning forest instead of all pairs, so the edge count scales with the fingerprint count.
    """
    if bucket_limit < 1 << radius:
        raise ValueError("bucket_limit must be at least 2 to the power of the radius")
    pending = fingerprints.select(
        "fingerprint", F.lit(0).cast("bigint").alias("mask")
    ).distinct()
    pending_masks, edge_dfs = [0], []
    while pending_masks:
        child_masks = typed_literal(
            {mask: covering_masks(radius, mask) for mask in pending_masks},
            "map<string, array<bigint>>",
        )
        bucketed = (
            store(pending)
            .select(
                "fingerprint",
                F.explode(child_masks[F.col("mask").cast("string")]).alias("mask"),
            )
            .withColumn("bucket", F.expr("fingerprint & mask"))
        )
        bucket_sizes = store(
            bucketed.groupBy("mask", "bucket").count().filter("count > 1")
        )
        small, oversized = bucket_sizes.filter(
            F.col("count") <= bucket_limit
        ), bucket_sizes.filter(F.col("count") > bucket_limit)

        buckets = lookup(bucketed, small, ["mask", "bucket"], "left_semi").groupBy(
            "mask", "bucket"
        )
        members = buckets.agg(
            F.sort_array(F.collect_list("fingerprint")).alias("members")
        ).select("members")
        edge_dfs.append(
            map_rows(
                members,
                partial(_spanning_forest, radius=radius),
                "source bigint, target bigint",
            )
        )

        pending = lookup(bucketed, oversized, ["mask", "bucket"], "left_semi").drop(
            "bucket"
        )
        pending_masks = [
            row.mask for row in oversized.select("mask").distinct().collect()
        ]
    return union_all(edge_dfs)


def _spanning_forest(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    unvisited = np.array(members, np.int64)
    while len(unvisited) > 1:
        frontier = unvisited[:1].tolist()
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            source = frontier.pop(0)
            within_radius = (
                np.bitwise_count((unvisited ^ source).view(np.uint64)) <= radius
            )
            neighbours, unvisited = (
                unvisited[within_radius].tolist(),
                unvisited[~within_radius],
            )
            frontier += neighbours
            yield from ((source, target) for target in neighbours)
