"""Tests that SimHash fingerprints match the reference and covering masks miss no edges, even in skewed buckets."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.helpers import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    min_doc_id,
    split_words,
    table,
)
from tillbook.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicates,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(vertices, edges) -> dict[int, frozenset]:
    component_by_vertex = {vertex: frozenset([vertex]) for vertex in vertices}
    for left, right in edges:
        if right not in component_by_vertex[left]:
            merged = component_by_vertex[left] | component_by_vertex[right]
            component_by_vertex.update(dict.fromkeys(merged, merged))
    return component_by_vertex


def close_pairs(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_mask in (0, covering_masks(3)[0]):
        masks = covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize(("radius", "bucket_limit"), [(1, 4), (2, 16), (3, 256)])
def test_hamming_edges_yield_same_components_as_all_pairs(spark, radius, bucket_limit):
    rng = Random(radius)
    centres = [0, rng.getrandbits(64), rng.getrandbits(64)]
    bits = [1 << position for position in range(40, 64)]
    unsigned = [
        centre ^ sum(rng.sample(bits, i % 6)) for centre in centres for i in range(200)
    ]
    signed = np.array(unsigned, np.uint64).view(np.int64).tolist()
    edges = collect_rows(
        build_hamming_edges(
            table(spark, "fingerprint bigint", zip(signed)), radius, bucket_limit
        )
    )
    assert components(signed, edges) == components(signed, close_pairs(signed, radius))


@pytest.mark.usefixtures("any_size")
def test_near_duplicate_clusters_match_brute_force(spark):
    rng = Random(8)
    words, rows = random_text(rng, 400).split(), edge_case_documents()
    for i in range(60):
        words[rng.randrange(len(words))] = "Edited"
        rows.append((59 - i, " ".join(words)))
    rows += [(70, "Two WORDS"), (71, "two\nwords"), (72, "É"), (73, "é")]

    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = components(fingerprints, close_pairs(fingerprints, 2))
    assert max(map(len, clusters.values())) > 3
    expected = [
        (
            doc_id,
            value,
            min_doc_id(
                row[0]
                for row, other in zip(rows, fingerprints)
                if other in clusters[value]
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    actual = find_near_duplicates(make_documents_df(spark, rows)).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        expected,
    )


def test_drop_near_duplicates_keeps_one_unmodified_row_per_cluster(spark):
    duplicates = [(2, "A b c"), (2, "A b c"), (3, "a B c"), (None, "a b c")]
    docs = make_documents_df(spark, [*duplicates, (None, "d"), (4, None), (5, " ")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.schema == docs.schema
    assert_same_rows(
        collect_rows(deduped_df, "doc_id", "text"),
        [(2, "A b c"), (None, "d"), (4, None)],
    )
