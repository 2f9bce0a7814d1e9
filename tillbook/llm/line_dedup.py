"""Fuzzy line deduplication within a word-level edit distance, using a deletion-neighbourhood join.

A variant of a line is formed by deleting up to `max_edits` words. Each deletion either leaves a gap,
representing a substitution, or is closed by shifting the following words left. Two lines are within
the threshold if and only if they share a variant whose gaps and closed deletions on both sides total
at most `max_edits` (after Bocek, Hunt and Stiller, 2007). Each line is therefore compared only with
the earliest line for each variant, so a template with millions of instances causes no pair explosion.

Exact duplicates are removed first. Remaining lines that share no long block of words with another
line cannot have a near duplicate, and are filtered out before the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, combinations, product

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_text,
    select_keyed_bytes,
)
from tillbook.llm.execution import store
from tillbook.llm.workers import map_rows
from tillbook.operators.lookup import hash_in, find_hot_key_hashes, lookup

# Variants use a polynomial hash modulo 2^64. The base is odd, so a gap is closed by multiplying by its inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_LINE_POSITION_TYPE = "struct<_id: bigint, _version: bigint, line: int>"


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, ordering lines by document id and position.

    Lines with at least `min_words` words match if they differ by at most `max_edits` word insertions,
    deletions or substitutions; shorter lines must have identical words. Matching runs against the
    input, so the earlier line may itself be removed. Blank lines are kept. A line of n words has about
    (2n)^max_edits variants.

    Returns one row per input row: `doc_id`, `n_lines`, `n_removed`, `removed_lines` (zero-based) and
    the remaining `text`. Null text counts as one blank line, and null ids sort last. Rows with the same
    id and text are treated as one document, but each gets an output row. Text length is unlimited,
    other columns are ignored, and empty input produces empty output.
    """
    duplicates = find_duplicate_lines(docs, max_edits, min_words).select("place.*")
    removed_by_doc = store(
        duplicates.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_set("line")).alias("removed")
        )
    )
    lines = F.col("lines")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed),
        lambda i: lines[i],
    )
    return _join_line_numbers(docs, removed_by_doc, "left").select(
        "doc_id",
        F.size(lines).cast("bigint").alias("n_lines"),
        F.size(removed).cast("bigint").alias("n_removed"),
        removed.alias("removed_lines"),
        F.array_join(retained_lines, "\n").alias("text"),
    )


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Return each duplicate line's `place` (document key and line number), `earlier` matches and edit `distance`."""
    if min_words <= max_edits:
        raise ValueError(
            "min_words must exceed max_edits, or all short lines would match each other"
        )
    signature_fn = partial(
        _generate_line_signatures, max_edits=max_edits, min_words=min_words
    )
    schema = f"{DOC_KEY_SCHEMA}, line int, digest binary, blocks array<bigint>"
    signatures = map_rows(
        select_keyed_bytes(docs).select(*DOC_KEY, "text"), signature_fn, schema
    )
    lines = store(signatures.select(_line_position(), "digest", "blocks"))
    distinct_lines = store(
        lines.groupBy("digest").agg(
            F.min("place").alias("earlier"),
            F.count("*").alias("count"),
            F.any_value("blocks").alias("blocks"),
        )
    )
    matches = lookup(
        lines.drop("blocks"),
        distinct_lines.filter("count > 1").select("digest", "earlier"),
        "digest",
    )
    exact_duplicates = matches.filter("place != earlier").select(
        "place", "earlier", F.lit(0).alias("distance")
    )
    if not max_edits:
        return exact_duplicates
    return exact_duplicates.unionByName(
        _find_near_duplicate_lines(
            _find_candidate_lines(docs, distinct_lines), max_edits
        )
    )


def edit_distance(left: Sequence, right: Sequence, limit: int) -> int:
    """Return the Levenshtein distance between two sequences, capped at `limit` + 1."""
    prefix_len = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if prefix_len is None:
        return min(abs(len(left) - len(right)), limit + 1)
    if limit == 0:
        return 1
    return 1 + min(
        edit_distance(left[prefix_len + a :], right[prefix_len + b :], limit - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the `place` and `text` of distinct lines that share a block hash with another line."""
    blocks = distinct_lines.select(
        F.col("earlier").alias("place"), F.explode("blocks").alias("block")
    )
    candidate_positions = _filter_to_duplicate_keys(blocks, "block").select("place.*")
    line_numbers = store(
        candidate_positions.groupBy(*DOC_KEY).agg(F.collect_set("line").alias("wanted"))
    )
    line_structs = F.transform(
        "wanted", lambda i: F.struct(i.alias("line"), F.col("lines")[i].alias("text"))
    )
    candidates = _join_line_numbers(docs, line_numbers, "inner").select(
        *DOC_KEY, F.inline(line_structs)
    )
    return store(
        candidates.select(_line_position(), F.col("text").cast("binary")).distinct()
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Join `lines` on variant hash and verify each line's edit distance to its earliest matches."""
    schema = (
        f"place {_LINE_POSITION_TYPE}, closed int, spare int, variants array<bigint>"
    )
    variant_groups = store(
        map_rows(lines, partial(_generate_variant_hashes, max_edits=max_edits), schema)
    )
    variants = variant_groups.select(
        "place", "closed", "spare", F.explode("variants").alias("variant")
    )
    shared_variants = store(_filter_to_duplicate_keys(variants, "variant"))

    earliest_by_budget = [
        F.min(F.when(F.col("closed") <= budget, F.col("place")))
        for budget in range(max_edits + 1)
    ]
    earliest = shared_variants.groupBy("variant").agg(
        F.array(*earliest_by_budget).alias("earliest")
    )
    pairs = lookup(shared_variants, earliest, "variant").selectExpr(
        "place", "earliest[spare] as earlier"
    )
    candidates = store(pairs.filter("earlier < place").distinct())

    def verify_pair(
        place: dict, earlier: dict, text: bytes, earlier_text: bytes
    ) -> Iterator[tuple]:
        if (
            distance := edit_distance(text.split(), earlier_text.split(), max_edits)
        ) <= max_edits:
            yield place, earlier, distance

    earlier_lines = lines.toDF("earlier", "earlier_text")
    text_pairs = lookup(
        lookup(candidates, lines, "place"),
        earlier_lines,
        "earlier",
        keys_from=candidates,
    )
    return map_rows(
        text_pairs,
        verify_pair,
        f"place {_LINE_POSITION_TYPE}, earlier {_LINE_POSITION_TYPE}, distance int",
    )


def _filter_to_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows with a duplicate `key`, in one shuffle. Hot keys are known duplicates, so are salted by `place`."""
    is_hot = hash_in([key], find_hot_key_hashes(df, [key]))
    salted_window = Window.partitionBy(key, F.when(is_hot, F.hash("place")))
    return (
        df.withColumn("count", F.count("*").over(salted_window))
        .filter(is_hot | (F.col("count") > 1))
        .drop("count")
    )


def _generate_line_signatures(
    key: int, version: int, text: bytes, max_edits: int, min_words: int
) -> Iterator[tuple]:
    for line_number, line in enumerate(text.split(b"\n")):
        if words := line.split():
            blocks = (
                _block_hashes(words, max_edits)
                if max_edits and len(words) >= min_words
                else []
            )
            yield key, version, line_number, xxhash.xxh3_128_digest(
                b" ".join(words)
            ), blocks


def _block_hashes(words: list[bytes], max_edits: int) -> list[int]:
    """Return block hashes such that any two lines within `max_edits` share at least one.

    By the pigeonhole principle, one of `max_edits` + 1 disjoint blocks of the shorter line is unedited.
    The first and last blocks align with the ends of both lines; others shift by at most `max_edits` words.
    """
    n_words, hashes = len(words), set()
    for width in {
        _round_down_block_width(n_words // (max_edits + 1)),
        _round_down_block_width((n_words - max_edits) // (max_edits + 1)),
    }:
        starts = [(0, 0), (max_edits, n_words - width)]
        for block in range(1, max_edits):
            starts += [
                (block, max(block * width + shift, 0))
                for shift in range(-max_edits, max_edits + 1)
            ]
        for block, start in starts:
            hashes.add(
                xxhash.xxh3_64_intdigest(b" ".join(words[start : start + width]), block)
                >> 1
            )
    return list(hashes)


def _round_down_block_width(width: int) -> int:
    """Round down to three significant bits, so most lines need only one block width for all possible matches."""
    dropped_bits = max(width.bit_length() - 3, 0)
    return width >> dropped_bits << dropped_bits


def _generate_variant_hashes(
    place: dict, text: bytes, max_edits: int
) -> Iterator[tuple]:
    """Yield all variant hashes in groups, each with its closed deletion count and remaining edit budget."""
    # The trailing sentinel distinguishes a gap at the end of the line from a closed deletion.
    symbols = np.array([*map(xxhash.xxh3_64_intdigest, text.split()), 1], np.uint64)
    prefix_hashes = np.cumulative_sum(
        symbols * np.full(len(symbols), _HASH_BASE, np.uint64).cumprod(),
        include_initial=True,
    )
    for n_edits in range(max_edits + 1):
        deleted_indices = np.fromiter(
            chain.from_iterable(combinations(range(len(symbols) - 1), n_edits)),
            np.int64,
        )
        deleted_indices = deleted_indices.reshape(-1 if n_edits else 1, n_edits)
        segment_hashes = np.full((len(deleted_indices), n_edits + 1), prefix_hashes[-1])
        segment_hashes[:, :-1] = prefix_hashes[deleted_indices]
        segment_hashes[:, 1:] -= prefix_hashes[deleted_indices + 1]
        for closed_flags in product((0, 1), repeat=n_edits):
            shifts = np.array(
                [
                    pow(_HASH_BASE_INVERSE, sum(closed_flags[:i]), 2**64)
                    for i in range(n_edits + 1)
                ],
                np.uint64,
            )
            yield place, sum(closed_flags), max_edits - n_edits, (
                segment_hashes @ shifts
            ).view(np.int64)


def _join_line_numbers(docs: DataFrame, line_numbers: DataFrame, how: str) -> DataFrame:
    """Join documents to their line number arrays and split each text into a `lines` column.

    The arrays grow with the corpus and take many times their stored size in memory, so they are never
    broadcast. `lines` comes from a generator so that Spark can't inline the split into a loop that reads it.
    """
    joined = select_keyed_text(docs).join(line_numbers.hint("merge"), DOC_KEY, how)
    return joined.select("*", F.explode(F.array(F.split("text", "\n"))).alias("lines"))


def _line_position() -> Column:
    return F.struct(*DOC_KEY, "line").alias("place")
