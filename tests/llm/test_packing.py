"""Tests that bin completion is optimal on small inputs, beats best fit on large ones, and preserves all tokens."""

from __future__ import annotations

import os
from collections import defaultdict
from cProfile import Profile
from functools import cache
from itertools import chain
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tillbook.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_lengths,
)
from tillbook.llm.packing import assemble_sequences, pack_pieces
from tillbook.llm.queries import TOKENIZER_FILE
from tillbook.llm.tokens import tokenize_pieces


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def min_bins_and_last_load(subset: frozenset[int]) -> tuple[int, int]:
        candidates = [(0, capacity)] * (not subset)
        for last in subset:
            bins, load = min_bins_and_last_load(subset - {last})
            load += lengths[last]
            candidates.append(
                (bins, load) if load <= capacity else (bins + 1, lengths[last])
            )
        return min(candidates)

    return min_bins_and_last_load(frozenset(range(len(lengths))))[0]


def assert_valid_packing(bins, lengths, capacity) -> None:
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        0 < sum(bin_items) <= capacity for bin_items in bins
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 30), max_size=10)
    | st.lists(st.integers(5, 16), min_size=6, max_size=10)
)
def test_small_inputs_are_packed_optimally(lengths):
    bins = pack_lengths(lengths, 30, effort=10**6)
    assert_valid_packing(bins, lengths, 30)
    assert (
        bin_count_lower_bound(lengths, 30)
        <= len(bins)
        == optimal_bin_count(lengths, 30)
    )


def test_search_finds_perfect_packings_missed_by_best_fit():
    rng, best_fit_misses = Random(6), 0
    for _ in range(100):
        lengths = [
            int(n)
            for _ in range(5)
            for n in np.diff([0, *sorted(rng.sample(range(1, 100), 3)), 100])
        ]
        best_fit_misses += len(best_fit_decreasing(lengths, 100)) > 5
        assert len(pack_lengths(lengths, 100, effort=10**6)) == 5
    assert best_fit_misses > 20


def test_zero_search_budget_falls_back_to_best_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert (
        pack_lengths(lengths, 10, effort=0)
        == best_fit_decreasing(lengths, 10)
        == [[5, 4], [4, 3, 2], [2]]
    )
    assert len(pack_lengths(lengths, 10, effort=50)) == 2


def test_large_shard_uses_fewer_bins_than_best_fit():
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.3, 0.5, 8000)
        .astype(int)
        .clip(1, 2048)
        .tolist()
    )
    bins = pack_lengths(lengths, 2048, effort=50 * len(lengths))
    assert_valid_packing(bins, lengths, 2048)
    assert len(bins) < len(best_fit_decreasing(lengths, 2048))


def test_call_count_is_bounded_for_bins_with_many_short_pieces():
    lengths = [*range(105, 165, 3)] * 23
    search_budget = 2000
    with Profile() as profile:
        bins = pack_lengths(lengths, 2048, search_budget)
    assert_valid_packing(bins, lengths, 2048)
    assert len(bins) == bin_count_lower_bound(lengths, 2048) + 1
    assert sum(entry.callcount for entry in profile.getstats()) < 60 * search_budget


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_preserve_all_tokens(spark, name, by_word):
    rng = Random(7)
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], name))
    edge_case_row = (999, "it 's ΟΔΟΣ e \u0301 <|endoftext|>x DON'T 1 234")
    rows = [
        *((doc_id, random_text(rng, rng.randrange(60))) for doc_id in range(300)),
        edge_case_row,
        *edge_case_documents(),
    ]
    pieces_df = tokenize_pieces(
        make_documents_df(spark, rows), tokenizer_path, 128, end_id=0, by_word=by_word
    )
    sequences = assemble_sequences(
        pack_pieces(pieces_df, 128, shard_size=1000)
    ).collect()

    actual = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 128
        actual += [
            (part.doc_id, part.piece, *ids[part.offset : part.offset + part.length])
            for part in sequence.pieces
        ]
    tokenizer, expected = Tokenizer.from_file(tokenizer_path), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 128, *ids[start : start + 128])
            for start in range(0, len(ids), 128)
        ]
    assert_same_rows(actual, expected)
    assert len(sequences) <= 1.01 * len(
        best_fit_decreasing([len(piece) - 2 for piece in expected], 128)
    )


def test_per_word_tokenization_matches_full_text_on_control_characters_and_invalid_utf8(
    spark,
):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    control_chars_df = make_documents_df(
        spark, [(code, f"a{chr(code)} {chr(code)} b") for code in range(32)]
    ).select("doc_id", "text")
    docs = control_chars_df.union(spark.sql("select 99, string(x'61ff2062')"))
    per_word, full_text = (
        tokenize_pieces(docs, tokenizer_path, 3, by_word=flag).collect()
        for flag in (True, False)
    )
    assert_same_rows(per_word, full_text)


def test_heavily_duplicated_piece_is_distributed_across_shards(spark):
    pieces_df = with_conflicting_columns(
        table(spark, "doc_id bigint, piece int, length bigint", [(None, 0, 5)] * 400)
    )
    sequences = defaultdict(list)
    for row in (
        pack_pieces(pieces_df, 10, shard_size=100)
        .selectExpr("*", "spark_partition_id() as shard")
        .collect()
    ):
        sequences[row.shard, row.sequence_id].append(row.offset)
    assert len({shard for shard, _ in sequences}) == 4
    assert list(map(sorted, sequences.values())) == [[0, 5]] * 200


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack_pieces(
            table(spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)]),
            10,
        ).collect()
