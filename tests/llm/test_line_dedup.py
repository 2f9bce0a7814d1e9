"""Tests that join-based line deduplication matches a brute-force comparison against all earlier lines."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.helpers import collect_by_key, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    split_words,
)
from tillbook.llm.line_dedup import (
    edit_distance,
    remove_duplicate_lines,
    find_duplicate_lines,
)
from tillbook.llm.queries import deduplicated_lines
from tillbook.sources.tables import table_path


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def brute_force_line_dedup(rows, max_edits: int, min_words: int) -> list[tuple]:
    def is_duplicate(left: list[str], right: list[str]) -> bool:
        allow_fuzzy_match = (
            min(len(left), len(right)) >= min_words
            and abs(len(left) - len(right)) <= max_edits
        )
        return (
            left == right or allow_fuzzy_match and levenshtein(left, right) <= max_edits
        )

    seen_lines, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            words = split_words(line)
            if not (words and any(is_duplicate(words, other) for other in seen_lines)):
                retained_lines.append(line)
            seen_lines.append(words)
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return [results[row] for row in rows]


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_levenshtein(left, right, limit):
    assert edit_distance(left, right, limit) == min(levenshtein(left, right), limit + 1)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize(
    ("max_edits", "min_words", "alphabet"),
    [(0, 1, "ab"), (1, 4, "abc"), (2, 5, "abcde")],
)
def test_line_dedup_matches_brute_force(spark, max_edits, min_words, alphabet):
    rng = Random(max_edits)

    def random_line() -> str:
        return rng.choice([" ", " \t"]).join(rng.choices(alphabet, k=rng.randrange(11)))

    rows = [
        *((doc_id, "\n".join(random_line() for _ in range(8))) for doc_id in range(45)),
        *edge_case_documents(),
    ]
    result_df = remove_duplicate_lines(
        make_documents_df(spark, rows), max_edits, min_words
    )
    assert_same_rows(
        collect_rows(result_df, "doc_id", "n_lines", "n_removed", "text"),
        brute_force_line_dedup(rows, max_edits, min_words),
    )


def test_allows_one_word_edit_for_lines_of_at_least_five_words(spark, tmp_path):
    # Synthetic lines of six, five and three words, followed by edited variants.
    rows = [
        (1, "a b c d e f\ng h i j k\nl m n"),
        (2, "a b c x e f"),
        (3, "a b d e f\ng h x j k\nl x n\na x c d y f"),
    ]
    make_documents_df(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    removed = collect_by_key(
        deduplicated_lines(spark, str(tmp_path)), "doc_id", "removed_lines"
    )
    assert removed == {1: [], 2: [0], 3: [0, 1]}


def test_long_lines_are_compared_without_truncation(spark):
    line = random_text(Random(9), 30_000)
    rows = [
        (1, f"a {line} b"),
        (2, f"a {line}"),
        (3, f"c {line} d"),
        (4, f"a {line} e\n\n"),
    ]
    removed = collect_by_key(
        remove_duplicate_lines(make_documents_df(spark, rows)),
        "doc_id",
        "removed_lines",
    )
    assert removed == {1: [], 2: [0], 3: [], 4: [0]}


def test_templated_lines_match_only_first_occurrence(spark):
    rows = [
        (i, f"This page was last changed {i} days ago by a visitor")
        for i in range(3000)
    ]
    match_counts_df = (
        find_duplicate_lines(make_documents_df(spark, rows))
        .groupBy("earlier._id", "distance")
        .count()
    )
    assert collect_rows(match_counts_df) == [(0, 1, 2999)]
