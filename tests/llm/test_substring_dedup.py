"""Tests that substring deduplication finds every repeated window at any alignment and ignores shorter matches."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.compare import assert_same_rows
from tests.helpers import collect_by_key
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    split_words,
)
from tillbook.llm.substring_dedup import DifferenceCover, remove_duplicate_passages

SHORT_COVER = DifferenceCover(7, (0, 1, 3))


def brute_force_substring_dedup(rows, window: int) -> list[tuple]:
    doc_words = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                tuple(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


def collect_dedup_results(spark, rows, *dedup_args) -> list[tuple]:
    results = remove_duplicate_passages(
        make_documents_df(spark, rows), *dedup_args
    ).collect()
    return [
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in results
    ]


@pytest.mark.usefixtures("any_size")
def test_boundary_length_passages_match_brute_force_at_all_alignments(spark):
    rng, texts = Random(5), []
    for left in range(21):
        for right in range(21):
            for length in (34, 35):
                passage = random_text(rng, length)
                texts += [
                    f"{random_text(rng, offset)} {passage} {random_text(rng, offset % 3)}"
                    for offset in (left, right)
                ]
    rows = [*enumerate(texts, 2000), *edge_case_documents()]
    assert_same_rows(
        collect_dedup_results(spark, rows), brute_force_substring_dedup(rows, 35)
    )


@pytest.mark.parametrize("window", [7, 12])
def test_overlapping_and_self_repeating_passages_match_brute_force(spark, window):
    rng = Random(window)
    texts = [
        " ".join(rng.choices("abc"[: 2 + window % 2], k=rng.randrange(90)))
        for _ in range(40)
    ]
    rows = list(enumerate([*texts, "z " * window, "y " * (window + 1)]))
    assert_same_rows(
        collect_dedup_results(spark, rows, window, SHORT_COVER),
        brute_force_substring_dedup(rows, window),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " Top\n\n1 2 3 4\n5 6 7  end\n"),
        (2, "1 2 3 4 5 6 7"),
        (3, " clean\t text "),
    ]
    actual = collect_by_key(
        remove_duplicate_passages(make_documents_df(spark, rows), 7, SHORT_COVER),
        "doc_id",
        "spans",
        "text",
    )
    assert actual == {
        1: ([(1, 8)], " Top\n\nend\n"),
        2: ([(0, 7)], ""),
        3: ([], " clean\t text "),
    }


def test_rejects_settings_that_could_miss_matches(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="period"):
        remove_duplicate_passages(make_documents_df(spark, []), window=20)
