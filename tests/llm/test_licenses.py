"""Tests that licenses are identified anywhere in a text and length pruning loses no matches. Notices are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.helpers import collect_rows
from tests.llm.corpus import make_documents_df, edge_case_documents, random_text
from tillbook.llm.license_templates import Template, standard_templates
from tillbook.llm.licenses import TemplateIndex, scan_licenses

INDEX = TemplateIndex(standard_templates(), 0.9)


def rank_and_dice(left: str, right: str) -> tuple[int, float]:
    a = Counter(pairwise(left))
    b = Counter(pairwise(right))
    overlap = (a & b).total()
    return overlap - (a - b).total() - (b - a).total(), 2 * overlap / (
        a.total() + b.total()
    )


def get_license_text(license_id: str) -> str:
    return max(
        (
            template.text
            for template in standard_templates()
            if template.license == license_id
        ),
        key=len,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc", max_size=16),
    st.lists(st.text("abc", min_size=2, max_size=8), max_size=3),
    st.floats(0.3, 1),
)
def test_best_match_agrees_with_brute_force(text, templates, threshold):
    index = TemplateIndex(
        [Template(template, "any", " ".join(template)) for template in templates],
        threshold,
    )
    passages = [
        text[start : end + 1] for start, end in combinations(range(len(text)), 2)
    ]
    ranked = sorted(
        (
            rank_and_dice(passage, template)
            for passage in passages
            for template in templates
        ),
        reverse=True,
    )
    passing_scores = [score for _, score in ranked if score >= threshold]
    assert [match.score for match in index.find(" ".join(text))[:1]] == passing_scores[
        :1
    ]


def test_identifies_every_template_embedded_in_other_text():
    rng = Random(10)
    for template in standard_templates():
        matches = INDEX.find(
            f"{random_text(rng, 30)} {template.text.upper()}\n{random_text(rng, 30)}"
        )
        assert [(match.license, match.score, match.start) for match in matches] == [
            (template.license, 1, 30)
        ]


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("Released under the Widget License.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("All of the rights in the reserved seats", []),
        (
            "released under the ＭＩＴ licence; art licensed under CC BY-NC 4.0",
            ["CC-BY-NC-4.0", "MIT"],
        ),
        (
            get_license_text("MIT")
            .replace("\n", "\n * ")
            .replace("any person", "anybody"),
            ["MIT"],
        ),
        (
            get_license_text("BSD-3-Clause").replace(
                "the copyright holder", "Example Ltd"
            ),
            ["BSD-3-Clause"],
        ),
    ],
)
def test_distinguishes_similar_notices(text, licences):
    assert sorted(match.license for match in INDEX.find(text)) == licences


def test_scan_returns_best_matching_license_per_row(spark):
    licensed_rows = [
        (
            1,
            f"{random_text(Random(11), 50_000)} Released under the MIT License.",
            "MIT",
            "permissive",
        ),
        (
            2,
            f"Copyright Example Ltd. All rights reserved. {get_license_text('ISC')[:-8]}",
            "ISC",
            "permissive",
        ),
        (3, "All rights reserved.", "All-Rights-Reserved", "reserved"),
    ]
    result_df = scan_licenses(
        make_documents_df(
            spark, [*(row[:2] for row in licensed_rows), *edge_case_documents()]
        )
    )
    expected = [(row[0], *row[2:]) for row in licensed_rows] + [
        (doc_id, None, None) for doc_id, _ in edge_case_documents()
    ]
    assert_same_rows(collect_rows(result_df, "doc_id", "license", "family"), expected)
