"""Tests for trigram profiles and language identification on unseen text. The languages are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.helpers import collect_by_key, collect_rows
from tests.llm.corpus import make_documents_df, edge_case_documents, table
from tillbook.llm.language import (
    bundle_trigram_vectors,
    identify_languages,
    keep_known_languages,
    letter_vector,
    train_language_model,
)

LABELLED_SCHEMA = "lang string, text string"
# The first two languages have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "ka": ["ka", "to", "mi", "ne"],
    "ki": ["ik", "et", "am", "on"],
    "zh": ["山", "水木", "火", "𠀀"],
}


def generate_text(rng: Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def reference_profile(text: str | None, dimensions: int) -> np.ndarray:
    words = "".join(
        char if char.isalpha() else " " for char in (text or "").lower()
    ).split()
    code_points = [ord(char) for char in "\0".join(["", *words, ""])]
    profile = np.zeros(dimensions)
    for trigram in zip(code_points, code_points[1:], code_points[2:]):
        first, second, third = (
            letter_vector(code_point, 0, dimensions) for code_point in trigram
        )
        profile += np.roll(first, 2) * np.roll(second, 1) * third
    return profile


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(12)
    rows = [
        (language, generate_text(rng, language, 80))
        for language in SYLLABLES
        for _ in range(10)
    ]
    return train_language_model(
        table(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "ka to"), ("mute", "123"), ("mute", None)],
        )
    )


def test_bundled_trigram_vectors_match_reference_profiles():
    generated_texts = [
        generate_text(Random(num_words), "ka", num_words)
        for num_words in (4000, *range(99))
    ]
    texts = [None, "", "12 !", "a", "Éa,  b-c 𠀀İ", *generated_texts]
    assert (
        bundle_trigram_vectors(enumerate(texts), len(texts), 64)
        == [reference_profile(text, 64) for text in texts]
    ).all()


def test_identifies_language_of_short_unseen_texts(spark, model):
    rng = Random(14)
    expected = {doc_id: rng.choice(list(SYLLABLES)) for doc_id in range(600)}
    docs = make_documents_df(
        spark,
        [
            (doc_id, generate_text(rng, language, 3).upper())
            for doc_id, language in expected.items()
        ],
    )
    assert model.languages == sorted(SYLLABLES)
    assert (
        collect_by_key(identify_languages(docs, model), "doc_id", "lang_pred")
        == expected
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_documents(), (1, "12 ² ½ _ 😀"), (2, "ж")]
    result_df = identify_languages(make_documents_df(spark, rows), model).filter(
        "score between 0 and 1"
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(result_df, "doc_id", "lang_pred = 'und'"), expected)


def test_filter_drops_unknown_languages_and_preserves_schema(spark, model):
    unknown_rows = [(2, None), (3, "404"), (4, "бу гы жэ фю")]
    docs = make_documents_df(
        spark, [(1, "kato mine"), (1, "kato mine"), *unknown_rows, (None, "山火")]
    )
    filtered_df = keep_known_languages(docs, model)
    assert filtered_df.schema == docs.schema and collect_rows(
        filtered_df, "doc_id"
    ) == [1, 1, None]


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    train_df = table(spark, LABELLED_SCHEMA, [("b", "same"), ("a", "same")])
    docs = make_documents_df(spark, [(1, "same")])
    assert collect_rows(identify_languages(docs, train_language_model(train_df))) == [
        (1, "a", pytest.approx(1))
    ]
    assert collect_rows(
        identify_languages(docs, train_language_model(train_df.limit(0)))
    ) == [(1, "und", 0)]
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(train_df, max_languages=1)
