"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram vector binds (multiplies) its letter
vectors, each rotated by its position. A text's profile bundles (sums) its trigram vectors, and a
language's prototype bundles the profiles of its texts. Partial sums can be computed per partition, so
training is a single aggregation over all labelled text. Prediction needs no shuffle.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from hashlib import shake_128
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.execution import repartition_if_small
from tillbook.llm.workers import map_batches, ship_package

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
_CODE_POINT_BITS = 21
# Together these bound a task's memory usage, regardless of text length and alphabet size.
_TRIGRAMS_PER_STRETCH = 8192
_STRETCHES_AT_A_TIME = 48
_VECTORS_AT_A_TIME = 64
_TEXTS_AT_A_TIME = 512


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, with one L2-normalised prototype row per language."""

    languages: Sequence[str]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """The cosine similarity that unrelated profiles rarely reach by chance: three standard deviations."""
        return 3 / math.sqrt(self.prototypes.shape[1])

    def predict(self, texts: Sequence[str | None]) -> Iterator[tuple[str, float]]:
        """Yield each text's nearest language and cosine similarity, with negative values clipped to 0."""
        for start in range(0, len(texts), _TEXTS_AT_A_TIME):
            batch = texts[start : start + _TEXTS_AT_A_TIME]
            for profile in bundle_trigram_vectors(
                enumerate(batch), len(batch), self.prototypes.shape[1]
            ):
                if self.languages and (norm := np.linalg.norm(profile)):
                    similarities = (self.prototypes * profile).sum(axis=1) / norm
                    yield self.languages[similarities.argmax()], min(
                        max(float(similarities.max()), 0.0), 1.0
                    )
                else:
                    yield UNDETERMINED, 0.0

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column of `lang_pred` and `score` predicted from the `text` column."""
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.pandas_udf("lang_pred string, score double")
        def predict_language(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(
                broadcast_model.value.predict(texts.tolist()),
                columns=["lang_pred", "score"],
            )

        return predict_language(F.make_valid_utf8("text"))


def train_language_model(
    labelled_df: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> LanguageModel:
    """Train a prototype for each `lang` from all of its `text`. Rows with a null language or no letters are ignored.

    The model is broadcast, so more than `max_languages` distinct labels raise a ValueError.
    """

    def bundle_by_language(languages: list[str], texts: list[str]) -> Iterator[tuple]:
        label_indices, labels = pd.factorize(np.array(languages, object))
        return zip(
            labels,
            bundle_trigram_vectors(zip(label_indices, texts), len(labels), dimensions),
        )

    train_df = repartition_if_small(
        labelled_df.select("lang", F.make_valid_utf8("text").alias("text")).where(
            "lang is not null"
        )
    )
    partial_sums_df = map_batches(
        train_df, bundle_by_language, "lang string, profile array<double>"
    )
    sums_df = (
        partial_sums_df.select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    profile = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
        "profile"
    )
    rows = (
        sums_df.groupBy("lang")
        .agg(profile)
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(rows) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    profiles_by_lang = {row.lang: row.profile for row in rows if any(row.profile)}
    if not profiles_by_lang:
        logger.warning(
            "no labelled text has a letter, so every prediction will be %r",
            UNDETERMINED,
        )
    prototypes = np.array(list(profiles_by_lang.values()), float).reshape(
        len(profiles_by_lang), dimensions
    )
    return LanguageModel(
        list(profiles_by_lang),
        prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (cosine similarity to that language, 0 to 1) for each input row.

    Predictions use the full text and nothing else. If the text is null or has no letters, or the model has
    no languages, the result is `und` with score 0. Ties are broken alphabetically. Null ids and duplicate
    rows are preserved, other columns are ignored, and an empty input gives an empty result.
    """
    predictions_df = repartition_if_small(docs.select("doc_id", "text")).withColumn(
        "found", model.prediction(docs.sparkSession)
    )
    return predictions_df.select("doc_id", "found.*")


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float | None = None
) -> DataFrame:
    """Filter to rows that score above `min_score` (default: chance level) in any language, keeping all columns."""
    score = model.prediction(docs.sparkSession)["score"]
    return docs.where(score > (model.chance_score if min_score is None else min_score))


def bundle_trigram_vectors(
    texts: Iterable[tuple[int, str | None]], num_groups: int, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors of (group index, text) pairs into one profile for each of `num_groups` groups.

    Trigrams are counted first, so each vector is computed once per batch. All sums are exact.
    """
    profiles = np.zeros((num_groups, dimensions))
    chunks = (
        (group, trigrams)
        for group, text in texts
        for trigrams in _extract_trigrams(text or "")
    )
    # With fewer groups, a count matrix of the same size can cover more text.
    while batch := list(
        islice(
            chunks,
            _STRETCHES_AT_A_TIME**2 // min(num_groups or 1, _STRETCHES_AT_A_TIME),
        )
    ):
        batch_groups, rows = np.unique(
            [group for group, _ in batch], return_inverse=True
        )
        columns, unique_trigrams = pd.factorize(
            np.concatenate([trigrams for _, trigrams in batch]), size_hint=1 << 13
        )
        flat_indices = (
            np.repeat(
                rows * len(unique_trigrams), [len(trigrams) for _, trigrams in batch]
            )
            + columns
        )
        counts = np.zeros((len(batch_groups), len(unique_trigrams)), np.float32)
        np.add.at(counts.reshape(-1), flat_indices, np.float32(1))
        profiles[batch_groups] += sum(
            counts[:, span] @ vectors
            for span, vectors in _bind_trigram_vectors(unique_trigrams, dimensions)
        )
    return profiles


def _extract_trigrams(text: str) -> Iterator[np.ndarray]:
    """Yield chunks of lowercase letter trigrams packed into integers, with one separator at each word boundary."""
    codes = _letter_codes().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    keep_mask = codes != 0
    keep_mask[1:] |= codes[:-1] != 0
    keep_mask[0] = True
    codes = codes[keep_mask]
    for start in range(0, len(codes) - 2, _TRIGRAMS_PER_STRETCH):
        chunk = codes[start : start + _TRIGRAMS_PER_STRETCH + 2].astype(np.int64)
        yield chunk[:-2] << 2 * _CODE_POINT_BITS | chunk[
            1:-1
        ] << _CODE_POINT_BITS | chunk[2:]


def _bind_trigram_vectors(
    trigrams: np.ndarray, dimensions: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (slice, vectors) pairs for `trigrams`, in batches that fit the CPU cache."""
    factors = []
    for shift in range(3):
        code_indices, codes = pd.factorize(
            (trigrams >> shift * _CODE_POINT_BITS) % (1 << _CODE_POINT_BITS)
        )
        factors.append(
            (
                np.array(
                    [letter_vector(code, shift, dimensions) for code in codes.tolist()]
                ),
                code_indices,
            )
        )
    for start in range(0, len(trigrams), _VECTORS_AT_A_TIME):
        span = slice(start, start + _VECTORS_AT_A_TIME)
        third, second, first = (
            letter_vectors[code_indices[span]]
            for letter_vectors, code_indices in factors
        )
        yield span, (first * second * third).astype(np.float32)


@lru_cache(maxsize=16_384)
def letter_vector(code: int, turns: int, dimensions: int) -> np.ndarray:
    """Return the vector of a code point (0 for the separator), rotated by `turns`. Hashing keeps it equal across tasks."""
    hash_bytes = np.frombuffer(
        shake_128(code.to_bytes(4, "big")).digest(dimensions), np.int8
    )
    return np.roll(np.where(hash_bytes < 0, -1, 1).astype(np.int8), turns)


@cache
def _letter_codes() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    return codes * np.char.isalpha(codes.view("<U1"))
