"""Detect licence texts and notices anywhere in a document, using the Dice coefficient over word bigrams.

A passage of n bigrams can reach a coefficient t against a template of m bigrams only if both n and the
number of shared bigrams are at least m * t / (2 - t), and n is at most m * (2 - t) / t. These bounds
prune nearly every template for nearly every document, and limit the passages that need scoring.
The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import select_keyed_bytes
from tillbook.llm.license_templates import RESERVED, Template, standard_templates
from tillbook.llm.workers import map_rows

_WORD_PATTERN = re.compile(r"[^\W_]+")
_MATCHES_TYPE = "array<struct<license: string, family: string, score: double, start: int, end: int>>"
_ROUNDING_TOLERANCE = 1e-9


class Match(NamedTuple):
    """A passage that matches a template. `start` and `end` (exclusive) are offsets into the normalised words."""

    license: str
    family: str
    score: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, threshold: float = 0.9
) -> DataFrame:
    """Return `doc_id`, the best `license` with its `family` and `score`, and all `matches` for each input row.

    Passages that meet `threshold` are ranked by shared minus unshared bigrams, so an edited licence
    outranks a shorter one that it contains. Ties go to the higher score, then the earlier template.
    An "all rights reserved" notice is reported as the licence only if nothing else matches, as it often
    precedes a grant. With no match, as for a null or empty text, `license`, `family` and `score` are null.

    Null ids and duplicate rows are preserved. Texts may have any length, other columns are ignored,
    and an empty input gives an empty result. The templates are broadcast.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates, threshold
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def scan_document(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        yield doc_id, broadcast_index.value.find(text.decode(errors="replace"))

    matches_df = map_rows(
        select_keyed_bytes(docs).select("doc_id", "text"),
        scan_document,
        f"doc_id bigint, matches {_MATCHES_TYPE}",
    )
    best_match = F.coalesce(
        F.get(F.filter("matches", lambda match: match["family"] != RESERVED), 0),
        F.get("matches", 0),
    )
    return matches_df.select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license", "family", "score")),
        "matches",
    )


def normalized_words(text: str) -> list[str]:
    """Return alphanumeric tokens after NFKC normalisation, lowercasing and mapping 'licence' to 'license'."""
    return _WORD_PATTERN.findall(
        unicodedata.normalize("NFKC", text).lower().replace("licenc", "licens")
    )


class TemplateIndex:
    """Bigram counts for each template, and an inverted index from bigrams to templates."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._templates = list(templates)
        self._threshold = threshold
        self._bigrams = [
            Counter(pairwise(normalized_words(template.text))) for template in templates
        ]
        ratio = threshold / (2 - threshold)
        self._fewest = [
            math.ceil(bigrams.total() * ratio - _ROUNDING_TOLERANCE)
            for bigrams in self._bigrams
        ]
        self._most = [
            math.floor(bigrams.total() / ratio + _ROUNDING_TOLERANCE)
            for bigrams in self._bigrams
        ]
        self._holders: dict[tuple[str, str], list[int]] = {}
        for template_id, bigrams in enumerate(self._bigrams):
            for bigram in bigrams:
                self._holders.setdefault(bigram, []).append(template_id)

    def find(self, text: str) -> list[Match]:
        """Return the matches that meet the threshold and don't overlap a higher-ranked match, best first."""
        words = normalized_words(text)
        hits = defaultdict(list)
        for pos in [
            pos for pos, bigram in enumerate(pairwise(words)) if bigram in self._holders
        ]:
            for template_id in self._holders[words[pos], words[pos + 1]]:
                hits[template_id].append(pos)

        eligible_ids = sorted(
            template_id
            for template_id, positions in hits.items()
            if len(positions) >= self._fewest[template_id]
        )
        candidates = [
            candidate
            for template_id in eligible_ids
            for candidate in self._passages(template_id, words, hits[template_id])
        ]
        matches, is_covered = [], bytearray(len(words))
        for _, match in sorted(
            candidates, key=lambda candidate: (-candidate[0], -candidate[1].score)
        ):
            if not any(is_covered[match.start : match.end]):
                is_covered[match.start : match.end] = b"\1" * (match.end - match.start)
                matches.append(match)
        return matches

    def _passages(
        self, template_id: int, words: list[str], positions: list[int]
    ) -> Iterator[tuple[int, Match]]:
        """Yield the rank and best match, if any, starting at each of the `positions` where a template bigram occurs."""
        template = self._templates[template_id]
        bigrams = self._bigrams[template_id]
        template_size = bigrams.total()
        for i, start in enumerate(positions):
            window_positions = positions[
                i : bisect_left(positions, start + self._most[template_id], i)
            ]
            if len(window_positions) < self._fewest[template_id]:
                continue
            remaining_counts = dict(bigrams)
            num_shared = 0
            candidates = []
            for pos in window_positions:
                bigram = words[pos], words[pos + 1]
                if remaining_counts[bigram]:
                    remaining_counts[bigram] -= 1
                    num_shared = num_shared + 1
                    combined_size = pos - start + 1 + template_size
                    if 2 * num_shared / combined_size >= self._threshold:
                        candidates.append(
                            (
                                3 * num_shared - combined_size,
                                2 * num_shared / combined_size,
                                pos + 2,
                            )
                        )
            if candidates:
                rank, score, end = max(candidates)
                yield rank, Match(template.license, template.family, score, start, end)
