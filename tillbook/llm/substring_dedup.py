"""Substring deduplication of long passages, using difference-cover anchors.

For any two positions, some common offset smaller than the period maps both to residues of a difference
cover. Two identical windows therefore always contain a shorter n-gram, the anchor, that starts at a
cover position in both. Only anchors, under a quarter of all positions, are hashed across the whole
corpus. Duplicate anchors are then extended to their surrounding windows, which are compared.

Both stages only need to find the hashes that occur once. This is a plain aggregation, so even a passage
shared by a third of the corpus is combined map-side, and occurrences are never joined pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_bytes
from tillbook.llm.execution import store
from tillbook.llm.workers import map_rows

Bitmap = Sequence[tuple[int, int]] | None

_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])
# Only 96 bits of each window's 128-bit hash are compared.
_WINDOW_HASH_DTYPE = np.dtype(
    {"names": ["high", "low"], "formats": ["<i8", "<i4"], "itemsize": 16}
)
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, text binary"


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose pairwise differences cover every residue modulo `period`."""

    period: int = 21
    residues: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self) -> None:
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def positions_below(self, limit: int) -> np.ndarray:
        positions = np.arange(0, limit, self.period)[:, None] + sorted(
            {r % self.period for r in self.residues}
        )
        return positions[positions < limit]


def remove_duplicate_passages(
    docs: DataFrame, window: int = 35, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every span of `window` words that also occurs at another position, in any document.

    All occurrences are removed, including the first. Returns one row per input row: `doc_id`, `n_words`,
    `n_removed`, the removed `spans` (word positions, end exclusive) and the remaining `text`, with its
    original whitespace. Words are compared without normalisation. Windows match if 96 hash bits are
    equal; across five trillion windows, the probability of any collision is below 1 in 5,000.

    Null text has no words. Ids may be null or duplicated, and a duplicate row counts as another occurrence.
    Text length is unlimited, other columns are ignored, and empty input produces empty output.
    """
    if window < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    scanner = _DocumentScanner(window, cover)
    texts = select_keyed_bytes(docs)

    anchors = map_rows(
        texts.select(*DOC_KEY, "text"),
        scanner.hash_anchors,
        f"{DOC_KEY_SCHEMA}, hashes array<bigint>",
    )
    unique_anchors = _unique_position_bitmaps(
        anchors.select(*DOC_KEY, F.posexplode("hashes").alias("place", "hash")),
        "lone_anchors",
    )
    with_anchors = texts.join(unique_anchors, DOC_KEY, "left")

    windows = map_rows(
        with_anchors.select(*DOC_KEY, "text", "lone_anchors"),
        scanner.extend_anchors,
        f"{DOC_KEY_SCHEMA}, place array<int>, high array<bigint>, low array<int>",
    )
    unique_windows = _unique_position_bitmaps(
        windows.select(*DOC_KEY, F.inline(F.arrays_zip("place", "high", "low"))),
        "lone_windows",
    )

    with_bitmaps = with_anchors.join(unique_windows, DOC_KEY, "left").select(
        "doc_id", "text", "lone_anchors", "lone_windows"
    )
    return map_rows(with_bitmaps, scanner.cut, _RESULT_SCHEMA).withColumn(
        "text", F.col("text").cast("string")
    )


def _unique_position_bitmaps(hashes: DataFrame, output_col: str) -> DataFrame:
    """Build a per-document bitmap of positions with a globally unique hash, mapping `place` div 64 to 64 bits."""
    position_cols = [*DOC_KEY, "place"]
    by_hash = hashes.groupBy(
        *(column for column in hashes.columns if column not in position_cols)
    )
    hash_counts = by_hash.agg(
        F.count("*").alias("count"),
        *(F.min(column).alias(column) for column in position_cols),
    )
    blocks = (
        hash_counts.filter("count = 1")
        .groupBy(*DOC_KEY, F.expr("place div 64 as block"))
        .agg(F.expr("bit_or(shiftleft(1L, place % 64)) as bits"))
    )
    return store(
        blocks.groupBy(*DOC_KEY).agg(
            F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias(
                output_col
            )
        )
    )


@dataclass(frozen=True)
class _DocumentScanner:
    """The three per-document passes: hash anchors, hash candidate windows, and remove duplicate spans."""

    window: int
    cover: DifferenceCover

    @property
    def anchor_length(self) -> int:
        return self.window - self.cover.period + 1

    def hash_anchors(self, key: int, version: int, text: bytes) -> Iterator[tuple]:
        words = text.split()
        ngrams = _iter_word_windows(
            words, self._anchors(len(words)), self.anchor_length
        )
        yield key, version, np.fromiter(
            map(xxhash.xxh3_64_intdigest, ngrams), np.uint64
        ).view(np.int64)

    def extend_anchors(
        self, key: int, version: int, text: bytes, unique_anchors: Bitmap
    ) -> Iterator[tuple]:
        words = text.split()
        starts = np.flatnonzero(self._anchored_windows(len(words), unique_anchors))
        if len(starts):
            digests = b"".join(
                map(
                    xxhash.xxh3_128_digest,
                    _iter_word_windows(words, starts, self.window),
                )
            )
            hashes = np.frombuffer(digests, _WINDOW_HASH_DTYPE)
            yield key, version, starts.astype(np.int32), hashes["high"].copy(), hashes[
                "low"
            ].copy()

    def cut(
        self,
        doc_id: int | None,
        text: bytes,
        unique_anchors: Bitmap,
        unique_windows: Bitmap,
    ) -> Iterator[tuple]:
        offsets = np.append(_word_offsets(text), len(text))
        n_words = len(offsets) - 1
        is_candidate = self._anchored_windows(n_words, unique_anchors)
        starts = np.flatnonzero(
            is_candidate & ~_bitmap_to_mask(unique_windows, len(is_candidate))
        )
        is_removed = _ranges_to_mask(starts, starts + self.window, n_words)
        span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        byte_bounds = [0, *offsets[span_bounds].tolist(), len(text)]
        retained_text = b"".join(
            text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
        )
        yield doc_id, n_words, int(is_removed.sum()), list(
            zip(span_bounds[::2].tolist(), span_bounds[1::2].tolist())
        ), retained_text

    def _anchors(self, n_words: int) -> np.ndarray:
        return self.cover.positions_below(
            n_words - self.anchor_length + 1 if n_words >= self.window else 0
        )

    def _anchored_windows(self, n_words: int, unique_anchors: Bitmap) -> np.ndarray:
        """Return a boolean mask of the windows that contain a duplicate anchor, for a text of `n_words` words."""
        anchors = self._anchors(n_words)
        duplicates = anchors[~_bitmap_to_mask(unique_anchors, len(anchors))]
        return _ranges_to_mask(
            np.maximum(duplicates - self.cover.period + 1, 0),
            duplicates + 1,
            max(n_words - self.window + 1, 0),
        )


def _iter_word_windows(
    words: list[bytes], starts: np.ndarray, length: int
) -> Iterator[bytes]:
    """Yield the window of `length` words at each position in `starts`, with one space after each word."""
    text = b" ".join(words) + b" "
    offsets = np.append(_word_offsets(text), len(text))
    return (
        text[start:end]
        for start, end in zip(
            offsets[starts].tolist(), offsets[starts + length].tolist()
        )
    )


def _word_offsets(text: bytes) -> np.ndarray:
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    return np.flatnonzero(is_space[:-1] & ~is_space[1:])


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions inside any [start, end) range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size)[:size]
            - np.bincount(ends, minlength=size)[:size]
        )
        > 0
    )


def _bitmap_to_mask(bitmap: Bitmap, size: int) -> np.ndarray:
    blocks = np.zeros(size // 64 + 1, "<i8")
    for block, bits in bitmap or ():
        blocks[block] = bits
    return np.unpackbits(blocks.view(np.uint8), bitorder="little")[:size].view(bool)
