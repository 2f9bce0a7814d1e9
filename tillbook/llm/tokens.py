"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.documents import select_keyed_text
from tillbook.llm.workers import ship_package, rebatch_by_bytes

_ID_BYTES = 4
_TEXT_BYTES_AT_A_TIME = 8 << 20
_REMEMBERED_BYTES = 24 << 20
_MARK, _WORDS_PER_CALL = "\x01", 128


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of `max_tokens` (the last may be shorter).

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`,
    and `ids` packed as little-endian uint32. `tokenizer_file` is a Hugging Face tokenizers file, read
    only on the driver. Set `by_word` if the tokenizer discards whitespace and encodes each word
    independently: words are then encoded once and cached, which produces the same ids much faster.

    Null or empty text yields one chunk containing only `end_id`. Null document ids and duplicate rows
    pass through, other columns are ignored, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        encode = encoder.encode_by_word if by_word else encoder.encode
        for batch in rebatch_by_bytes(batches, _TEXT_BYTES_AT_A_TIME):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": encode(batch["text"].cast(pa.string())),
                }
            )

    texts = select_keyed_text(docs).select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    )
    ids_with_eos = F.concat("ids", F.lit(_pack_token_ids([end_id])))
    tokenized = texts.mapInArrow(tokenize, "doc_id bigint, ids binary").withColumn(
        "ids", ids_with_eos
    )
    chunk_bytes = F.lit(max_tokens * _ID_BYTES)
    chunks = F.transform(
        F.sequence(F.lit(1), F.length("ids"), chunk_bytes),
        lambda start: F.substring("ids", start, chunk_bytes),
    )
    return tokenized.select(
        "doc_id", F.posexplode(chunks).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L as start",
        f"length(ids) div {_ID_BYTES} as length",
        "ids",
    )


class _CachingEncoder:
    """A tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        return pa.array(
            [self._encode_text(text.as_py()) for text in texts], pa.binary()
        )

    def encode_by_word(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Dictionary-encode words against the cache, tokenize the misses, and concatenate each text's token ids."""
        # Evict the newer half: words are cached in first-seen order, so frequent ones are in the first half.
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        words = pc.ascii_split_whitespace(texts)
        num_cached = len(self._words)
        indexed = pa.concat_arrays([self._words, words.flatten()]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(indexed.dictionary[num_cached:])]
        )
        self._words, self._ids = indexed.dictionary, ids
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, ids.take(indexed.indices[num_cached:])
            ),
            b"",
        )

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode words in delimited batches to amortize per-call overhead, then split on the delimiter token.

        Falls back to encoding words individually if the delimiter isn't a single token or a word contains that token.
        """
        delimiter = self._encode_text(_MARK)
        texts = words.to_numpy(zero_copy_only=False)
        batches = (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        ids = np.frombuffer(
            b"".join(
                self._encode_text(f" {_MARK} ".join([*batch, ""])) for batch in batches
            ),
            "<u4",
        )
        delimiter_indices = np.flatnonzero(
            np.isin(ids, np.frombuffer(delimiter, "<u4"))
        )
        if len(delimiter) != _ID_BYTES or len(delimiter_indices) != len(words):
            return self.encode(words)
        offsets = (
            np.append(0, delimiter_indices - np.arange(len(delimiter_indices)))
            * _ID_BYTES
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, delimiter_indices)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _encode_text(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return this Python worker's encoder, reused across tasks.

    Tokenizer parallelism is off by default because Spark already runs one worker per core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
