"""Pack document pieces into fixed-capacity training sequences without splitting them further.

Round-robin partitioning gives each shard a bounded size and the same length distribution as the
corpus, regardless of skew. Each shard is packed by bin completion. Sharding adds about one sequence
per shard, an overhead of one in ten thousand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.bin_completion import pack_lengths
from tillbook.llm.execution import store
from tillbook.llm.workers import ship_package


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    shard_size: int = 32_768,
    attempts_per_piece: int = 50,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows of `doc_id`, `piece` and `length`, aiming for the fewest sequences.

    A sequence holds at most `capacity` tokens, contiguous from offset 0. Each shard's search tries at
    most `attempts_per_piece` bin completions per piece and keeps the best packing found. Every piece is
    always assigned, and the result is never worse than best fit.

    Other columns are preserved, but existing `sequence_id` and `offset` columns are overwritten. Null ids
    pass through, and duplicate rows count as separate pieces. Pieces of equal length are assigned in id
    order. Empty input produces empty output. A length outside [1, `capacity`] raises an error.
    """
    ship_package(pieces.sparkSession)
    input_df = store(pieces.drop("sequence_id", "offset"))
    n_shards = max(1, math.ceil(input_df.count() / shard_size))

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            shard = pa.Table.from_batches(non_empty_batches)
            order = pc.sort_indices(
                shard, [(name, "ascending") for name in ("length", "doc_id", "piece")]
            )
            assignments = _assign_bins_and_offsets(
                shard["length"].take(order).to_pylist(), capacity, attempts_per_piece
            )
            bin_indices, offsets = assignments[np.argsort(order)].T.copy()
            sequence_ids = bin_indices * n_shards + TaskContext.get().partitionId()
            yield from shard.append_column("sequence_id", [sequence_ids]).append_column(
                "offset", [offsets]
            ).to_batches()

    sharded_df = input_df.repartition(n_shards).select(
        "length", "doc_id", "piece", F.struct("*").alias("row")
    )
    schema = (
        StructType(list(sharded_df.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sharded_df.mapInArrow(pack_shard, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: total `length`, concatenated `ids` and ordered `pieces`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _assign_bins_and_offsets(
    sorted_lengths: list[int], capacity: int, attempts_per_piece: int
) -> np.ndarray:
    """Return a (bin index, offset) row for each length. `sorted_lengths` must be in ascending order."""
    if not all(length and 0 < length <= capacity for length in sorted_lengths):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    bins = pack_lengths(
        sorted_lengths, capacity, attempts_per_piece * len(sorted_lengths)
    )
    assignments = sorted(
        (length, bin_index, offset)
        for bin_index, lengths in enumerate(bins)
        for length, offset in zip(lengths, accumulate(lengths, initial=0))
    )
    return np.array(assignments, np.int64)[:, 1:]
