"""Size estimates for choosing between query plans. They use file sizes Spark has already listed and trigger no jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total on-disk size of the inputs to `rows`. Inputs of unknown size are treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether the total input size is within the broadcast threshold, making `rows` cheap to recompute."""
    return not rows.isStreaming and estimate_input_bytes(
        rows
    ) <= get_broadcast_threshold(rows)


def is_small(rows: DataFrame, times: int = 1) -> bool:
    """Return whether `rows` fits within the session's broadcast threshold, divided among `times` broadcasts.

    Assumes the result is no larger than its inputs, as with filters, aggregates and lookups. Otherwise,
    materialize it first. The optimizer's estimate accounts for column pruning but multiplies the sizes
    of joined tables, so it is enough for either that estimate or the input size to fit.
    """
    max_bytes = get_broadcast_threshold(rows) // times
    if rows.isStreaming or max_bytes < 0:
        return False
    return (
        estimate_input_bytes(rows) <= max_bytes
        or int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= max_bytes
    )


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the broadcast join threshold in bytes for the DataFrame's session. Negative means disabled."""
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()
