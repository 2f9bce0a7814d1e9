"""Query plan helpers for the corpus operators: materialisation, repartitioning and typed literals."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.runtime.scratch import materialize
from tillbook.runtime.sizes import estimate_input_bytes

# The minimum input split size used by Spark's file readers.
_MIN_SPLIT_BYTES = 4 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialise `df` to shared storage and let Spark clean up its upstream shuffle files.

    Downstream steps read the materialised copy, so a job only holds one step's shuffle files at a time,
    and losing an executor requires recomputing at most that step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if its scan is too small to use them. Tiny and large inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        _MIN_SPLIT_BYTES // 4 < estimate_input_bytes(df) < _MIN_SPLIT_BYTES * num_cores
    )
    return df.repartition(num_cores) if should_repartition else df


def typed_literal(value: Any, kind: str) -> Column:
    """Convert a list or dictionary to a single literal of the SQL type `kind`."""
    return F.from_json(F.lit(json.dumps(value)), kind)
