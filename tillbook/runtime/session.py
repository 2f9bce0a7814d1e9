"""Spark session defaults, the library's only tuning setting, and concurrent execution of Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPLIT_ROWS_KEY = "spark.tillbook.splitRows"

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_max_writers_lock = Lock()

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch or graph iteration can generate more classes than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "tillbook", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for unattended jobs. Resources, master and checkpoint folder come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )


def split_rows(spark: SparkSession) -> int:
    """Return the row count above which a group should be split across multiple tasks."""
    return int(spark.conf.get(SPLIT_ROWS_KEY, "20000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key: a power of two large enough to balance the shuffle partitions."""
    return max(4 << get_shuffle_partitions(spark).bit_length(), 256)


@contextmanager
def open_output_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Temporarily allow up to `most` concurrent file writers per task so partitioned writes can avoid a sort.

    Spark only exposes this as a session setting, which must not change during a write, so a lock
    serializes these blocks. A value already set on the session takes precedence.
    """
    with _max_writers_lock:
        existing_value = spark.conf.get(_MAX_WRITERS_KEY, None)
        spark.conf.set(_MAX_WRITERS_KEY, existing_value or most)
        try:
            yield
        finally:
            if existing_value is None:
                spark.conf.unset(_MAX_WRITERS_KEY)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns results in input order. If any action fails, the first error is raised after all have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
