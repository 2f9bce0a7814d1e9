"""Materialization of intermediate results in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, allows column
pruning downstream, and has a known size, which determines whether it can be broadcast.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.runtime.files import Location, read_parquet
from tillbook.runtime.sizes import has_small_inputs

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. A local session without one gets its own, until Python exits."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_folder = tempfile.TemporaryDirectory(
        prefix="tillbook-", ignore_cleanup_errors=True
    )
    atexit.register(temp_folder.cleanup)
    sc.setCheckpointDir(temp_folder.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{_scope.get() or get_shared_folder(spark)}/tillbook-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Create a scratch folder for the block's intermediate results and delete it on exit."""
    scratch_folder = Location(spark, new_scratch_path(spark))
    fs, path = scratch_folder.resolve()
    fs.mkdirs(path)
    token = _scope.set(str(scratch_folder))
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(path, True)


@contextmanager
def session_scratch() -> Iterator[None]:
    """Keep the block's results for the whole session, even inside `temporary_scratch`."""
    token = _scope.set(None)
    try:
        yield
    finally:
        _scope.reset(token)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to scratch storage and read it back in the `reader` session (by default, the DataFrame's own)."""
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return read_parquet(spark, rows.schema, path)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` if its inputs are expensive to rescan or too large to give a useful bound on its size."""
    return rows if has_small_inputs(rows) else materialize(rows)


def materialize_once(build_df: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that materializes the result of `build_df` on the first call and then reuses it."""
    get_cached = cache(lambda: materialize(build_df()))
    lock = Lock()

    def get_materialized() -> DataFrame:
        with lock:
            return get_cached()

    return get_materialized
