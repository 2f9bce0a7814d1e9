"""Run Python functions on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.runtime.files import Location
from tillbook.runtime.scratch import get_shared_folder

_SLICE_BYTES = 4 << 20
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over the rows, passing each row's values as positional arguments."""
    return map_batches(
        df, lambda *columns: chain.from_iterable(map(func, *columns)), schema
    )


def map_batches(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to batches of a few megabytes, passed as one list per column, and return the rows it yields."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            if output_rows := list(
                func(*(column.to_pylist() for column in batch.columns))
            ):
                yield pa.record_batch(
                    [list(column) for column in zip(*output_rows)], schema=arrow_schema
                )

    return df.mapInArrow(process_batches, schema)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `target_bytes`, with at least one row per slice."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * target_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def ship_package(spark: SparkSession) -> None:
    """Make the library importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId not in _shipped_app_ids:
            sc.addPyFile(
                _write_package_zip(
                    Location(spark, get_shared_folder(spark))
                    / f"tillbook-{uuid4().hex}.zip"
                )
            )
            _shipped_app_ids.add(sc.applicationId)


def _write_package_zip(target: Location) -> str:
    """Write the library's modules to a zip file and return its fully qualified URI."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    fs, path = target.resolve()
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return fs.makeQualified(path).toUri().toString()
