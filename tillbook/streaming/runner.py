"""Read incoming files as a stream and write micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.runtime.files import literal_pattern
from tillbook.runtime.scratch import materialize
from tillbook.schema import Table
from tillbook.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

# State grows with the data, so use RocksDB to keep it on executor disks instead of the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = Lock()


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `inbox_dir` and its subdirectories using the schema of `table`.

    If set, `files_per_batch` limits the number of files in each batch. The oldest files are read first.
    """
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(literal_pattern(inbox_dir))


def write_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch, optionally summarized, to `process_batch` in its own transaction.

    The batch ID is committed atomically with the batch's writes, so a batch replayed after a restart
    is not applied twice. The stream owns any table called `name` and resets it on the first batch.
    The query stops after processing all available data unless `every` sets a trigger interval, such
    as '1 minute'.
    """
    progress_key = f"stream/{name}"
    with warehouse.transaction() as tx:
        # Store the checkpoint name in the warehouse so that resetting the warehouse also resets the stream.
        progress = tx.marks.setdefault(
            progress_key, {"checkpoint": f"{name}-{uuid4().hex}", "batch": -1}
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as tx:
            # Materialize replayed batches too: the state store only advances when the batch is computed.
            df = materialize(
                summarize(batch_df) if summarize else batch_df, reader=warehouse.spark
            )
            if batch_id <= tx.marks[progress_key]["batch"]:
                logger.info(
                    "batch %d of %s was applied before the restart", batch_id, name
                )
                return
            if batch_id == 0:
                tx.drop(name)
            process_batch(tx, df)
            tx.marks[progress_key] = progress | {"batch": batch_id}

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option(
            "checkpointLocation",
            str(warehouse.location / "checkpoints" / progress["checkpoint"]),
        )
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _settings_lock, _use_state_defaults(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
