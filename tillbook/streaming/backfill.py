"""Backfill a streaming job's tables and state from historical data before it goes live."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.runtime.files import Location
from tillbook.schema import Table
from tillbook.streaming.runner import read_inbox

_SLICE_ACCURACY = 100


def backfill(
    history_by_table: Mapping[Table, DataFrame],
    order_by: str,
    base_dir: str,
    start_query: Callable[..., StreamingQuery],
    num_slices: int = 3,
) -> str:
    """Replay each table's history through a new inbox directory in ascending slices of `order_by`.

    `order_by` must be a numeric or temporal column without nulls. `start_query` starts the job with one
    stream per table. The job runs to completion after each slice and resumes from its checkpoint for the
    next, so a batch contains at most one slice per table. Slices are staged in parallel and moved into
    the inbox only when complete. Returns the inbox path, which is under `base_dir`, has a subdirectory
    per table, and can receive live files afterwards.
    """
    spark = next(iter(history_by_table.values())).sparkSession
    staging = Location(spark, base_dir) / "staged"
    inbox = Location(spark, base_dir) / "inbox"
    for table, history_df in history_by_table.items():
        _write_slices(history_df, order_by, num_slices, staging / table.name)
        (inbox / table.name).make_folder()

    for index in range(num_slices):
        staged_tables = [
            table.name
            for table in history_by_table
            if (staging / table.name / f"slice={index}").exists()
        ]
        for name in staged_tables:
            (staging / name / f"slice={index}").move_to(
                inbox / name / f"history-{index:05d}"
            )
        if staged_tables:
            start_query(
                *(
                    read_inbox(spark, str(inbox / table.name), table)
                    for table in history_by_table
                )
            ).awaitTermination()
    return str(inbox)


def _write_slices(
    history_df: DataFrame, order_by: str, num_slices: int, output_dir: Location
) -> None:
    quantiles = [(index + 1) / num_slices for index in range(num_slices)]
    bounds = history_df.agg(
        F.percentile_approx(order_by, quantiles, _SLICE_ACCURACY).cast("array<string>")
    ).first()[0]
    if not bounds:
        # Write an empty slice so that the job still runs once and creates its tables.
        history_df.write.parquet(str(output_dir / "slice=0"))
        return
    dtype = history_df.schema[order_by].dataType
    slice_index = sum(
        (
            (F.col(order_by) > F.lit(bound).cast(dtype)).cast("int")
            for bound in bounds[:-1]
        ),
        F.lit(0),
    )
    history_df.withColumn("slice", slice_index).write.partitionBy("slice").parquet(
        str(output_dir)
    )
