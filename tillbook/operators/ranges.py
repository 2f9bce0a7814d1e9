"""Range partitioning into numbered ranges with similar row counts.

`repartitionByRange` samples new boundaries each time a plan runs, so two plans may assign the same row
to different ranges. Here the boundaries are computed once and embedded in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.operators.lookup import hash_in
from tillbook.runtime.session import get_shuffle_partitions, split_rows
from tillbook.runtime.sizes import estimate_input_bytes, has_small_inputs

MAX_RANGES = 1 << 14
_SAMPLES_PER_RANGE = 16
_TYPICAL_ROW_BYTES = 32
# Ranges are hash partitioned across tasks, so the load is balanced only if each task gets several.
_RANGES_PER_TASK = 16


@dataclass(frozen=True)
class RangePartitioner:
    """Range boundaries for rows sorted by group, then in ascending order (nulls first) within each group.

    Only groups too large for one task are split; if there are none, there is a single range. Boundaries
    come from a sample and affect only load balancing, never the result.
    """

    _within: Sequence[str]
    _position: Column
    _position_type: str
    _cuts: Sequence[Row]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[Column],
        within: Sequence[str] = (),
        most: int = MAX_RANGES,
    ) -> RangePartitioner:
        """Build a partitioner sized for the large groups in `df`. The range count is a power of two, up to `most`."""
        group_hash = F.xxhash64(*within) if within else F.lit(0)
        sort_key = F.struct(
            group_hash.alias("group"),
            *(column.alias(f"by{index}") for index, column in enumerate(order_by)),
        )
        sort_keys = df.select(sort_key.alias("position"))
        # The cast makes every field nullable to match the boundaries, avoiding another cast in each comparison.
        sort_key_type = sort_keys.schema[0].dataType.simpleString()
        return cls(
            tuple(within),
            sort_key.cast(sort_key_type),
            sort_key_type,
            _choose_boundaries(sort_keys, most),
        )

    def __len__(self) -> int:
        return len(self._cuts) + 1

    def number(self, df: DataFrame, range_col: str) -> DataFrame:
        """Add each row's zero-based range index by binary search over the boundaries, one bit per comparison."""
        if not self._cuts:
            return df.withColumn(range_col, F.lit(0))
        df = df.withColumns({"_position": self._position, range_col: F.lit(0)})
        step = len(self) // 2
        while step:
            in_upper_half = F.col("_position") >= F.get(
                self._array(self._cuts[step - 1 :: 2 * step]), range_col
            )
            df = df.withColumn(
                range_col, F.col(range_col) * 2 + in_upper_half.cast("int")
            )
            step //= 2
        return df.drop("_position")

    def is_on_cut(self, range_col: str) -> Column:
        """Test whether a row's sort key equals its range's lower boundary. Very frequent values become boundaries."""
        return self._position.eqNullSafe(
            F.get(self._array(self._cuts), F.col(range_col) - 1)
        )

    def cut_groups(self, df: DataFrame) -> DataFrame:
        """Filter to the groups that may span several ranges. There are fewer such groups than ranges."""
        return (
            df.filter(
                hash_in(self._within, {boundary.group for boundary in self._cuts})
            )
            if self._within
            else df
        )

    def _array(self, boundaries: Sequence[Row]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundary.json for boundary in boundaries)}]"),
            f"array<{self._position_type}>",
        )


def _choose_boundaries(sort_keys: DataFrame, most: int) -> list[Row]:
    """Return the range boundaries, each with its `group` and `json`. JSON lets a plan embed values of any type.

    One task selects them from a sample of bounded size, and only the boundaries are collected to the driver.
    """
    spark = sort_keys.sparkSession
    min_range_rows = split_rows(spark)
    most = min(most, _RANGES_PER_TASK * get_shuffle_partitions(spark))
    # Skip the sampling job if the input is smaller than two ranges of typical rows.
    if estimate_input_bytes(sort_keys) < 2 * min_range_rows * _TYPICAL_ROW_BYTES:
        return []
    fraction = min(1.0, _SAMPLES_PER_RANGE / min_range_rows)
    if not has_small_inputs(sort_keys):
        fraction = min(fraction, most * _SAMPLES_PER_RANGE / max(sort_keys.count(), 1))
    sample = (
        sort_keys.sample(fraction, seed=0)
        .orderBy("position")
        .limit(2 * _SAMPLES_PER_RANGE * max(most, 256))
    )
    # The sample is already one partition. An explicit partition key avoids Spark's unpartitioned window warning.
    keyed_sample = sample.withColumn("whole", F.spark_partition_id())
    partition_clause = "partition by whole"
    large_group_sample = keyed_sample.selectExpr(
        "*",
        f"greatest({round(fraction * min_range_rows)}, count(*) over ({partition_clause}) div {most}, 1) as per_range",
        f"count(*) over ({partition_clause}, position.group) as group_size",
    ).filter("group_size >= 2 * per_range")
    indexed = large_group_sample.selectExpr(
        "position",
        f"row_number() over ({partition_clause} order by position) - 1L as place",
        f"count(*) over ({partition_clause}) as total",
        f"shiftleft(1L, length(bin(least(count(*) over ({partition_clause}) div per_range, {most}))) - 1) as ranges",
    )
    boundaries = indexed.filter(
        "place > 0 and place * ranges div total > (place - 1) * ranges div total"
    )
    return sorted(
        boundaries.selectExpr(
            "place", "position.group", "to_json(position) as json"
        ).collect()
    )
