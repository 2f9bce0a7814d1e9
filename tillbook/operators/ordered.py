"""Running totals, previous values, sequence numbers and ranks over groups of any size.

A plain window sorts each group in one task, and an unpartitioned window sorts the whole table in one
task. This module splits large groups into ranges of similar size. Windows run within each range, and
one summary row per range is carried over to the group's later ranges. Those summaries are
broadcast: there are at most a few per range, and at most `MAX_RANGES` ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.ranges import RangePartitioner
from tillbook.runtime.session import get_salt_count


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order (nulls first) within groups. Chained window operations share one shuffle."""

    _rows: DataFrame
    _within: Sequence[str]
    _order_by: Sequence[Column]
    _ranges: RangePartitioner

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str | Column],
        within: Sequence[str] = (),
        cuts_from: DataFrame | None = None,
    ) -> OrderedRows:
        """Order `df` by `order_by`, which must be unique within each group. `df` is scanned more than once.

        Range boundaries are sampled from `cuts_from`, a cheaper DataFrame with roughly the same groups
        and sort keys, which defaults to `df`.
        """
        sort_cols = [
            F.col(column) if isinstance(column, str) else column for column in order_by
        ]
        partitioner = RangePartitioner.of(
            df if cuts_from is None else cuts_from, sort_cols, within
        )
        return cls(
            partitioner.number(df, "_range"), tuple(within), sort_cols, partitioner
        )

    def with_preceding(
        self,
        totals: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
        lowest: Mapping[str, Column] | None = None,
    ) -> OrderedRows:
        """Add running aggregates over the rows strictly before each row in its group.

        Each argument maps output column names to expressions. `totals` computes the sum, or 0 if there
        are no values. `latest` computes the last non-null value; wrap a value in a struct to carry nulls
        forward too. `lowest` computes the minimum.
        """
        totals, latest, lowest = totals or {}, latest or {}, lowest or {}
        range_window = _preceding_rows_window(["_range", *self._within], self._order_by)
        sums = {
            name: F.coalesce(F.sum(value).over(range_window), F.lit(0))
            for name, value in totals.items()
        }
        last_values = {
            name: F.last(value, ignorenulls=True).over(range_window)
            for name, value in latest.items()
        }
        minima = {
            name: F.min(value).over(range_window) for name, value in lowest.items()
        }
        windowed = self._rows.withColumns(sums | last_values | minima)
        if len(self._ranges) == 1:
            return replace(self, _rows=windowed)

        combined = _join_carry_over(
            windowed, self._carried(totals, latest, lowest), self._within
        ).withColumns(
            {name: F.expr(f"{name} + coalesce(_carried.{name}, 0)") for name in totals}
            | {name: F.expr(f"coalesce({name}, _carried.{name})") for name in latest}
            | {name: F.expr(f"least({name}, _carried.{name})") for name in lowest}
        )
        return replace(self, _rows=combined.drop("_carried"))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedRows:
        """Apply `func` to filter rows or add columns between window operations."""
        return replace(self, _rows=func(self._rows))

    def to_df(self) -> DataFrame:
        return self._rows.drop("_range")

    def _carried(
        self,
        totals: Mapping[str, Column],
        latest: Mapping[str, Column],
        lowest: Mapping[str, Column],
    ) -> DataFrame:
        """Compute the carry-over for each range of a split group by aggregating the group's earlier ranges."""
        sort_key = F.struct(*self._order_by)
        summaries = (
            self._ranges.cut_groups(self._rows)
            .groupBy("_range", _build_group_key(self._within))
            .agg(
                *(F.sum(value).alias(name) for name, value in totals.items()),
                *(
                    F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                    for name, value in latest.items()
                ),
                *(F.min(value).alias(name) for name, value in lowest.items()),
            )
        )
        preceding_ranges = _preceding_rows_window(["_group"], ["_range"])
        carry_over = F.struct(
            *(F.sum(name).over(preceding_ranges).alias(name) for name in totals),
            *(
                F.last(name, ignorenulls=True).over(preceding_ranges).alias(name)
                for name in latest
            ),
            *(F.min(name).over(preceding_ranges).alias(name) for name in lowest),
        )
        return summaries.select("_range", "_group", carry_over.alias("_carried"))


def assign_serial(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    after: DataFrame | None = None,
) -> DataFrame:
    """Number rows consecutively, starting at 1 or continuing from the maximum of `output_col` in `after`."""
    indexed = (
        OrderedRows.of(df, order_by)
        .with_preceding(totals={output_col: F.lit(1)})
        .to_df()
    )
    offset = (
        F.lit(0)
        if after is None
        else after.agg(F.coalesce(F.max(output_col), F.lit(0))).scalar()
    )
    return indexed.withColumn(output_col, F.col(output_col) + offset + 1)


def with_rank(
    df: DataFrame,
    output_col: str,
    value_col: str,
    within: Sequence[str] = (),
    dense: bool = False,
    values_from: DataFrame | None = None,
) -> DataFrame:
    """Rank rows by the numeric column `value_col` in descending order, nulls first.

    Values are counted in `values_from`, a cheaper DataFrame with exactly the same groups and values,
    which defaults to `df`. Rows equal to a boundary get their own range. They all share one rank, so
    that range is salted to spread ties of any size across tasks.
    """
    values = df if values_from is None else values_from
    partitioner = RangePartitioner.of(values, [-F.col(value_col)], within)
    rank = F.dense_rank() if dense else F.rank()
    largest_first = F.desc_nulls_first(value_col)
    if len(partitioner) == 1:
        return df.withColumn(
            output_col,
            rank.over(Window.partitionBy(*within).orderBy(largest_first)).cast(
                "bigint"
            ),
        )

    def assign_ranges(input_df: DataFrame) -> DataFrame:
        is_past_boundary = (~partitioner.is_on_cut("_range")).cast("int")
        return partitioner.number(input_df, "_range").withColumn(
            "_range", F.col("_range") * 2 + is_past_boundary
        )

    rank_count = F.count_distinct(F.struct(value_col)) if dense else F.count("*")
    range_counts = (
        assign_ranges(partitioner.cut_groups(values))
        .groupBy("_range", _build_group_key(within))
        .agg(rank_count.alias("_taken"))
    )
    rank_offset = F.sum("_taken").over(_preceding_rows_window(["_group"], ["_range"]))
    carry_over = range_counts.select("_range", "_group", rank_offset.alias("_carried"))

    salt = F.when(
        F.col("_range") % 2 == 0,
        F.pmod(F.hash(*df.columns), get_salt_count(df.sparkSession)),
    )
    range_window = Window.partitionBy("_range", salt, *within).orderBy(largest_first)
    ranked = _join_carry_over(
        assign_ranges(df).withColumn(output_col, rank.over(range_window)),
        carry_over,
        within,
    )
    return ranked.selectExpr(
        *df.columns, f"{output_col} + coalesce(_carried, 0) as {output_col}"
    )


def _build_group_key(within: Sequence[str]) -> Column:
    """Build a null-safe join key from the group columns. Structs match even when their fields are null."""
    return F.struct(F.lit(0), *within).alias("_group")


def _join_carry_over(
    df: DataFrame, carry_over: DataFrame, within: Sequence[str]
) -> DataFrame:
    joined = df.select("*", _build_group_key(within)).join(
        F.broadcast(carry_over), ["_range", "_group"], "left"
    )
    return joined.selectExpr(*df.columns, "_carried")


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
