"""Unions, deduplication by key, and joins between an incoming batch and a stored table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.runtime.sizes import (
    get_broadcast_threshold,
    estimate_input_bytes,
    is_small,
)

# These give a Bloom filter of 64-bit words a false positive rate of about 1 in 30.
_KEYS_PER_WORD, _BITS_PER_KEY = 8, 4
_WORD_BYTES = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs_by_label: Mapping[Any, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending each one's label as the column `label_col`."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def get_first_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each non-null key, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(rows, key, order_by, "min_by")


def get_last_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each non-null key. See `get_first_per_key`."""
    return _deduplicate_by_key(rows, key, order_by, "max_by")


def semi_join_stored(
    stored: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return the stored rows whose keys occur in `rows`.

    A large table is scanned only where its files overlap the range of the first key, and it is not
    shuffled if the keys can be broadcast. `keys_from` is a cheaper DataFrame containing at least the
    keys of `rows`. Use `lookup` instead if the stored keys can be heavily skewed.
    """
    incoming_keys = rows.select(*keys)
    keys_from = rows if keys_from is None else keys_from
    candidates = filter_to_key_range(stored, keys_from, keys[0])
    if is_small(incoming_keys):
        return candidates.join(F.broadcast(incoming_keys), list(keys), "left_semi")
    if bloom_split := _split_by_bloom_filter(candidates, keys_from, keys[0]):
        # Use an inner join, because Spark would push a semi join below the Bloom filter.
        return bloom_split[0].join(incoming_keys.distinct(), list(keys))
    return candidates.join(incoming_keys.distinct(), list(keys), "left_semi")


def with_changes(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Left join `stored` to `changes` on `key`, avoiding a shuffle for most unmatched rows."""
    if is_small(changes) or not (
        bloom_split := _split_by_bloom_filter(stored, changes, key)
    ):
        return stored.join(changes, key, "left")
    candidates, unmatched = bloom_split
    return union_all([candidates.join(changes, key, "left"), unmatched])


def without_keys(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Anti join `stored` to `rows` on `key`, avoiding a shuffle for most retained rows."""
    excluded_keys = rows.select(key)
    if is_small(excluded_keys) or not (
        bloom_split := _split_by_bloom_filter(stored, excluded_keys, key)
    ):
        return stored.join(excluded_keys, key, "left_anti")
    candidates, unmatched = bloom_split
    # Use a left join and a flag, because Spark would push an anti join below the Bloom filter.
    flagged = candidates.join(
        excluded_keys.distinct().withColumn("_is_gone", F.lit(True)), key, "left"
    )
    return union_all([flagged.filter("_is_gone is null").drop("_is_gone"), unmatched])


def anti_join_stored(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose keys are not in `stored`.

    Keys must be unique on each side. See `semi_join_stored` for `keys_from`.
    """
    stored_keys = stored.select(*keys)
    if not is_small(stored_keys):
        stored_keys = filter_to_key_range(
            stored_keys, rows if keys_from is None else keys_from, keys[0]
        )
        incoming_keys = rows.select(*keys)
        if is_small(incoming_keys):
            stored_keys = stored_keys.join(
                F.broadcast(incoming_keys), list(keys), "left_semi"
            )
    return rows.join(stored_keys, list(keys), "left_anti").selectExpr(*rows.columns)


def filter_to_key_range(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the min/max range of `key` in `rows`, so that its scan can skip row groups."""
    if is_small(stored):
        return stored
    key_type = stored.schema[key].dataType
    min_key, max_key = rows.agg(
        F.min(key).cast("string"), F.max(key).cast("string")
    ).first()
    return stored.filter(
        F.col(key).between(F.lit(min_key).cast(key_type), F.lit(max_key).cast(key_type))
    )


def _split_by_bloom_filter(
    stored: DataFrame, rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame] | None:
    """Split `stored` into possible matches for `rows` and definite non-matches, or return None if it won't help.

    A Bloom filter separates them without shuffling `stored`. Its size is capped at the broadcast
    threshold, so very many keys increase the false positive rate; there are no false negatives.
    """
    max_words = get_broadcast_threshold(stored) // _WORD_BYTES
    key_types_match = stored.schema[key].dataType == rows.schema[key].dataType
    if (
        max_words < 1
        or not key_types_match
        or is_small(stored)
        or estimate_input_bytes(stored) <= estimate_input_bytes(rows)
    ):
        return None
    word_index = F.pmod(
        F.xxhash64(key), F.lit(min(rows.count() // _KEYS_PER_WORD + 1, max_words))
    ).alias("_word")
    bit_mask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key}), {6 * i}) & 63)"
        for i in range(_BITS_PER_KEY)
    )
    bloom_filter = rows.groupBy(word_index).agg(F.expr(f"bit_or({bit_mask}) as _bits"))
    probed = stored.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.expr(f"(({bit_mask}) & ~coalesce(_bits, 0L)) = 0")
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def _deduplicate_by_key(
    rows: DataFrame, key: str, order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(name for name in rows.columns if name != key)
    selected_row = F.expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)})) as _picked"
    )
    return (
        rows.groupBy(key)
        .agg(selected_row)
        .filter(f"{key} is not null")
        .select(key, "_picked.*")
    )
