"""A skew-aware many-to-one join that broadcasts only small tables and salts hot keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.runtime.session import get_salt_count, split_rows
from tillbook.runtime.sizes import is_small, has_small_inputs

# Expected number of sampled rows for a key that is exactly at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 20
_MAX_SALTED_KEYS = 1000


def lookup(
    rows: DataFrame,
    members: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    rows_multiply: bool = False,
    passes: int = 1,
) -> DataFrame:
    """Join `rows` to `members`, a lookup table with few rows per key. Supports inner, left, semi and anti joins.

    `members` is broadcast if it is small enough, or else prefiltered to the keys of `rows` if that is small.
    When both sides are large, rows with hot or null keys are salted, and `members` is replicated for
    hot keys only. Salting is explicit because adaptive query execution doesn't split a join next to an
    aggregate, and cannot detect skew beyond 2,000 partitions.

    The salt is a hash of the first non-key column of `rows`, so partitioning is deterministic across
    task retries. That column should distinguish rows that share a key, as any table's own id does.
    Column order is preserved in the result.

    Hot keys are detected in `keys_from`, a cheaper DataFrame with the same keys, which defaults to `rows`.
    Detection affects only load balancing, never the result. Set `rows_multiply` if `rows` can be much
    larger than its inputs, making input size an unreliable estimate.

    Iterative callers that join a new `members` each time should set `passes` to their expected iteration
    count. The broadcast threshold is split across the passes, and `members` is shuffled if it exceeds its share.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_small(members, passes):
        joined = rows.join(F.broadcast(members), keys, how)
    elif passes == 1 and has_small_inputs(rows) and not rows_multiply:
        joined = rows.join(
            members.join(F.broadcast(rows.select(*keys)), keys, "left_semi"), keys, how
        )
    else:
        # Without the hint, Spark would still broadcast whichever side is within the full threshold.
        members = members.hint("merge") if passes > 1 else members
        joined = _salted_join(
            rows,
            members,
            keys,
            how,
            find_hot_key_hashes(rows if keys_from is None else keys_from, keys),
        )
    return joined.selectExpr(*dict.fromkeys([*rows.columns, *joined.columns]))


def flag_members(
    rows: DataFrame,
    members: DataFrame,
    on: str,
    flag_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column `flag_col` marking rows whose key is in `members`, which must have unique keys."""
    joined = lookup(
        rows, members.selectExpr(on, f"true as {flag_col}"), on, "left", keys_from
    )
    return joined.withColumn(flag_col, F.expr(f"{flag_col} is not null"))


def hash_in(columns: Sequence[str], hashes: Iterable[int]) -> Column:
    """Build a predicate that tests whether the `xxhash64` of `columns` is in `hashes`. Works for any key type."""
    literals = ", ".join(f"{value}L" for value in hashes)
    return F.expr(
        f"xxhash64({', '.join(columns)}) in ({literals})" if literals else "false"
    )


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys frequent enough to salt. Keys beyond the limit each hold at most 0.1% of rows."""
    threshold = split_rows(rows.sparkSession)
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
    sample_counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("hash"))
        .count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(_MAX_SALTED_KEYS)
    )
    return [row.hash for row in hot_keys.collect()]


def _salted_join(
    rows: DataFrame,
    members: DataFrame,
    keys: list[str],
    how: str,
    hot_key_hashes: list[int],
) -> DataFrame:
    salt_count = get_salt_count(rows.sparkSession)
    salt_source_col = next((name for name in rows.columns if name not in keys), keys[0])
    is_hot = hash_in(keys, hot_key_hashes)
    is_null = F.expr(" or ".join(f"{key} is null" for key in keys))
    salted = rows.withColumn(
        "_salt",
        F.when(
            is_hot | is_null, F.hash(salt_source_col).bitwiseAND(salt_count - 1)
        ).otherwise(0),
    )
    replicated = members.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, salt_count - 1).otherwise(0))),
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
