"""Exact frequent itemset mining with bounded itemset size, for baskets of any size.

Itemsets grow by one item per level, by combining frequent itemsets that share all but their last item
(Zaki's Eclat). MLlib's FP-growth is unsuitable here: it cannot limit itemset size, and it collects all
frequent items to the driver.

Pairs are counted as they are generated, and only frequent itemsets and their occurrences are materialized.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.keys import union_all
from tillbook.operators.lookup import lookup
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.runtime.session import get_shuffle_partitions

MAX_SMALL_BASKET_SIZE = 128
_PREFIX_BASKET_KEYS = ["prefix", "basket"]
_lookup_pairs = partial(lookup, rows_multiply=True)


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return itemsets of 2 to `max_size` items that occur in at least `min_baskets` baskets.

    The result has the sorted `items` and their support count, `baskets`. `basket_items` has one row per
    `basket` and `item`, and is scanned several times. `max_small_basket_size` only selects between two
    exact counting strategies; see `_generate_pairs_with_large_baskets`.
    """
    frequent_items = materialize_if_large(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    occurrences = lookup(
        basket_items.select("item", "basket"), frequent_items, "item", "left_semi"
    )
    occurrences = occurrences.withColumn("prefix", F.expr("slice(array(item), 1, 0)"))
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize_if_large(
        basket_sizes.filter(F.col("size") > max_small_basket_size)
    )
    has_large_baskets = not large_baskets.isEmpty()

    levels, frequent_pairs = [], None
    for size in range(2, max_size + 1):
        if has_large_baskets:
            pairs = _generate_pairs_with_large_baskets(
                occurrences,
                large_baskets,
                frequent_pairs,
                min_baskets,
                max_small_basket_size,
            )
        else:
            pairs = _prune_infrequent_pairs(
                _generate_small_basket_pairs(occurrences), frequent_pairs
            )
        candidates = pairs.selectExpr(
            "basket", "high as item", "array_append(prefix, low) as prefix"
        )
        frequent = materialize(
            candidates.groupBy("prefix", "item")
            .count()
            .filter(F.col("count") >= min_baskets)
        )
        levels.append(
            frequent.selectExpr(
                "array_append(prefix, item) as items", "count as baskets"
            )
        )
        if size < max_size:
            next_occurrences = _lookup_pairs(
                candidates, frequent, ["prefix", "item"], "left_semi"
            )
            occurrences = materialize(
                next_occurrences.select("item", "basket", "prefix")
            )
            frequent_pairs = levels[0].selectExpr("items[0] as low", "items[1] as high")
    return union_all(levels)


def _prune_infrequent_pairs(
    pairs: DataFrame, frequent_pairs: DataFrame | None
) -> DataFrame:
    """Apply Apriori pruning: two items can extend a prefix together only if they are a frequent pair."""
    if frequent_pairs is None:
        return pairs
    return _lookup_pairs(
        pairs.select("basket", "prefix", "low", "high"),
        frequent_pairs,
        ["low", "high"],
        "left_semi",
    )


def _generate_small_basket_pairs(occurrences: DataFrame) -> DataFrame:
    """Generate item pairs (`low`, `high`) for each prefix and basket. Baskets must be of bounded size."""
    return (
        occurrences.groupBy(*_PREFIX_BASKET_KEYS)
        .agg(F.expr("sort_array(collect_list(item)) as items"))
        .selectExpr("*", "posexplode(items) as (position, low)")
        .selectExpr(
            *_PREFIX_BASKET_KEYS,
            "low",
            "explode(slice(items, position + 2, size(items))) as high",
        )
    )


def _generate_pairs_with_large_baskets(
    occurrences: DataFrame,
    large_baskets: DataFrame,
    frequent_pairs: DataFrame | None,
    min_baskets: int,
    tile_size: int,
) -> DataFrame:
    """Return all occurrences of potentially frequent pairs, without self-joining the largest baskets.

    A frequent pair must also occur outside any `min_baskets - 1` baskets. Pair generation therefore skips
    that many of each item's largest baskets, and candidates found elsewhere are then looked up in the
    skipped baskets (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). A basket containing the
    whole catalog generates no pairs, but still counts towards the support of every pair in it.
    """
    large_basket_items = materialize(lookup(occurrences, large_baskets, "basket"))
    largest_first = Window.partitionBy("prefix", "item").orderBy(
        F.desc("size"), "basket"
    )
    ranked = large_basket_items.withColumn("turn", F.row_number().over(largest_first))
    skipped_items = materialize(ranked.filter(F.col("turn") < min_baskets))
    remaining_items = materialize(
        large_basket_items.join(
            skipped_items, [*_PREFIX_BASKET_KEYS, "item"], "left_anti"
        )
    )
    small_basket_items = lookup(occurrences, large_baskets, "basket", "left_anti")
    pairs = _prune_infrequent_pairs(
        _generate_small_basket_pairs(small_basket_items).unionByName(
            _generate_tiled_pairs(remaining_items, tile_size)
        ),
        frequent_pairs,
    )
    candidates = pairs.select("low", "high", "prefix").distinct()

    def find_skipped_pairs(
        skipped_col: str, partner_col: str, partner_items: DataFrame
    ) -> DataFrame:
        skipped = skipped_items.selectExpr(
            *_PREFIX_BASKET_KEYS, f"item as {skipped_col}"
        )
        items = occurrences.withColumnRenamed("item", skipped_col)
        candidate_occurrences = _lookup_pairs(
            candidates, skipped, ["prefix", skipped_col], keys_from=items
        )
        partners = partner_items.withColumnRenamed("item", partner_col)
        return _lookup_pairs(
            candidate_occurrences,
            partners,
            [*_PREFIX_BASKET_KEYS, partner_col],
            "left_semi",
        )

    return union_all(
        [
            pairs,
            find_skipped_pairs("low", "high", large_basket_items),
            find_skipped_pairs("high", "low", remaining_items),
        ]
    )


def _generate_tiled_pairs(occurrences: DataFrame, tile_size: int) -> DataFrame:
    """Self-join the remaining items of large baskets, tiling the `low` side to spread each basket across tasks."""
    tile_counts = occurrences.groupBy(*_PREFIX_BASKET_KEYS).agg(
        F.expr(f"ceil(count(*) / {tile_size}) as tiles")
    )
    with_tile_counts = lookup(occurrences, tile_counts, _PREFIX_BASKET_KEYS)
    low_items = with_tile_counts.selectExpr(
        *_PREFIX_BASKET_KEYS, "pmod(xxhash64(item), tiles) as tile", "item as low"
    )
    high_items = with_tile_counts.selectExpr(
        *_PREFIX_BASKET_KEYS, "explode(sequence(0, tiles - 1)) as tile", "item as high"
    )
    repartitioned = low_items.repartition(
        get_shuffle_partitions(occurrences.sparkSession), *_PREFIX_BASKET_KEYS, "tile"
    )
    return (
        repartitioned.join(high_items.hint("merge"), [*_PREFIX_BASKET_KEYS, "tile"])
        .filter("low < high")
        .drop("tile")
    )
