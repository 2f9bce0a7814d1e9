"""Product recommendations from market basket association rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.operators.keys import union_all
from tillbook.operators.lookup import lookup
from tillbook.operators.ordered import assign_serial
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.schema import Star

# Pseudo-count added to a product's order count to reduce rule confidence for rarely sold products.
_PRIOR_ORDERS = 5


def recommend_products(
    star: Star,
    cutoff: date,
    n: int = 5,
    min_orders: int = 2,
    min_confidence: float = 0.05,
) -> DataFrame:
    """For each customer with orders before `cutoff`, recommend the top `n` products they hadn't bought by then.

    A rule A -> B requires support of at least `min_orders` orders and smoothed confidence of at least
    `min_confidence`. Co-occurrence counts are exact regardless of basket size or history length.
    Candidates are scored by summing rule confidence over all of the customer's purchased products.
    Popularity breaks ties and fills any remaining slots, so a customer gets fewer than `n` only if no
    other product was ever sold.
    """
    history = _get_order_history(star, cutoff)
    purchases, catalog = _index_purchases(history)
    rules = _mine_association_rules(history, catalog, min_orders).filter(
        F.col("confidence") >= min_confidence
    )
    matched_rules = lookup(purchases, materialize(rules), "item")
    candidates = (
        union_all(
            [
                matched_rules.selectExpr(
                    "customer_id", "other as item", "confidence as score"
                ),
                _get_popular_candidates(purchases, catalog, n).withColumn(
                    "score", F.lit(0.0)
                ),
                purchases.selectExpr("customer_id", "item", "true as is_owned"),
            ]
        )
        .groupBy("customer_id", "item")
        .agg(
            F.rint(F.sum("score") * 1e9).alias("score"),
            F.max("is_owned").alias("is_owned"),
        )
        .filter("is_owned is null")
    )
    # Spark applies the limit in every task before the shuffle, so no task gets all of a customer's candidates.
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item")
    top_n = candidates.withColumn("position", F.row_number().over(rank_window)).filter(
        F.col("position") <= n
    )
    return lookup(materialize_if_large(top_n), catalog, "item").select(
        "customer_id", "position", "product_id"
    )


def _get_order_history(star: Star, cutoff: date) -> DataFrame:
    """Return the order lines before `cutoff` whose customer and product exist in the dimension tables."""
    lines = star.sales_orders.filter(F.col("order_date") < cutoff)
    matched = lookup(
        lines, star.products.select("product_id"), "product_id", "left_semi"
    )
    matched = lookup(
        matched,
        star.customers.select("customer_id"),
        "customer_id",
        "left_semi",
        keys_from=lines,
    )
    return materialize(matched.select("order_id", "customer_id", "product_id"))


def _index_purchases(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index products by popularity rank (`item`) and return each customer's distinct items and the item catalog."""
    purchases = materialize(history.select("customer_id", "product_id").distinct())
    buyer_counts = materialize_if_large(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    ranked = assign_serial(
        buyer_counts.withColumn("obscurity", -F.col("buyers")),
        "item",
        ["obscurity", "product_id"],
    )
    catalog = materialize(ranked.drop("obscurity"))

    indexed = materialize_if_large(
        lookup(purchases, catalog, "product_id").drop("product_id")
    )
    customer_stats = indexed.groupBy("customer_id").agg(
        F.count("*").alias("owned"), F.min("item").alias("top_item")
    )
    return (
        materialize(
            lookup(
                indexed.select("item", *indexed.drop("item").columns),
                customer_stats,
                "customer_id",
            )
        ),
        catalog,
    )


def _mine_association_rules(
    history: DataFrame, catalog: DataFrame, min_orders: int
) -> DataFrame:
    """Return `item` -> `other` rules and their `confidence` for pairs that co-occur in at least `min_orders` orders."""
    order_items = lookup(
        history.select("order_id", "product_id").distinct(),
        catalog,
        "product_id",
        keys_from=history,
    )
    basket_items = materialize(order_items.selectExpr("order_id as basket", "item"))
    both_directions_sql = (
        "stack(2, items[0], items[1], items[1], items[0]) as (other, item)"
    )
    pairs = find_frequent_itemsets(basket_items, min_orders, max_size=2).selectExpr(
        both_directions_sql, "baskets"
    )
    pair_stats = lookup(pairs, basket_items.groupBy("item").count(), "item")
    return pair_stats.selectExpr(
        "item", "other", f"baskets / (count + {_PRIOR_ORDERS}) as confidence"
    )


def _get_popular_candidates(
    purchases: DataFrame, catalog: DataFrame, n: int
) -> DataFrame:
    """Return a superset of each customer's `n` most popular unpurchased items, however many they have bought.

    Each such item ranks in the overall top `n` or at most `n` places after an item the customer purchased.
    """
    top_items_sql = f"if(item = top_item, sequence(1L, {n}), array())"
    next_items_sql = (
        f"if(item < owned + {n}, sequence(item + 1, least(item, owned) + {n}), array())"
    )
    candidates = purchases.selectExpr(
        "customer_id", f"explode(concat({top_items_sql}, {next_items_sql})) as item"
    )
    return candidates.filter(F.col("item") <= catalog.agg(F.count("*")).scalar())
