"""Market basket analysis and customer identity resolution."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.communities import find_communities
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.operators.lookup import lookup
from tillbook.runtime.scratch import materialize, materialize_if_large


def frequent_product_bundles(
    order_lines: DataFrame, min_orders: int = 5, max_products: int = 4
) -> DataFrame:
    """Return the product sets that appear in at least `min_orders` orders, with their lift.

    `lift` is a set's support (its share of all orders with products), divided by the expected support
    if its products were ordered independently.
    """
    basket_items = _get_order_baskets(order_lines)
    total_orders = basket_items.agg(F.count_distinct("basket")).scalar()
    bundle_items = find_frequent_itemsets(
        basket_items, min_orders, max_products
    ).select("*", F.explode("items").alias("item"))
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("holders"))
    return (
        lookup(bundle_items, item_counts, "item")
        .withColumn("orders", total_orders)
        .groupBy("items", "baskets", "orders")
        .agg(F.product(F.expr("holders / orders")).alias("chance"))
        .selectExpr(
            "array_join(items, '+') as bundle",
            "size(items) as product_count",
            "baskets as order_count",
            "baskets / orders / chance as lift",
        )
    )


def product_communities(order_lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Find communities in the product co-purchase graph, with edges weighted by the number of shared orders.

    Edges with a weight below `min_orders` are ignored, and products with no edges are excluded. Each
    community is identified by its lowest product id.
    """
    pairs = find_frequent_itemsets(
        _get_order_baskets(order_lines), min_orders, max_size=2
    )
    assignments = find_communities(
        pairs.selectExpr(
            "items[0] as source", "items[1] as target", "baskets as weight"
        )
    )
    assignments = materialize_if_large(assignments)
    community_ids = assignments.groupBy("community").agg(
        F.min("vertex").alias("community_id")
    )
    labelled = lookup(assignments, community_ids, "community")
    return labelled.selectExpr(
        "vertex as product_id", "strength as link_weight", "community_id"
    )


def customer_identity_groups(records: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by records with the same name and postal code.

    Name matching ignores extra spaces and ASCII case. Each group is identified by its lowest
    customer id.
    """
    normalized_name = F.translate(
        F.regexp_replace(F.trim("customer_name"), " +", " "),
        ascii_uppercase,
        ascii_lowercase,
    )
    match_keys = materialize(
        records.select("customer_id", normalized_name.alias("name"), "postal_code")
        .distinct()
        .filter("customer_id is not null")
    )
    # Linking each account to the lowest id with the same match key gives the same components as linking all pairs.
    non_null_keys = match_keys.dropna()
    representatives = non_null_keys.groupBy("name", "postal_code").agg(
        F.min("customer_id").alias("target")
    )
    edges = lookup(
        non_null_keys, representatives, ["name", "postal_code"]
    ).withColumnRenamed("customer_id", "source")
    components = materialize(
        connected_components(edges).withColumnRenamed("vertex", "customer_id")
    )
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("lowest"), F.count("*").alias("accounts")
    )
    return (
        match_keys.select("customer_id")
        .distinct()
        .join(lookup(components, groups, "component"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(lowest, customer_id) as group_id",
            "coalesce(accounts, 1) as group_size",
        )
    )


def _get_order_baskets(order_lines: DataFrame) -> DataFrame:
    """Return each order's distinct products, regardless of quantities, duplicate lines and returns."""
    basket_items = order_lines.filter("product_id is not null").selectExpr(
        "order_id as basket", "product_id as item"
    )
    return materialize(basket_items.distinct())
