"""Test that the generic operators match native Spark or brute-force results and handle data skew."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.helpers import (
    simulate_large_tables,
    collect_by_key,
    collect_rows,
    get_query_plan,
    count_shuffled_rows,
    settings,
)
from tillbook.operators import itemsets
from tillbook.operators.communities import find_communities
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.operators.keys import (
    anti_join_stored,
    get_first_per_key,
    semi_join_stored,
    with_changes,
    without_keys,
)
from tillbook.operators.lookup import lookup
from tillbook.operators.ordered import OrderedRows, assign_serial, with_rank
from tillbook.runtime.scratch import materialize


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return rows where a third of the keys are 0 and a sixth are null. Amounts are skewed in the same proportions."""
    return materialize(
        spark.range(6000).selectExpr(
            "id",
            "case when id % 6 < 2 then 0 when id % 6 > 2 then id % 97 end as key",
            "case when id div 6 % 6 < 2 then 5 when id div 6 % 6 > 2 then hash(id) % 500 end as amount",
        )
    )


@pytest.fixture(scope="module")
def members(spark) -> DataFrame:
    return materialize(spark.range(0, 120, 2).selectExpr("id as key", "-id as label"))


def table(spark, rows: list[tuple], schema: str) -> DataFrame:
    return materialize(spark.createDataFrame(rows, schema))


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_native_join(skewed, members, how):
    result_df = lookup(skewed, members, "key", how)
    assert result_df.columns[:3] == skewed.columns
    assert_same_rows(
        result_df.collect(),
        skewed.join(members, "key", how).select(*result_df.columns).collect(),
    )


@pytest.mark.parametrize(
    ("threshold", "join"), [("1m", "BroadcastHashJoin"), ("2k", "SortMergeJoin")]
)
def test_lookup_table_size_determines_join_strategy(
    spark, skewed, members, threshold, join
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert join in get_query_plan(lookup(skewed, members, "key"))


@pytest.mark.usefixtures("any_size")
def test_semi_and_anti_joins_split_existing_and_new_keys(skewed, members):
    deduped_df = get_first_per_key(skewed, "key", ["id"])
    assert collect_by_key(deduped_df, "key", "id") == dict(
        collect_rows(skewed.dropna(subset="key").groupBy("key").min("id"))
    )
    assert sorted(
        collect_rows(semi_join_stored(members, skewed, ["key"]), "key")
    ) == list(range(0, 97, 2))
    assert sorted(
        collect_rows(anti_join_stored(deduped_df, members, ["key"]), "key")
    ) == list(range(1, 97, 2))


@pytest.mark.parametrize(
    ("how", "operator"),
    [
        ("left", with_changes),
        ("left_anti", without_keys),
        ("left_semi", lambda a, b, key: semi_join_stored(a, b, [key])),
    ],
    ids=["with_changes", "without_keys", "matching"],
)
def test_unmatched_stored_rows_are_not_shuffled(spark, how, operator):
    stored_df = materialize(
        spark.range(60_000).selectExpr("id", "nullif(id div 2, 7) as key")
    )
    changes_df = materialize(
        spark.range(2000).selectExpr("nullif(id div 2, 7) * 31 as key", "id as change")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        result_df = operator(stored_df, changes_df, "key")
        assert count_shuffled_rows(result_df) < 15_000
    assert Counter(result_df.collect()) == Counter(
        stored_df.join(changes_df, "key", how).collect()
    )


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("within", [[], ["key"]])
def test_prefix_scans_match_native_windows(skewed, within):
    sparse_id = F.when(F.col("id") % 1000 == 0, F.col("id"))
    window = (
        Window.partitionBy(*within)
        .orderBy("amount", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = F.coalesce(F.sum("amount").over(window), F.lit(0))
    last_id = F.last(sparse_id, True).over(window)
    expected_df = skewed.select(
        "*", running_total, last_id, F.min(sparse_id).over(window)
    )
    ordered = OrderedRows.of(skewed, ["amount", "id"], within)
    scanned = ordered.with_preceding(
        {"sum": F.col("amount")}, {"last": sparse_id}, {"least": sparse_id}
    )
    assert_same_rows(scanned.to_df().collect(), expected_df.collect())


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("within", [[], ["key"]])
@pytest.mark.parametrize("dense", [False, True])
def test_ranks_match_native_windows(skewed, within, dense):
    window = Window.partitionBy(*within).orderBy(F.desc_nulls_first("amount"))
    expected_df = skewed.select(
        "*", (F.dense_rank() if dense else F.rank()).over(window)
    )
    assert_same_rows(
        with_rank(skewed, "rank", "amount", within, dense).collect(),
        expected_df.collect(),
    )


@pytest.mark.usefixtures("any_size")
def test_serial_numbers_continue_from_max_without_gaps(spark, skewed):
    numbered_df = assign_serial(
        skewed, "serial", ["id"], after=spark.range(3, 10).toDF("serial")
    )
    assert collect_by_key(numbered_df, "id", "serial") == {
        i: i + 10 for i in range(6000)
    }


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, lookup_df: lookup(df, lookup_df, "key", "left"),
        lambda df, _: OrderedRows.of(df, ["id"], ["key"])
        .with_preceding({"earlier": F.lit(1)})
        .to_df(),
        lambda df, _: with_rank(df, "rank", "amount"),
    ],
    ids=["lookup", "scan", "rank"],
)
def test_hot_keys_are_spread_across_partitions(spark, skewed, members, operator):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with simulate_large_tables(spark, split_rows=20), settings(spark, shuffle_conf):
        rows = (
            operator(skewed, members)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert max(Counter(row.task for row in rows).values()) < 0.1 * len(rows)


def test_prefix_scan_uses_native_window_without_skew(spark, skewed):
    with simulate_large_tables(spark, split_rows=200):
        uniform_df = skewed.withColumn("key", F.col("id") % 500)
        scanned = OrderedRows.of(uniform_df, ["id"], ["key"]).with_preceding(
            {"earlier": F.lit(1)}
        )
        assert "Join" not in get_query_plan(scanned.to_df())


@pytest.mark.usefixtures("any_size")
def test_connected_components_handles_long_paths_and_hubs(spark):
    path = Random(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(301, 400)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    components_df = connected_components(
        table(spark, edges, "source long, target long")
    )
    grouped_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("vertex")).alias("vertices")
    )
    assert sorted(collect_rows(grouped_df, "vertices")) == [
        list(range(200)),
        list(range(300, 400)),
        [500, 501],
    ]


@pytest.mark.parametrize(("min_baskets", "small_basket"), [(3, 100), (3, 4), (2, 2)])
def test_frequent_itemsets_match_brute_force_counts(spark, min_baskets, small_basket):
    rng = Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(16), size))
        for size in (16, 12, 9, 9, 7, 5, *[1, 2, 3, 4] * 5)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(basket, size)
    )
    items_df = table(
        spark,
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )
    actual = collect_rows(
        find_frequent_itemsets(items_df, min_baskets, 4, small_basket)
    )
    assert sorted(actual) == sorted(
        (list(subset), count)
        for subset, count in counts.items()
        if count >= min_baskets
    )


def test_huge_basket_counts_toward_support_without_pair_explosion(spark):
    huge_basket_df = spark.range(200_000).selectExpr("0L as basket", "id as item")
    pairs_df = spark.range(6).selectExpr("1 + id div 2 as basket", "id as item")
    result_df = find_frequent_itemsets(
        materialize(huge_basket_df.union(pairs_df)), min_baskets=2, max_size=2
    )
    assert sorted(collect_rows(result_df)) == [([0, 1], 2), ([2, 3], 2), ([4, 5], 2)]


def test_overlapping_large_baskets_do_not_materialize_infrequent_pairs(
    spark, monkeypatch
):
    rng, materialized_dfs = Random(4), []
    baskets = [sorted(rng.sample(range(3000), 200)) for _ in range(60)]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    items_df = table(
        spark,
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )
    monkeypatch.setattr(
        itemsets,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    actual = collect_rows(
        find_frequent_itemsets(items_df, 4, 3).filter("size(items) = 2")
    )
    assert sorted(actual) == sorted(
        (list(pair), count) for pair, count in counts.items() if count >= 4
    )
    assert max(df.count() for df in materialized_dfs) <= items_df.count()


def test_communities_merge_while_modularity_improves(spark):
    ring_df = spark.range(1024).selectExpr(
        "id as source", "(id + 1) % 1024 as target", "1L as weight"
    )
    community = collect_by_key(
        find_communities(materialize(ring_df)), "vertex", "community"
    )
    internal_edges = sum(
        community[vertex] == community[(vertex + 1) % 1024] for vertex in community
    )
    assert (
        internal_edges / 1024
        - sum((size / 1024) ** 2 for size in Counter(community.values()).values())
        > 0.91
    )


@pytest.mark.usefixtures("any_size")
def test_communities_recover_loosely_linked_cliques(spark):
    cliques = [list(range(start, start + 6)) for start in range(0, 30, 6)]
    edges = [
        (source, target, 5)
        for clique in cliques
        for source, target in combinations(clique, 2)
    ]
    edges += [
        (clique[0], next_clique[1], 1)
        for clique, next_clique in zip(cliques, cliques[1:])
    ]
    communities_df = find_communities(
        table(spark, edges, "source long, target long, weight long")
    )
    grouped_df = communities_df.groupBy("community").agg(
        F.sort_array(F.collect_list("vertex")).alias("vertices")
    )
    assert sorted(collect_rows(grouped_df, "vertices")) == cliques
