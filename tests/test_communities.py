"""Tests that community detection keeps labels on the executors across iterations."""

from __future__ import annotations

from tests.helpers import collect_by_key, get_query_plan, settings
from tillbook.operators import communities
from tillbook.runtime.scratch import materialize


def test_labels_below_broadcast_threshold_are_not_broadcast_each_iteration(
    spark, monkeypatch
):
    edges_df = materialize(
        spark.range(8).selectExpr(
            "-1 - id div 4 as source", "id as target", "1L as weight"
        )
    )
    expected = collect_by_key(
        communities.find_communities(edges_df), "vertex", "strength", "community"
    )
    plans = []
    monkeypatch.setattr(
        communities,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert (
            collect_by_key(
                communities.find_communities(edges_df),
                "vertex",
                "strength",
                "community",
            )
            == expected
        )
    assert plans and not any("Broadcast" in plan for plan in plans)
