"""Louvain community detection on a weighted graph (Blondel et al., 2008), with synchronous vertex moves."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.components import relabel
from tillbook.operators.lookup import lookup
from tillbook.runtime.scratch import materialize, materialize_if_large

# If all vertices moved in the same pass, neighbours would oscillate between communities and never converge.
_MOVE_PERCENT = 70
# Every pass joins new labels, so the broadcast threshold is split across this many passes. Not an iteration limit.
_EXPECTED_PASSES = 32


def find_communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find high-modularity communities in distinct, undirected `edges` (`source`, `target`, `weight`).

    Returns each `vertex` with its `strength` (weighted degree) and a `community`, identified by a
    vertex id. Vertices move until the total modularity gain of the remaining moves is at most
    `tolerance`. Each community is then contracted to one vertex and the process repeats, until a
    level starts out converged. Each pass shuffles the edges at most three times, and labels are
    broadcast only for very small graphs.
    """
    arcs = edges.selectExpr(
        "stack(2, source, target, target, source) as (source, target)", "weight"
    )
    strengths = materialize(
        arcs.groupBy(F.col("source").alias("vertex")).agg(
            F.sum("weight").alias("strength")
        )
    )
    total_strength = strengths.agg(F.sum("strength")).first()[0]
    seeds = count()
    assignments = singletons = strengths.withColumn("label", F.col("vertex"))
    while (
        total_strength
        and (
            labels := _optimize_modularity(
                arcs, singletons, total_strength, tolerance, seeds
            )
        )
        is not singletons
    ):
        assignments = materialize(
            relabel(assignments, labels, "label", passes=_EXPECTED_PASSES)
        )
        cross_arcs = relabel(
            arcs, labels, "source", "target", passes=_EXPECTED_PASSES
        ).filter("source != target")
        arcs = materialize(
            cross_arcs.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        )
        communities = labels.groupBy("label").agg(F.sum("strength").alias("strength"))
        singletons = materialize_if_large(
            communities.withColumn("vertex", F.col("label"))
        )
    return assignments.selectExpr("vertex", "strength", "label as community")


def _optimize_modularity(
    arcs: DataFrame,
    labels: DataFrame,
    total_strength: int,
    tolerance: float,
    seeds: Iterator[int],
) -> DataFrame:
    """Move vertices until the remaining gain is within `tolerance`, reducing the move rate if the score drops."""
    strengths = labels.selectExpr("vertex as source", "strength")
    arcs = materialize(lookup(arcs, strengths, "source", passes=_EXPECTED_PASSES))
    move_percent, previous_score = _MOVE_PERCENT, -1.0
    while True:
        moved = materialize(
            _move_vertices(arcs, labels, total_strength, move_percent, next(seeds))
        )
        current_score, best_score = moved.agg(
            F.sum("held") / total_strength, F.sum("within_reach") / total_strength
        ).first()
        if 2 * (best_score - current_score) <= tolerance:
            return labels
        if current_score < previous_score:
            move_percent = max(move_percent // 2, 10)
        labels = moved.select("vertex", "strength", "label")
        previous_score = current_score


def _move_vertices(
    arcs: DataFrame,
    labels: DataFrame,
    total_strength: int,
    move_percent: int,
    seed: int,
) -> DataFrame:
    """Let `move_percent` percent of vertices move to the neighbouring community with the highest modularity gain.

    `arcs` must include the `strength` of the source vertex. In the result, `held` is a vertex's gain
    in its community before the move, and `within_reach` is its best gain in any candidate community.
    """
    members = labels.selectExpr("vertex", "strength", "label as option")
    volumes = members.groupBy("option").agg(F.sum("strength").alias("volume"))
    memberships = lookup(members, volumes, "option", passes=_EXPECTED_PASSES)
    target_communities = memberships.selectExpr("vertex as target", "option", "volume")
    candidates = (
        lookup(arcs, target_communities, "target", passes=_EXPECTED_PASSES)
        .selectExpr(
            "source as vertex",
            "strength",
            "option",
            "volume",
            "weight",
            "false as is_own",
        )
        .unionByName(memberships.selectExpr("*", "0 as weight", "true as is_own"))
        .groupBy("vertex", "strength", "option", "volume")
        .agg(F.sum("weight").alias("weight"), F.bool_or("is_own").alias("is_own"))
    )
    gain = f"weight - strength / {total_strength} * (volume - if(is_own, strength, 0))"
    is_eligible = f"is_own or pmod(xxhash64(vertex, {seed}), 100) < {move_percent}"
    return candidates.groupBy("vertex", "strength").agg(
        F.expr(
            f"(max(struct({gain} as gain, option)) filter (where {is_eligible})).option as label"
        ),
        F.expr(f"max({gain}) filter (where is_own) as held"),
        F.expr(f"max({gain}) as within_reach"),
    )
