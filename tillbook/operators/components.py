"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookup import lookup
from tillbook.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `vertex` in `edges` (`source`, `target`) with a `component`, the id of a representative vertex.

    Each pass merges every vertex into its lowest-hash neighbour and contracts the graph to those
    representatives. The graph shrinks by a constant factor regardless of topology, so even long chains
    take a logarithmic number of passes, and high-degree vertices are only aggregated or looked up.
    Vertices with no edge to another vertex are excluded.
    """
    graph = materialize(
        edges.filter("source != target").select("source", "target").distinct()
    )
    levels = []
    while not graph.isEmpty():
        representatives = materialize(_find_representatives(graph, seed=len(levels)))
        levels.append(representatives)
        contracted = relabel(graph, representatives, "source", "target").filter(
            "source != target"
        )
        graph = materialize(
            contracted.selectExpr(
                "least(source, target) as source", "greatest(source, target) as target"
            ).distinct()
        )

    labels = (
        levels.pop()
        if levels
        else graph.selectExpr("source as vertex", "target as label")
    )
    for level in reversed(levels):
        labels = relabel(level, labels, "label")
    return labels.withColumnRenamed("label", "component")


def relabel(
    df: DataFrame, labels: DataFrame, *columns: str, passes: int = 1
) -> DataFrame:
    """Replace each vertex in `columns` with its `label` in `labels`, if it has one. See `lookup` for `passes`."""
    result = df
    for column in columns:
        mapping = labels.selectExpr(f"vertex as {column}", "label as _label")
        joined = lookup(result, mapping, column, "left", df, passes=passes)
        result = joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
    return result


def _find_representatives(graph: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to its lowest-hash neighbour (including itself), then apply one step of pointer jumping."""
    min_hash_endpoint = (
        f"if(xxhash64(source, {seed}) < xxhash64(target, {seed}), source, target)"
    )
    parents = (
        graph.selectExpr(
            "explode(array(source, target)) as vertex", f"{min_hash_endpoint} as label"
        )
        .groupBy("vertex")
        .agg(F.expr(f"min_by(label, xxhash64(label, {seed})) as label"))
    )
    return relabel(parents, parents, "label")
