"""Customer segmentation by clustering on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans.customers import rfm_measures
from tillbook.runtime.scratch import materialize
from tillbook.runtime.session import run_concurrently
from tillbook.schema import Star

_RFM_FEATURES = ("recency_days", "frequency", "monetary")


def customer_clusters(
    star: Star, as_of: date, clusters: int = 5, starts: int = 3
) -> DataFrame:
    """Return each customer's RFM measures and `cluster_id`, using k-means on standardized log features.

    K-means is fitted on the weighted centroids of a fine grid, so iteration cost doesn't grow with the number
    of customers. The lowest-cost model of `starts` runs assigns each customer to the nearest cluster.
    """
    rfm = materialize(rfm_measures(star, as_of))
    log_features = [f"log1p(greatest({name}, 0))" for name in _RFM_FEATURES]
    stats = rfm.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm.withColumn("cluster_id", F.lit(0))
    z_scores = [
        f"({expr} - {mean!r}D) / {stddev!r}D"
        for expr, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]

    cells = rfm.groupBy(
        *(F.expr(f"floor(10 * {z_score})") for z_score in z_scores)
    ).agg(
        F.array(*(F.expr(f"avg({z_score})") for z_score in z_scores)).alias("centre"),
        F.count("*").alias("customers"),
    )
    grid = materialize(cells.select("centre", "customers")).withColumn(
        "features", array_to_vector("centre")
    )
    runs = (
        partial(
            KMeans(k=clusters, weightCol="customers", tol=0.01, seed=seed).fit, grid
        )
        for seed in range(starts)
    )
    best_model = min(
        run_concurrently(rfm.sparkSession, *runs),
        key=lambda model: model.summary.trainingCost,
    )

    squared_distances = [
        " + ".join(
            f"pow({z_score} - ({float(coordinate)!r}D), 2)"
            for z_score, coordinate in zip(z_scores, centroid)
        )
        for centroid in best_model.clusterCenters()
    ]
    return rfm.selectExpr(
        "*", f"array({', '.join(squared_distances)}) as distances"
    ).selectExpr(
        *rfm.columns,
        "int(array_position(distances, array_min(distances)) - 1) as cluster_id",
    )
