"""Cluster the shape of each article's first week of traffic from a platform using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.operators.report import SERIES_KEY
from pagetide.operators.trends import get_initial_views

SHAPE_DAYS = 7


def cluster_shapes(
    daily: DataFrame, output_dir: str, n_clusters: int = 4, n_restarts: int = 3
) -> DataFrame:
    """Cluster each series with a complete first week and compute its distance to the centroid.

    A shape is the week's daily views normalised to sum to 1. Each cluster's centroid (`mean_shape`)
    and `series` count are saved in `output_dir/clusters`.
    """
    shapes = storage.materialize(
        get_initial_views(daily, SHAPE_DAYS)
        .filter(F.size("views") == SHAPE_DAYS)
        .withColumn(
            "total", F.expr("aggregate(views, 0L, (total, day) -> total + day)")
        )
        .selectExpr(
            *SERIES_KEY, "start_date", "transform(views, day -> day / total) AS shape"
        )
    )
    assignments = _assign_clusters(shapes, n_clusters, n_restarts)
    mean_shape = F.array(*(F.avg(F.col("shape")[day]) for day in range(SHAPE_DAYS)))
    summary = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("series"), mean_shape.alias("mean_shape")
    )
    centroids = storage.save(summary, f"{output_dir}/clusters")
    squared_diffs = "zip_with(shape, mean_shape, (own, mean) -> pow(own - mean, 2))"
    # Broadcast the centroids, which have only one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster_no").selectExpr(
        *SERIES_KEY,
        "start_date",
        "shape[0] AS first_day_share",
        "cluster_no",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )


def _assign_clusters(shapes: DataFrame, n_clusters: int, n_restarts: int) -> DataFrame:
    """Add `cluster_no` from the lowest-cost restart, as one run can reach a poor local optimum."""
    # Spark's k-means fails with fewer than two distinct points.
    if not shapes.selectExpr("min(shape) < max(shape)").first()[0]:
        return storage.materialize(shapes.withColumn("cluster_no", F.lit(0)))
    points = shapes.withColumn("features", array_to_vector("shape"))
    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=100, predictionCol="cluster_no")
        for seed in range(n_restarts)
    ]
    models = storage.run_concurrently(
        shapes.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)
