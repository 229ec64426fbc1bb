"""Cluster visitors by their favourite, cart and purchase behavior."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
)

from tallyhouse.scratch import ScratchSpace, materialize

# A single k-means initialization often wastes clusters on a few outliers.
KMEANS_NUM_INITS = 3

_BEHAVIORS = ("fav", "cart", "buy")


def segment_visitors(
    events: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each visitor's favourite, cart and purchase shares and their k-means ``segment``.

    Segments are numbered in ascending order of centroid engagement.
    """
    feature_cols = [f"{behavior}_share" for behavior in _BEHAVIORS]
    share_exprs = (
        count_if(col("behavior") == behavior) / count("*") for behavior in _BEHAVIORS
    )
    visitors = (
        events.filter(col("user_id").isNotNull()).groupBy("user_id").agg(*share_exprs)
    )
    visitors = materialize(visitors.toDF("user_id", *feature_cols), "visitor-shares")
    if visitors.isEmpty():
        return visitors.withColumn("segment", lit(0))

    squared_distances = array(
        *(
            sum((col(name) - value) ** 2 for name, value in zip(feature_cols, centroid))
            for centroid in sorted(
                _fit_centroids(visitors.select(*feature_cols), num_segments, seed),
                key=sum,
            )
        )
    )
    nearest_index = array_position(squared_distances, array_min(squared_distances)) - 1
    return visitors.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Fit k-means on count-weighted distinct points and return the lowest-cost run's centroids."""
    features = array_to_vector(array(*points.columns)).alias("features")
    point_counts = points.groupBy(*points.columns).count().orderBy(*points.columns)
    kmeans = KMeans(k=num_clusters, weightCol="count", solver="row")
    with ScratchSpace(points.sparkSession, "segments") as scratch:
        training_df = scratch.save(point_counts.select(features, "count"))
        models = (
            kmeans.setSeed(seed + i).fit(training_df) for i in range(KMEANS_NUM_INITS)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
