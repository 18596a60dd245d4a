"""K-means clustering of standardized series."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    get,
    lit,
    sqrt,
    zip_with,
)

from seriesmill.cluster import materialize, materialize_and_count
from seriesmill.functions.calendar import QUARTERS
from seriesmill.models.shapes import standardize_values, total
from seriesmill.operators.quarters import collect_complete_histories

# Iterate until at most this fraction of series is closer to another cluster's centroid.
MAX_UNCONVERGED_FRACTION = 0.05


def _distance_from(centroid: list[float] | None) -> Column:
    centroid_col = lit(centroid).cast("array<double>")
    return sqrt(total(zip_with("shape", centroid_col, lambda x, y: (x - y) ** 2)))


def cluster_shapes(
    series: DataFrame,
    first_year: int = 2013,
    last_year: int = 2018,
    num_clusters: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Assign each gap-free series a k-means ``cluster_id`` and its ``distance`` to the centroid."""
    shapes, series_count = materialize_and_count(
        standardize_values(collect_complete_histories(series, first_year, last_year))
    )
    if series_count:
        features = shapes.withColumn("features", array_to_vector(col("shape")))
        # Only the row solver handles fewer distinct vectors than clusters.
        k_means = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.02, solver="row")
        assignments = (
            k_means.setPredictionCol("cluster_id").fit(features).transform(features)
        )
    else:
        assignments = shapes.withColumn("cluster_id", lit(0))

    # The fitted centroids lag the final assignment by one iteration, so recompute them.
    quarters = range(len(QUARTERS) * (last_year - first_year + 1))
    mean_shape = array(*[avg(col("shape")[quarter]) for quarter in quarters])
    distance = get("distances", "cluster_id")
    min_distance = array_min("distances")
    while True:
        centroids = dict(assignments.groupBy("cluster_id").agg(mean_shape).collect())
        distances = array(
            *[_distance_from(centroids.get(i)) for i in range(num_clusters)]
        )
        assignments = assignments.withColumn("distances", distances)
        if (
            assignments.filter(distance > min_distance + 1e-9).count()
            <= MAX_UNCONVERGED_FRACTION * series_count
        ):
            return assignments.select(
                "series_id", "cluster_id", distance.alias("distance")
            )
        nearest_cluster = (
            (array_position("distances", min_distance) - 1)
            .cast("int")
            .alias("cluster_id")
        )
        assignments = materialize(
            assignments.select("series_id", "shape", nearest_cluster)
        )
