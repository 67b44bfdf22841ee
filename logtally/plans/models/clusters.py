"""K-means clustering of hosts by their hourly traffic profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from logtally.functions.measures import request_count
from logtally.session import map_concurrently
from logtally.workspace import materialized

_HOURS = range(24)


def compute_hourly_profiles(traffic: DataFrame, min_requests: int) -> DataFrame:
    """Compute each host's ``profile``: the fraction of its requests in each hour of the day."""
    fractions = [count_if(col("hour") == hour) / count("*") for hour in _HOURS]
    return (
        traffic.groupBy("host")
        .agg(request_count(), array(*fractions).alias("profile"))
        .filter(col("request_count") >= min_requests)
    )


def cluster_host_profiles(
    traffic: DataFrame,
    num_clusters: int = 3,
    min_requests: int = 50,
    num_restarts: int = 4,
) -> DataFrame:
    """Assign each host a k-means ``cluster``, with its profile's ``distance`` to the centroid.

    Clusters are numbered from 0 in order of their minimum host name, so the IDs do not depend
    on the random initialisation.
    """
    profiles = materialized(compute_hourly_profiles(traffic, min_requests))
    centroids = _fit_best_centroids(profiles, num_clusters, num_restarts)
    min_hosts = (
        profiles.groupBy(_find_nearest_centroid(centroids)["cluster"])
        .agg(F.min("host"))
        .collect()
    )
    nearest = _find_nearest_centroid(
        [
            centroids[cluster_id]
            for cluster_id, _ in sorted(min_hosts, key=lambda row: row[1])
        ]
    )
    return profiles.withColumn("nearest", nearest).select(
        "host", "request_count", "nearest.cluster", "nearest.distance"
    )


def _fit_best_centroids(
    profiles: DataFrame, num_clusters: int, num_restarts: int
) -> list[list[float]]:
    """Run k-means to convergence with several seeds and return the lowest-cost centroids."""
    distinct_profiles = profiles.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        return [row.profile for row in distinct_profiles]
    features = profiles.select(array_to_vector("profile").alias("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, initSteps=3, maxIter=500, tol=1e-9
        ).fit(features)

    models = map_concurrently(profiles.sparkSession, fit, range(num_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the ``distance`` from ``profile`` to the nearest centroid and its ``cluster`` ID."""

    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), cluster_id.alias("cluster"))

    centroid_array = array(*map(lit, centroids)).cast("array<array<double>>")
    return array_min(transform(centroid_array, build_candidate))
