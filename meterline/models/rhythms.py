"""Zone clustering by hourly pickup profile, e.g. into commuter, office and nightlife areas."""

from functools import partial
from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from meterline.functions.trips import is_known_zone
from meterline.workspace import run_concurrently, snapshot

_ZONE_COLUMN = "pickup_location_id"
_KMEANS_RUNS = 3
_MAX_ITERATIONS = 1000


def build_hourly_profiles(trips: DataFrame, min_pickups: int = 50) -> DataFrame:
    """Return ``pickups`` and ``profile`` (24 hourly shares) per zone with at least ``min_pickups``."""
    shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in range(24)
    )
    return (
        trips.filter(is_known_zone(_ZONE_COLUMN))
        .groupBy(_ZONE_COLUMN, expr("hour(pickup_datetime) AS hour"))
        .count()
        .groupBy(_ZONE_COLUMN)
        .agg(expr("sum(count) AS pickups"), expr(f"array({shares_sql}) AS profile"))
        .filter(f"pickups >= {min_pickups:d}")
    )


def cluster_hourly_profiles(
    trips: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster the zones' hourly profiles with k-means.

    ``cluster`` is numbered from 0, ordered by each cluster's minimum zone id.
    ``squared_distance`` is measured from the zone's profile to its cluster centroid.
    """
    profiles_df = snapshot(
        build_hourly_profiles(trips).sortWithinPartitions(_ZONE_COLUMN)
    ).frame
    k = profiles_df.select("profile").distinct().limit(num_clusters).count()
    if k > 1:
        features_df = profiles_df.withColumn("features", array_to_vector("profile"))
        predictions_df = _fit_best_kmeans(features_df, k, seed).transform(features_df)
    else:
        predictions_df = profiles_df.withColumn("prediction", lit(0))
    cluster_window = "OVER (PARTITION BY prediction)"
    squared_diffs = (
        f"pow(profile[{hour}] - avg(profile[{hour}]) {cluster_window}, 2)"
        for hour in range(24)
    )
    return (
        predictions_df.withColumn("squared_distance", expr(" + ".join(squared_diffs)))
        .withColumn("first_zone", expr(f"min({_ZONE_COLUMN}) {cluster_window}"))
        .withColumn("cluster", expr("dense_rank() OVER (ORDER BY first_zone) - 1"))
        .select(_ZONE_COLUMN, "pickups", "cluster", "squared_distance")
    )


def _fit_best_kmeans(features_df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model of several converged runs, excluding any with an empty cluster."""
    seeds, valid_models, init_steps, max_iter = count(seed), [], 2, _MAX_ITERATIONS
    while not valid_models:
        estimators = [
            KMeans(
                k=k, seed=next(seeds), initSteps=init_steps, tol=1e-12, maxIter=max_iter
            )
            for _ in range(_KMEANS_RUNS)
        ]
        models = run_concurrently(
            features_df.sparkSession,
            [partial(kmeans.fit, features_df) for kmeans in estimators],
        )
        valid_models = [
            model
            for model in models
            if model.summary.numIter < max_iter
            and sum(map(bool, model.summary.clusterSizes)) == k
        ]
        init_steps, max_iter = init_steps + k, 2 * max_iter
    return min(valid_models, key=lambda model: model.summary.trainingCost)
