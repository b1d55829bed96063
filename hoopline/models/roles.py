"""Clustering players into roles by their per-game profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.features.players import PROFILE_STATISTICS, build_standardized_profiles

NUM_ROLES = 5
MAX_INIT_ATTEMPTS = 10


def _assign_clusters(players: DataFrame, num_roles: int, seed: int) -> DataFrame:
    """Add ``cluster_id``, retrying with a new seed and more init steps if any cluster is empty."""
    num_clusters = players.select("profile").distinct().limit(num_roles).count()
    if num_clusters < 2:
        return players.withColumn("cluster_id", F.lit(0))
    features_df = players.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=num_clusters, predictionCol="cluster_id", maxIter=100, tol=0.005)
    for attempt in range(MAX_INIT_ATTEMPTS):
        model = (
            kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(features_df)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df)
    raise RuntimeError(
        f"{MAX_INIT_ATTEMPTS} starts all left one of {num_clusters} roles without a player"
    )


def cluster_player_roles(
    player_box: DataFrame, num_roles: int = NUM_ROLES, seed: int = 42
) -> DataFrame:
    """Return each qualifying player's k-means ``cluster_id`` and ``distance`` to its centroid."""
    clustered = _assign_clusters(
        build_standardized_profiles(player_box), num_roles, seed
    )
    centroid_expr = F.array(
        *[F.avg(F.col("profile")[dim]) for dim in range(len(PROFILE_STATISTICS))]
    )
    centroids = F.broadcast(
        clustered.groupBy("cluster_id").agg(centroid_expr.alias("mean"))
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster_id").select(
        "player_id", "games", "cluster_id", distance.alias("distance")
    )
