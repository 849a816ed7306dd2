"""Cluster zones by daily demand profile into types such as commuter, business or nightlife."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.concurrency import map_concurrently
from triplake.models.backtesting import model_table
from triplake.sources.lake import Lake
from triplake.sources.scratch import checkpoint_reliably

MODEL = "zone_types"
ZONE = "pickup_location_id"

# k-means only finds a local optimum, so keep the best of several restarts.
NUM_RESTARTS = 4
MAX_RESTARTS = 40
MAX_ITERATIONS = 1_000


def build_daily_profiles(trips: DataFrame, min_rides: int) -> DataFrame:
    """Return the `profile` (share of rides in each of the 24 hours) of every zone with at least `min_rides` rides."""
    profile_expr = "transform(sequence(0, 23), hour -> coalesce(try_element_at(hours, hour), 0) / rides)"
    return (
        trips.groupBy(ZONE, "pickup_hour")
        .count()
        .groupBy(ZONE)
        .agg(
            F.sum("count").alias("rides"),
            F.map_from_entries(F.collect_list(F.struct("pickup_hour", "count"))).alias(
                "hours"
            ),
        )
        .filter(F.col("rides") >= min_rides)
        .selectExpr(ZONE, "rides", f"{profile_expr} AS profile")
    )


def cluster_zones(
    lake: Lake, trips: DataFrame, num_clusters: int = 4, min_rides: int = 20
) -> DataFrame:
    """Return each zone's `cluster_id` (the lowest zone ID in its cluster) and its distance to the centroid.

    There are `num_clusters` clusters, or one per distinct profile if that is fewer. The centroids (each
    cluster's mean daily profile) are stored in the model's `centres` table.
    """
    profiles = checkpoint_reliably(
        build_daily_profiles(trips, min_rides).sortWithinPartitions(ZONE)
    )
    if profiles.select("profile").distinct().count() <= num_clusters:
        labelled = profiles.withColumn("cluster", F.to_json("profile"))
    else:
        features = profiles.withColumn("features", array_to_vector(F.col("profile")))
        labelled = _fit_best_kmeans(features, num_clusters).transform(features)

    mean_profile_expr = ", ".join(f"avg(profile[{hour}])" for hour in range(24))
    centroids = checkpoint_reliably(
        labelled.groupBy("cluster").agg(
            F.min(ZONE).alias("cluster_id"),
            F.count("*").alias("zones"),
            F.expr(f"array({mean_profile_expr}) AS centre"),
        )
    )
    model_table(lake, MODEL, "centres").overwrite(
        centroids.selectExpr(
            "cluster_id", "zones", "posexplode(centre) AS (pickup_hour, share_of_day)"
        )
    )
    distance_expr = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x))"
    with_centroids = labelled.join(centroids, "cluster")
    return with_centroids.selectExpr(
        ZONE, "rides", "cluster_id", f"{distance_expr} AS distance_to_centre"
    )


def _fit_best_kmeans(features: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost model with no empty clusters. Each restart runs until the assignments converge."""

    def fit(seed: int) -> KMeansModel | None:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=1e-12,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster",
        ).fit(features)
        return model if min(model.summary.clusterSizes) > 0 else None

    for first_seed in range(0, MAX_RESTARTS, NUM_RESTARTS):
        models = map_concurrently(
            features.sparkSession, fit, range(first_seed, first_seed + NUM_RESTARTS)
        )
        valid_models = [model for model in models if model is not None]
        if valid_models:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty clusters in {MAX_RESTARTS} starts"
    )
