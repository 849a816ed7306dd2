"""All-pairs shortest paths between zones, weighted by travel time on observed routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.feeds import ROUTE_COLUMNS
from triplake.functions.trips import duration_seconds
from triplake.operators.lookup import broadcast_if_small
from triplake.operators.quantiles import nearest_rank_percentile, build_ranked_histogram
from triplake.sources.scratch import checkpoint_and_measure

# Path cost is packed into one integer: the leg count in the low LEG_BITS bits and the seconds above them. The
# minimum cost is then the fastest path, with ties broken by fewest legs, and a plain hash aggregation can find it.
LEG_BITS = 20


def compute_median_leg_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the median `seconds` between distinct `source` and `target` zones with at least `min_trips` trips."""
    interzone_trips = trips.filter("pickup_location_id != dropoff_location_id")
    return (
        build_ranked_histogram(interzone_trips, ROUTE_COLUMNS, duration_seconds())
        .filter(F.col("known") >= min_trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(nearest_rank_percentile(50))
        .toDF("source", "target", "seconds")
    )


def find_fastest_paths(legs: DataFrame) -> DataFrame:
    """Return the fastest time, its minimum leg count and the direct time for each reachable pair of distinct zones.

    Runs Bellman-Ford from all zones at once. Each iteration extends only the paths improved by the
    previous one, and the loop runs until no path improves, so there is no limit on path length.
    """
    weighted_legs = legs.selectExpr("*", f"shiftleft(seconds, {LEG_BITS}) + 1 AS cost")
    legs, metrics = checkpoint_and_measure(weighted_legs, count=F.count("*"))
    next_legs = broadcast_if_small(
        legs.selectExpr("source AS via", "target", "cost AS leg_cost"), metrics["count"]
    )
    parallelism = legs.sparkSession.sparkContext.defaultParallelism

    paths = legs.selectExpr("source", "target", "cost", "true AS improved")
    while True:
        # A small frontier fans out into many candidates, so repartition by core count rather than data size.
        frontier = (
            paths.filter("improved")
            .withColumnRenamed("target", "via")
            .repartition(parallelism, "source")
        )
        candidate_paths = (
            frontier.join(next_legs, "via")
            .filter("source != target")
            .selectExpr(
                "source", "target", "cost + leg_cost AS cost", "NULL AS known_cost"
            )
        )
        best_paths = (
            paths.selectExpr("source", "target", "cost", "cost AS known_cost")
            .unionByName(candidate_paths)
            .groupBy("source", "target")
            .agg(
                F.min("cost").alias("cost"),
                F.expr("NOT min(cost) <=> min(known_cost)").alias("improved"),
            )
        )
        paths, metrics = checkpoint_and_measure(
            best_paths, improved=F.count_if("improved")
        )
        if not metrics["improved"]:
            break

    return paths.join(legs.drop("cost"), ["source", "target"], "left").selectExpr(
        "source AS from_location_id",
        "target AS to_location_id",
        f"shiftright(cost, {LEG_BITS}) AS fastest_seconds",
        f"int(cost % {2**LEG_BITS}) AS legs",
        "seconds AS direct_seconds",
    )
