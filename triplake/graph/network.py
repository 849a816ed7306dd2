"""Zone graph construction. Trips are scanned once and aggregated into route counts, which every iteration reuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rides_by_route(trips: DataFrame) -> DataFrame:
    """Count `rides` for each (`source`, `target`) zone pair, including same-zone trips."""
    endpoints = trips.selectExpr(
        "pickup_location_id AS source", "dropoff_location_id AS target"
    )
    return endpoints.groupBy("source", "target").agg(F.count("*").alias("rides"))


def build_edges(routes: DataFrame, both_ways: bool = False) -> DataFrame:
    """Convert routes to weighted edges between distinct zones, plus a zero-weight self-loop on every zone.

    The self-loops ensure that message passing reaches every zone, even one with no incoming trips.
    """
    edge_exprs = [
        "source, target, IF(source = target, 0L, rides)",
        "source, source, 0L",
        "target, target, 0L",
    ]
    if both_ways:
        edge_exprs.append("target, source, IF(source = target, 0L, rides)")
    return (
        routes.selectExpr(
            f"stack({len(edge_exprs)}, {', '.join(edge_exprs)}) AS (source, target, rides)"
        )
        .groupBy("source", "target")
        .agg(F.sum("rides").alias("rides"))
    )
