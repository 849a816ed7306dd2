"""Weighted PageRank of zones, computed by power iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.graph.network import build_edges, count_rides_by_route
from triplake.operators.lookup import materialise_lookup
from triplake.sources.scratch import checkpoint_and_measure, checkpoint_reliably

# Iterations per query plan. A higher value needs fewer checkpoints but increases planning time.
STEPS_PER_CHECKPOINT = 10


def pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each zone's `outgoing_rides`, `incoming_rides` and PageRank `score`. The scores sum to 1.

    A zone distributes its score in proportion to its trips to other zones, or uniformly across all
    zones if it has none (a dangling node). Iteration stops when the total absolute change in scores
    over a batch of iterations is below `tolerance`.
    """
    edges = checkpoint_reliably(build_edges(count_rides_by_route(trips)))
    zones = (
        edges.selectExpr(
            "stack(2, source, rides, 0L, target, 0L, rides) AS (source, outgoing, incoming)"
        )
        .groupBy("source")
        .agg(
            F.sum("outgoing").alias("outgoing_rides"),
            F.sum("incoming").alias("incoming_rides"),
        )
    )
    mass_aggs = {
        "mass": F.sum("mass"),
        "dead_end_mass": F.expr("sum(IF(outgoing_rides = 0, mass, 0D))"),
    }
    zones, metrics = checkpoint_and_measure(
        zones.withColumn("mass", F.lit(1.0)), count=F.count("*"), **mass_aggs
    )
    zone_count = metrics["count"]
    transition_probs = materialise_lookup(
        edges.join(zones, "source").selectExpr(
            "source", "target", "rides / greatest(outgoing_rides, 1) AS share"
        )
    )

    converged = zone_count == 0
    while not converged:
        # The teleport and dangling-node term is held constant within a batch. This only scales the
        # solution, which is renormalised here at the start of the next batch.
        base_mass = (
            1 - damping + damping * metrics["dead_end_mass"] / metrics["mass"]
        ) / zone_count
        zones = zones.withColumn("previous", F.col("mass") / metrics["mass"]).drop(
            "mass"
        )
        updated_mass = (base_mass + damping * F.expr("sum(mass * share)")).alias("mass")
        ranks = zones.selectExpr("source", "previous AS mass")
        for _ in range(STEPS_PER_CHECKPOINT):
            ranks = (
                ranks.join(transition_probs, "source")
                .groupBy(F.expr("target AS source"))
                .agg(updated_mass)
            )
        zones, metrics = checkpoint_and_measure(
            ranks.join(zones, "source"),
            change=F.expr("sum(abs(mass - previous))"),
            **mass_aggs
        )
        converged = metrics["change"] < tolerance

    score = F.col("mass") / F.lit(metrics["mass"])
    return zones.select(
        F.col("source").alias("location_id"),
        "outgoing_rides",
        "incoming_rides",
        score.alias("score"),
    )
