"""Modularity-based community detection for service areas: groups of zones within which most trips stay."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.graph.network import build_edges, count_rides_by_route
from triplake.operators.lookup import with_zone
from triplake.operators.ranking import group_total
from triplake.sources.scratch import checkpoint_and_measure

# A zone moves only if the modularity gain exceeds this threshold.
MIN_GAIN = 1e-6


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each zone's current `community`, its `best` candidate, and the modularity `gain` if only that zone moves."""

    zones: DataFrame
    modularity: float | None
    top_gain: float | None
    top_zone: int | None


def detect_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's `linked_rides` and `community_id` (its community's minimum zone ID), and the `modularity`.

    Communities are initialised from boroughs. As in the local phase of the Louvain method, zones move to the
    neighbouring community with the highest modularity gain until no single move helps. Moves are applied
    simultaneously. If they cancel out, only the highest-gain moves are retried, and finally the single best
    move, which always improves modularity. Modularity therefore never decreases, and the result is deterministic.
    """
    interzone_routes = count_rides_by_route(trips).filter("source != target")
    edges, metrics = checkpoint_and_measure(
        build_edges(interzone_routes, both_ways=True), weight=F.sum("rides")
    )
    total_weight = float(metrics["weight"] or 1)

    degrees = edges.groupBy(F.col("source").alias("location_id")).agg(
        F.sum("rides").alias("linked_rides")
    )
    zone_boroughs = with_zone(degrees, zones, "location_id", borough="borough")
    assignment = _evaluate_communities(
        _with_group_aggregate(
            zone_boroughs, "borough", F.min("location_id").alias("community")
        ),
        edges,
        total_weight,
    )

    while (assignment.top_gain or 0) > MIN_GAIN:
        gain = F.col("gain")
        for should_move in (
            gain > MIN_GAIN,
            gain > assignment.top_gain / 2,
            F.col("location_id") == assignment.top_zone,
        ):
            new_community = F.when(should_move, F.col("best")).otherwise(
                F.col("community")
            )
            candidate = _evaluate_communities(
                assignment.zones.withColumn("community", new_community),
                edges,
                total_weight,
            )
            if candidate.modularity > assignment.modularity + MIN_GAIN / 2:
                break
        assignment = candidate

    labelled_zones = _with_group_aggregate(
        assignment.zones, "community", F.min("location_id").alias("community_id")
    )
    modularity = F.lit(assignment.modularity).cast("double").alias("modularity")
    return labelled_zones.select(
        "location_id", "linked_rides", "community_id", modularity
    )


def _with_group_aggregate(
    zones: DataFrame, group_col: str, agg_expr: Column
) -> DataFrame:
    """Join a per-group aggregate onto each zone. A window would skew on large groups, such as all unlisted zones."""
    group_aggregates = zones.groupBy(F.col(group_col).alias("group")).agg(agg_expr)
    return zones.join(
        group_aggregates, F.col(group_col).eqNullSafe(F.col("group"))
    ).drop("group")


def _evaluate_communities(
    members: DataFrame, edges: DataFrame, total_weight: float
) -> _CommunityAssignment:
    """Compute an assignment's modularity and each zone's best move. `total_weight` is the sum of all zones' rides.

    The `pull` column is the ride count between a zone and a community minus the count expected by chance.
    """
    members = _with_group_aggregate(
        members,
        "community",
        (F.sum("linked_rides") / total_weight).alias("community_share"),
    )
    targets = members.select(
        F.col("location_id").alias("target"), "community", "community_share"
    )
    candidates = (
        edges.join(targets, "target")
        .groupBy("source", "community", "community_share")
        .agg(
            F.sum("rides").alias("rides"),
            F.expr("bool_or(source = target)").alias("is_own"),
        )
        .withColumn("linked_rides", group_total("rides", "source"))
        .withColumn("excess", F.expr("rides - linked_rides * community_share"))
        .withColumn(
            "pull",
            F.col("excess")
            + F.expr("IF(is_own, pow(linked_rides, 2), 0D)") / total_weight,
        )
    )
    zones = candidates.groupBy(
        F.col("source").alias("location_id"), "linked_rides"
    ).agg(
        F.max_by("community", "is_own").alias("community"),
        F.expr("max_by(community, struct(pull, ~community))").alias("best"),
        (F.expr("2 * (max(pull) - max_by(pull, is_own))") / total_weight).alias("gain"),
        (F.max_by("excess", "is_own") / total_weight).alias("contribution"),
    )
    zones, metrics = checkpoint_and_measure(
        zones,
        modularity=F.sum("contribution"),
        top_gain=F.max("gain"),
        top_zone=F.expr("max_by(location_id, struct(gain, location_id))"),
    )
    return _CommunityAssignment(zones, **metrics)
