"""Route volume and travel time analytics.

Trips are aggregated by route before any ranking or zone lookup, so hot routes don't skew those steps.
No single task holds all routes for a provider or month, since zone ID cardinality is unbounded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.feeds import PROVIDERS, ROUTE_COLUMNS
from triplake.functions.trips import route_sort_order, trip_month
from triplake.operators.lookup import with_zone
from triplake.operators.quantiles import interpolated_quantile, build_ranked_histogram
from triplake.operators.ranking import group_total, rank_selected_rows, top_n_per_group
from triplake.operators.totals import roll_up_totals, as_totals
from triplake.sources.scratch import checkpoint_reliably


def top_routes_per_provider(
    trips: DataFrame, zones: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each provider's top routes by ride count, with zone names and cumulative ride share."""
    routes = checkpoint_reliably(
        roll_up_totals(as_totals(trips), ["provider", *ROUTE_COLUMNS]).select(
            "provider", *ROUTE_COLUMNS, "rides", "fares"
        )
    )
    top_routes = (
        top_n_per_group(routes, ["provider"], route_sort_order(), top_n, "route_rank")
        .withColumn(
            "rides_so_far",
            F.sum("rides").over(Window.partitionBy("provider").orderBy("route_rank")),
        )
        .join(
            routes.groupBy("provider").agg(F.sum("rides").alias("provider_rides")),
            "provider",
        )
    )
    enriched_routes = with_zone(
        top_routes, zones, "pickup_location_id", pickup_zone_name="zone_name"
    )
    return with_zone(
        enriched_routes, zones, "dropoff_location_id", dropoff_zone_name="zone_name"
    ).selectExpr(
        "provider",
        "route_rank",
        *ROUTE_COLUMNS,
        "pickup_zone_name",
        "dropoff_zone_name",
        "rides",
        "fares / rides AS avg_fare",
        "rides_so_far / provider_rides AS cumulative_share",
    )


def compute_airport_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate airport trips by airport, direction, origin or destination borough, and provider.

    A trip between two airports counts once for each of them.
    """
    directions = roll_up_totals(
        as_totals(trips), ["provider", *ROUTE_COLUMNS]
    ).selectExpr(
        "*",
        "stack(2, 'from', pickup_location_id, dropoff_location_id, 'to', dropoff_location_id, pickup_location_id)"
        " AS (direction, airport_location_id, other_location_id)",
    )
    airports = zones.filter("service_zone = 'airport'").selectExpr(
        "locationid AS airport_location_id"
    )
    airport_routes = directions.join(airports, "airport_location_id", "left_semi")
    keys = ["airport_location_id", "direction", "other_borough", "provider"]
    return roll_up_totals(
        with_zone(airport_routes, zones, "other_location_id", other_borough="borough"),
        keys,
    ).selectExpr(
        *keys,
        "rides",
        "fares / rides AS avg_fare",
        "miles / rides AS avg_distance",
        "minutes / rides AS avg_duration_min",
    )


def compute_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rides between each pair of boroughs, with columns for each provider and the reverse flow.

    Zones that are missing from the lookup table or have no borough are grouped under a null borough.
    """
    routes = roll_up_totals(as_totals(trips), ["provider", *ROUTE_COLUMNS])
    routes = with_zone(routes, zones, "pickup_location_id", pickup_borough="borough")
    routes = with_zone(routes, zones, "dropoff_location_id", dropoff_borough="borough")
    flows = routes.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("rides").alias("rides"),
        *[
            F.expr(f"sum(IF(provider = '{name}', rides, 0))").alias(f"{name}_rides")
            for name in PROVIDERS
        ],
    )
    rides = F.col("rides")
    pair_total = group_total(
        rides, F.sort_array(F.array("pickup_borough", "dropoff_borough"))
    )
    return flows.withColumns(
        {
            "reverse_rides": F.when(
                F.expr("pickup_borough <=> dropoff_borough"), rides
            ).otherwise(pair_total - rides),
            "origin_share": rides / group_total(rides, "pickup_borough"),
        }
    )


def compute_time_reliability(trips: DataFrame) -> DataFrame:
    """Compute the exact median and p95 duration in minutes, and their ratio, per route and hour of day."""
    keys = [*ROUTE_COLUMNS, "pickup_hour"]
    return (
        build_ranked_histogram(trips, keys, F.col("trip_duration_minutes"))
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("rides"),
            interpolated_quantile(0.5).alias("median_minutes"),
            interpolated_quantile(0.95).alias("p95_minutes"),
        )
        .withColumn("planning_index", F.col("p95_minutes") / F.col("median_minutes"))
    )


def compute_rank_changes(trips: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each month's top routes with their previous calendar month's rides and rank, even if outside `top_n`."""
    keys = ["trip_month", *ROUTE_COLUMNS]
    routes = checkpoint_reliably(
        trips.groupBy(trip_month(), *ROUTE_COLUMNS).agg(F.count("*").alias("rides"))
    )
    top_routes = top_n_per_group(
        routes, ["trip_month"], route_sort_order(), top_n, "route_rank"
    )

    lagged_routes = routes.withColumn("trip_month", F.add_months("trip_month", 1))
    sort_key = F.struct((-F.col("rides")).alias("minus_rides"), *ROUTE_COLUMNS)
    previous_ranks = rank_selected_rows(
        lagged_routes,
        lagged_routes.join(top_routes, keys, "semi"),
        ["trip_month"],
        sort_key,
        top_n,
    )
    return top_routes.join(
        previous_ranks.select("trip_month", "sort_key.*", "rank"), keys, "left"
    ).selectExpr(
        "trip_month",
        "bigint(route_rank) AS route_rank",
        *ROUTE_COLUMNS,
        "rides",
        "coalesce(-minus_rides, 0) AS previous_rides",
        "rank AS previous_rank",
        "rank - route_rank AS rank_gain",
    )
