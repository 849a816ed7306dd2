"""Fleet utilisation analytics: net flow, concurrent trips, wait times, pooling and minimum fleet size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.feeds import ROUTE_COLUMNS
from triplake.functions import clock
from triplake.functions.trips import trip_date
from triplake.operators.lookup import with_zone
from triplake.operators.quantiles import nearest_rank_percentile, build_ranked_histogram
from triplake.operators.ranking import group_total
from triplake.operators.timelines import count_neighbours, hourly_overlap, max_matching

# Raw (request flag, match flag) columns for each service an app rider can request.
SERVICE_FLAGS = {
    "shared": ("shared_request_flag", "shared_match_flag"),
    "wheelchair": ("wav_request_flag", "wav_match_flag"),
}


def _explode_trip_events(trips: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode each trip into pickup and dropoff events with `is_dropoff`, `location_id` and `second`."""
    events = F.stack(
        F.lit(2),
        *(F.lit(False), "pickup_location_id", clock.epoch_second("pickup_datetime")),
        *(F.lit(True), "dropoff_location_id", clock.epoch_second("dropoff_datetime")),
    )
    return trips.select(
        *extra_columns, events.alias("is_dropoff", "location_id", "second")
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute hourly net inflow (dropoffs minus pickups) per zone, with a running total since midnight."""
    daily_window = Window.partitionBy(
        "location_id", F.floor(F.col("hour") / 24)
    ).orderBy("hour")
    return (
        _explode_trip_events(trips)
        .groupBy("location_id", F.floor(F.col("second") / clock.HOUR).alias("hour"))
        .agg(
            F.count_if(~F.col("is_dropoff")).alias("pickups"),
            F.count_if("is_dropoff").alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
        .select(
            "location_id",
            clock.from_epoch_hour("hour").alias("hour_start"),
            "pickups",
            "dropoffs",
            "net_inflow",
            F.sum("net_inflow").over(daily_window).alias("net_inflow_today"),
        )
    )


def count_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Compute active trips, occupied seconds and peak concurrency per provider and clock hour."""
    start = clock.epoch_second("pickup_datetime")
    end = clock.epoch_second("dropoff_datetime")
    return hourly_overlap(trips, ["provider"], start, end).select(
        "provider",
        clock.from_epoch_hour("hour").alias("hour_start"),
        F.col("active").alias("active_trips"),
        F.col("seconds").alias("occupied_seconds"),
        F.col("peak").alias("peak_concurrent"),
    )


def compute_wait_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 wait time by provider, pickup borough and hour.

    Requires a `request_datetime` column. The wait time is unknown if it is null or later than the pickup.
    """
    trips_with_borough = with_zone(
        trips, zones, "pickup_location_id", borough="borough"
    )
    return _compute_wait_stats(
        trips_with_borough, ["provider", "borough", "pickup_hour"]
    )


def compute_service_levels(trips: DataFrame) -> DataFrame:
    """Compute fulfilment rates and wait times for shared and wheelchair-accessible ride requests.

    Returns one row per provider, `service` and `was_provided`. Trips that request neither service form
    the 'standard' baseline, and trips that request both count towards each. Requires
    `request_datetime` and the columns in `SERVICE_FLAGS`.
    """
    is_standard = " AND ".join(
        f"NOT {requested} <=> 'Y'" for requested, _ in SERVICE_FLAGS.values()
    )
    services = [f"'standard', {is_standard}, true"]
    services += [
        f"'{name}', {requested} <=> 'Y', {matched} <=> 'Y'"
        for name, (requested, matched) in SERVICE_FLAGS.items()
    ]
    requests = trips.selectExpr(
        "*",
        f"stack({len(services)}, {', '.join(services)}) AS (service, asked, was_provided)",
    )
    wait_stats = _compute_wait_stats(
        requests.filter("asked"), ["provider", "service", "was_provided"]
    )
    return wait_stats.withColumn(
        "share_of_requests",
        F.col("rides") / group_total("rides", "provider", "service"),
    )


def _compute_wait_stats(trips: DataFrame, keys: list[str]) -> DataFrame:
    wait_seconds = clock.epoch_second("pickup_datetime") - clock.epoch_second(
        "request_datetime"
    )
    return (
        build_ranked_histogram(trips, keys, F.when(wait_seconds >= 0, wait_seconds))
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("rides"),
            F.max("known").alias("known_waits"),
            F.expr("try_divide(sum(double(value) * copies), max(known))").alias(
                "avg_wait_seconds"
            ),
            nearest_rank_percentile(50).alias("median_wait_seconds"),
            nearest_rank_percentile(90).alias("p90_wait_seconds"),
        )
    )


def count_poolable_trips(trips: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Count poolable trips and trip pairs per route: those with pickups within `max_gap_seconds` of each other."""
    return (
        count_neighbours(
            trips, ROUTE_COLUMNS, clock.epoch_second("pickup_datetime"), max_gap_seconds
        )
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("events").alias("rides"),
            F.expr("sum(IF(neighbours > 0, events, 0))").alias("poolable_rides"),
            F.expr("sum(events * neighbours) DIV 2").alias("partner_pairs"),
        )
        .withColumn("poolable_share", F.col("poolable_rides") / F.col("rides"))
    )


def compute_minimum_runs(trips: DataFrame, max_idle_seconds: int = 900) -> DataFrame:
    """Compute the minimum number of vehicle runs needed to cover all trips per provider and day.

    Chaining two trips saves one run, so the result is the trip count minus the size of a maximum matching
    of dropoffs to pickups. Vehicles are assumed to wait in their dropoff zone, so zones are matched independently.
    """
    group_keys = ["provider", "trip_date"]
    events = _explode_trip_events(trips, "provider", trip_date())
    return (
        max_matching(
            events,
            [*group_keys, "location_id"],
            "second",
            "is_dropoff",
            max_idle_seconds,
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("demands").alias("rides"),
            F.expr("sum(demands - matched)").alias("min_runs"),
        )
        .withColumn("rides_per_run", F.col("rides") / F.col("min_runs"))
    )
