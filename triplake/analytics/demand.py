"""Ride demand by time, zone and provider.

Trips are always aggregated first. Shares, ranks and running totals are then computed over the aggregates,
whose cardinality depends on the date range and number of zones rather than on trip volume.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import clock
from triplake.functions.trips import is_metered, trip_date
from triplake.operators.cleaning import union_all
from triplake.operators.lookup import with_zone
from triplake.operators.ranking import group_total, top_n_per_group

BASELINE_WEEKS = 4


def _aggregate_by_provider_day(trips_df: DataFrame) -> DataFrame:
    return trips_df.groupBy("provider", trip_date()).agg(
        F.count("*").alias("rides"), F.sum("fare_amount").alias("revenue")
    )


def compute_market_share(trips_df: DataFrame) -> DataFrame:
    """Compute each provider's daily percentage share of all rides, app rides and revenue."""

    def percent_of_daily_total(value: Column) -> Column:
        return 100 * value / group_total(value, "trip_date")

    return _aggregate_by_provider_day(trips_df).select(
        "trip_date",
        "provider",
        "rides",
        percent_of_daily_total(F.col("rides")).alias("ride_share_pct"),
        percent_of_daily_total(F.when(~is_metered(), F.col("rides"))).alias(
            "app_share_pct"
        ),
        percent_of_daily_total(F.col("revenue")).alias("revenue_share_pct"),
    )


def compute_daily_trend(trips_df: DataFrame) -> DataFrame:
    """Compute each provider's daily rides, seven-day moving average, week-over-week ratio and month-to-date revenue.

    The window frames span calendar days, so a day without trips counts as 0 instead of being skipped.
    """
    daily_window = Window.partitionBy("provider").orderBy(F.unix_date("trip_date"))
    month_to_date_window = Window.partitionBy(
        "provider", F.trunc("trip_date", "month")
    ).orderBy("trip_date")
    rides_week_before = F.sum("rides").over(daily_window.rangeBetween(-7, -7))
    return _aggregate_by_provider_day(trips_df).select(
        "provider",
        "trip_date",
        "rides",
        (F.sum("rides").over(daily_window.rangeBetween(-6, 0)) / 7).alias(
            "rides_7d_avg"
        ),
        F.coalesce(rides_week_before, F.lit(0)).alias("rides_week_before"),
        (F.col("rides") / rides_week_before).alias("week_ratio"),
        F.sum("revenue").over(month_to_date_window).alias("revenue_month_to_date"),
    )


def find_peak_hours(
    trips_df: DataFrame, zones_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each pickup zone's `top_n` busiest hours for weekdays and weekends, breaking ties by earliest hour."""
    day_type = F.when(clock.is_weekend("pickup_day_of_week"), "weekend").otherwise(
        "weekday"
    )
    group_keys = ["pickup_location_id", "day_type"]
    hourly_df = (
        trips_df.groupBy(
            "pickup_location_id", day_type.alias("day_type"), "pickup_hour"
        )
        .agg(F.count("*").alias("rides"))
        .withColumn("share_of_day", F.col("rides") / group_total("rides", *group_keys))
    )
    peaks_df = top_n_per_group(
        hourly_df, group_keys, [F.desc("rides"), "pickup_hour"], top_n, "peak_rank"
    )
    enriched_df = with_zone(
        peaks_df, zones_df, "pickup_location_id", zone_name="zone_name"
    )
    return enriched_df.select(
        *group_keys, "peak_rank", "zone_name", "pickup_hour", "rides", "share_of_day"
    )


def first_file_month(raw_dfs: Iterable[DataFrame]) -> Column:
    """Return the feeds' earliest `file_month` as a scalar subquery. Pickup times are too dirty to give a start date."""
    return (
        union_all(raw_df.select("file_month") for raw_df in raw_dfs)
        .select(F.min("file_month"))
        .scalar()
    )


def detect_spikes(
    trips_df: DataFrame,
    history_start: Column,
    min_score: float = 3.0,
    min_ratio: float = 2.0,
) -> DataFrame:
    """Find hours in which a zone's pickups far exceed its mean for that hour of the week over the previous four weeks.

    The score is the excess over that baseline in Poisson standard deviations. An hour is evaluated only if
    its four-week lookback window starts on or after the date `history_start`.
    """
    hourly_df = trips_df.groupBy(
        "pickup_location_id", clock.epoch_hour("pickup_datetime").alias("hour")
    ).agg(F.count("*").alias("pickups"))
    lookback_hours = BASELINE_WEEKS * clock.HOURS_PER_WEEK
    baseline_window = (
        Window.partitionBy("pickup_location_id", F.pmod("hour", clock.HOURS_PER_WEEK))
        .orderBy("hour")
        .rangeBetween(-lookback_hours, -1)
    )
    return (
        hourly_df.withColumn(
            "baseline",
            F.coalesce(F.sum("pickups").over(baseline_window), F.lit(0))
            / BASELINE_WEEKS,
        )
        .withColumn("score", F.expr("(pickups - baseline) / sqrt(baseline + 1)"))
        .filter(F.col("hour") >= F.unix_date(history_start) * 24 + lookback_hours)
        .filter(
            (F.col("score") >= min_score)
            & (F.col("pickups") >= min_ratio * F.col("baseline"))
        )
        .select(
            "pickup_location_id",
            clock.from_epoch_hour("hour").alias("hour_start"),
            "pickups",
            "baseline",
            "score",
        )
    )
