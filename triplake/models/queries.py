"""Entry points that train and score models on a data directory. Each writes to a new scratch lake on shared storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from triplake.feeds import APP
from triplake.models import (
    anomalies,
    demand_forecast,
    destinations,
    duration,
    tipping,
    zone_types,
)
from triplake.sources.dataset import read_table, read_trips
from triplake.sources.lake import Lake

TRAINING_CUTOFF = date(2024, 2, 15)
FORECAST_START = date(2024, 2, 23)


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on trips before `cutoff` and return actual and predicted durations for the rest."""
    return duration.backtest(Lake.scratch(spark), read_trips(spark, data_dir), cutoff)


def tip_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on app trips before `cutoff` and return tip probabilities for the rest."""
    trips = read_trips(spark, data_dir, [APP])
    zones = read_table(spark, data_dir, "zones")
    return tipping.backtest(Lake.scratch(spark), trips, zones, cutoff)


def dropoff_zone_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on trips before `cutoff` and return the top three predicted destinations for the rest."""
    return destinations.backtest(
        Lake.scratch(spark), read_trips(spark, data_dir), cutoff
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast, actual and previous-week pickups per zone and hour for the week from `start`."""
    return demand_forecast.backtest(
        Lake.scratch(spark), read_trips(spark, data_dir), start
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones into four types by their daily demand profile."""
    return zone_types.cluster_zones(Lake.scratch(spark), read_trips(spark, data_dir))


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip with an anomaly score for its distance, duration and fare, and the main cause."""
    lake = Lake.scratch(spark)
    trips = read_trips(spark, data_dir)
    anomalies.train(lake, trips)
    return anomalies.score(lake, trips)
