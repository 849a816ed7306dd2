"""Queries that replay a data directory month by month through a streaming job, into a scratch lake on shared storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triplake.feeds import APP, FEEDS, METERED, ROUTE_COLUMNS, Feed
from triplake.operators.cleaning import conform, union_all
from triplake.plans.gold import RIDES_PER_HOUR, ROLLUPS
from triplake.sources.dataset import file_months, read_feeds, read_table, rows_of_month
from triplake.sources.lake import Lake
from triplake.sources.landing import land_again
from triplake.streaming import gold, lateness, reversals, rollups, silver, spells
from triplake.streaming.replay import StreamJob, process_available_files, replay


def _replay_into_lake(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    keep: Sequence[str] = (),
) -> Lake:
    """Replay all months through the job and return the resulting lake. Only columns that streams read are landed."""
    lake = Lake.scratch(spark)
    projected_feeds = {
        feed: conform(raw_df, feed).select(*feed.needed_columns, *keep, "file_month")
        for feed, raw_df in read_feeds(spark, data_dir, feeds).items()
    }
    replay(lake, job, projected_feeds)
    return lake


def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean trips, each appended to silver exactly once as its file arrives."""
    return silver.read_silver_trips(
        _replay_into_lake(silver.silver_trips, spark, data_dir)
    )


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips without duplicates, even when a feed redelivers them weeks later."""
    return silver.read_distinct_trips(
        _replay_into_lake(silver.distinct_trips, spark, data_dir)
    )


def stream_rides_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly gold table, maintained by a stream that updates past hours for late-arriving trips."""
    return RIDES_PER_HOUR.read(
        _replay_into_lake(rollups.rides_per_hour, spark, data_dir)
    )


def stream_republished_files(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return the union of all four gold tables after `metered_restated` replaces files the stream has processed."""
    lake = _replay_into_lake(gold.gold_tables, spark, data_dir)
    restated_df = conform(read_table(spark, data_dir, "metered_restated"), METERED)
    months = file_months(restated_df)
    for _ in range(deliveries):
        for month in months:
            land_again(lake, METERED, month, rows_of_month(restated_df, month))
        process_available_files(lake, gold.gold_tables)
    rollup_dfs = [
        rollup.read(lake).selectExpr(
            f"'{rollup.name}' AS table_name",
            *rollup.keys,
            f"{rollup.rides_column} AS rides",
            "avg_fare",
        )
        for rollup in ROLLUPS
    ]
    return union_all(rollup_dfs, fill_missing=True).select(
        "table_name",
        "provider",
        "trip_date",
        "pickup_hour",
        "pickup_day_of_week",
        *ROUTE_COLUMNS,
        "rides",
        "avg_fare",
    )


def stream_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes for each date."""
    return rollups.read_daily_top_routes(
        _replay_into_lake(rollups.daily_top_routes, spark, data_dir)
    )


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride count and average fare per zone over one-hour windows that slide every 15 minutes."""
    return rollups.read_zone_demand(
        _replay_into_lake(rollups.zone_demand, spark, data_dir)
    )


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's pickup sessions (maximum gap of ten minutes) with their ride count and revenue."""
    return spells.read_zone_busy_spells(
        _replay_into_lake(spells.zone_busy_spells, spark, data_dir)
    )


def stream_fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each metered fare whose charge and reversal have both arrived."""
    lake = _replay_into_lake(
        reversals.fare_reversals, spark, data_dir, [METERED], keep=["vendorid"]
    )
    return reversals.read_fare_reversals(lake)


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accepted, late and future-dated trips for each monthly app file."""
    return lateness.read_late_trips(
        _replay_into_lake(lateness.late_trips, spark, data_dir, [APP])
    )
