"""Streaming aggregations. Spark keeps the running totals in its state store and emits those that change.

State has one entry per hour, window or daily route, so it grows with the time range rather than trip volume.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from triplake.feeds import ROUTE_COLUMNS
from triplake.functions import clock
from triplake.functions.trips import route_sort_order, trip_date
from triplake.operators.ranking import top_n_per_group
from triplake.operators.totals import as_totals
from triplake.plans.gold import RIDES_PER_HOUR, require_single_writer
from triplake.session import STATE_SETTINGS, apply_default_settings
from triplake.sources.lake import Lake
from triplake.sources.table import Table
from triplake.streaming.raw_streams import read_trip_stream
from triplake.streaming.sinks import (
    MergeFunction,
    MergingSink,
    build_job_writer,
    upsert,
)


def _build_rollup_writer(
    lake: Lake, job: str, totals_df: DataFrame, table: Table, merge: MergeFunction
) -> DataStreamWriter:
    apply_default_settings(lake.spark, STATE_SETTINGS)
    table.create_if_missing(totals_df.schema)
    return build_job_writer(
        lake, job, totals_df, MergingSink(lake, job, table, merge)
    ).outputMode("update")


def rides_per_hour(lake: Lake) -> DataStreamWriter:
    """Maintain the hourly gold table, using the same aggregation as the batch job this stream replaces."""
    require_single_writer(lake, "rides_per_hour")
    hourly_df = RIDES_PER_HOUR.compute(as_totals(read_trip_stream(lake)))
    return _build_rollup_writer(
        lake,
        "rides_per_hour",
        hourly_df,
        RIDES_PER_HOUR.table(lake),
        upsert(RIDES_PER_HOUR.keys),
    )


def _top_routes_table(lake: Lake) -> Table:
    return lake.table(
        "gold", "daily_top_routes", ("trip_month",), sort_by=("trip_date", "route_rank")
    )


def daily_top_routes(lake: Lake, places: int = 10) -> DataStreamWriter:
    """Maintain the top `places` routes by ride count for each date."""
    route_counts_df = (
        read_trip_stream(lake)
        .groupBy(trip_date(), *ROUTE_COLUMNS)
        .agg(F.count("*").alias("rides"))
        .selectExpr(
            "*", "trunc(trip_date, 'month') AS trip_month", "int(NULL) AS route_rank"
        )
    )
    return _build_rollup_writer(
        lake,
        "daily_top_routes",
        route_counts_df,
        _top_routes_table(lake),
        partial(_rerank_top_routes, places),
    )


def _rerank_top_routes(
    places: int, board: DataFrame, changed_counts: DataFrame
) -> DataFrame:
    """Rerank the stored top routes with the updated routes. Counts only increase, so no other route can qualify."""
    date_keys = ["trip_month", "trip_date"]
    latest_df = (
        board.unionByName(changed_counts)
        .groupBy(*date_keys, *ROUTE_COLUMNS)
        .agg(F.max("rides").alias("rides"))
    )
    return top_n_per_group(
        latest_df, date_keys, route_sort_order(), places, "route_rank"
    )


def read_daily_top_routes(lake: Lake) -> DataFrame:
    return (
        _top_routes_table(lake)
        .read()
        .select("trip_date", "route_rank", *ROUTE_COLUMNS, "rides")
    )


def _demand_table(lake: Lake) -> Table:
    return lake.table(
        "gold", "zone_demand", ("window_month",), sort_by=("window_start",)
    )


def zone_demand(
    lake: Lake, length: str = "60 minutes", slide: str = "15 minutes"
) -> DataStreamWriter:
    """Maintain ride count and average fare per zone over sliding windows of pickup time."""
    demand_df = (
        read_trip_stream(lake)
        .groupBy("pickup_location_id", F.window("pickup_datetime", length, slide))
        .agg(F.count("*").alias("rides"), F.avg("fare_amount").alias("avg_fare"))
        .selectExpr(
            "pickup_location_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "rides",
            "avg_fare",
        )
        .withColumn("window_month", clock.month_of("window_start"))
    )
    merge = upsert(["pickup_location_id", "window_start"])
    return _build_rollup_writer(
        lake, "zone_demand", demand_df, _demand_table(lake), merge
    )


def read_zone_demand(lake: Lake) -> DataFrame:
    return _demand_table(lake).read().drop("window_month")
