"""Fixed-size sketches of trip data and the estimates computed from them."""

import math
import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.feeds import ROUTE_COLUMNS
from triplake.functions.trips import trip_date
from triplake.operators.heavy_hitters import find_heavy_hitters
from triplake.operators.sampling import stratified_sample
from triplake.session import SKETCH_SETTINGS, apply_default_settings
from triplake.sources.lake import Lake
from triplake.sources.table import Table

FARE_QUANTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14


def estimate_fare_quantiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 fares per provider and hour, each within `rank_error` of its true rank."""
    apply_default_settings(trips.sparkSession, SKETCH_SETTINGS)
    # The sketch can't order NaN, so encode NaN as infinity and infinity as the largest finite float.
    encoded = F.when(F.isnan("fare_amount"), math.inf).otherwise(
        F.least("fare_amount", F.lit(sys.float_info.max))
    )

    def decode_fare(value: Column) -> Column:
        return (
            F.when(value == math.inf, math.nan)
            .when(value == sys.float_info.max, math.inf)
            .otherwise(value)
        )

    quantiles = F.percentile_approx(
        encoded, list(FARE_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return trips.groupBy("provider", "pickup_hour").agg(
        F.count("*").alias("rides"),
        *[
            decode_fare(quantiles[position]).alias(name)
            for position, name in enumerate(FARE_QUANTILES)
        ],
    )


def route_sketch_table(lake: Lake) -> Table:
    return lake.table("gold", "daily_route_sketches")


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the ride count and a mergeable HyperLogLog `sketch` of routes per provider and date."""
    apply_default_settings(trips.sparkSession, SKETCH_SETTINGS)
    return trips.groupBy("provider", trip_date()).agg(
        F.count("*").alias("rides"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_COLUMNS), SKETCH_LOG_REGISTERS).alias(
            "sketch"
        ),
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct route counts per date and over a trailing seven-day window from the daily sketches."""
    window_7d = (
        Window.partitionBy("provider")
        .orderBy(F.unix_date("trip_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "provider",
        "trip_date",
        "rides",
        F.hll_sketch_estimate("sketch").alias("routes_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window_7d)).alias(
            "routes_7d"
        ),
    )


def heavy_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the routes that account for more than `min_share` of all trips."""
    return find_heavy_hitters(trips, ROUTE_COLUMNS, min_share).withColumnsRenamed(
        {"occurrences": "estimated_rides", "total": "total_rides"}
    )


def sample_table(lake: Lake) -> Table:
    return lake.table("gold", "trip_sample")


def trip_sample(trips: DataFrame, seed: int, downsample_factor: int = 100) -> DataFrame:
    """Draw a reproducible stratified sample covering every provider and date. Weighted sums over it are unbiased.

    Requires a `source_row` column to distinguish duplicate trips, as added by `dataset.read_trips_with_row_id`.
    """
    columns = (
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "trip_distance",
        "fare_amount",
        "source_row",
    )
    df = trips.select("provider", trip_date(), *columns)
    return stratified_sample(
        df, ["provider", "trip_date"], downsample_factor, seed
    ).drop("source_row")
