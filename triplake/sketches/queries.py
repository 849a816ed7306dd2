"""Entry points for running the approximate queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from triplake.sketches import estimates
from triplake.sources.dataset import read_trips_with_row_id, read_trips
from triplake.sources.lake import Lake


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fares per provider and hour of day."""
    return estimates.estimate_fare_quantiles(read_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per provider and date, and estimate distinct routes per day and trailing week."""
    sketch_table = estimates.route_sketch_table(Lake.scratch(spark))
    sketch_table.overwrite(estimates.daily_route_sketches(read_trips(spark, data_dir)))
    return estimates.estimate_distinct_routes(sketch_table.read())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes with more than 0.2% of all trips, using a fixed number of counters."""
    return estimates.heavy_routes(read_trips(spark, data_dir))


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Draw and store a weighted 1% sample of trips, stratified by provider and date."""
    sample_table = estimates.sample_table(Lake.scratch(spark))
    sample_table.overwrite(
        estimates.trip_sample(read_trips_with_row_id(spark, data_dir), seed)
    )
    return sample_table.read()
