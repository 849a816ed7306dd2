"""A copy of the silver trips, partitioned by provider and pickup date for partition pruning."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.feeds import TRIP_COLUMNS
from triplake.functions.trips import trip_date
from triplake.sources.lake import Lake
from triplake.sources.table import MAX_ROWS_PER_FILE, Table

PARTITION_KEYS = ("provider", "trip_date")


def trips_by_day(lake: Lake) -> Table:
    return lake.table(
        "silver",
        "trips_by_day",
        partition_by=PARTITION_KEYS,
        sort_by=("pickup_datetime",),
    )


def store_trips_by_day(
    lake: Lake, trips: DataFrame, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> int:
    """Overwrite the table and return the number of rows written.

    The rebalance hint sends each small partition to a single task, which writes one file, and splits
    large partitions across multiple tasks according to their size.
    """
    rebalanced_df = trips.select(*TRIP_COLUMNS, trip_date()).hint(
        "rebalance", *PARTITION_KEYS
    )
    return replace(trips_by_day(lake), max_rows_per_file=max_rows_per_file).overwrite(
        rebalanced_df
    )


def summarise_partitions(lake: Lake) -> DataFrame:
    """Return the row count, first and last pickup, revenue and data file count of each partition."""
    file_stats = (
        trips_by_day(lake)
        .read()
        .groupBy(*PARTITION_KEYS, F.col("_metadata.file_name"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.sum("fare_amount").alias("total_revenue"),
        )
    )
    return file_stats.groupBy(*PARTITION_KEYS).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("total_revenue").alias("total_revenue"),
        F.count("*").alias("file_count"),
    )
