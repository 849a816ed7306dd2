"""Streaming jobs that append clean trips to the silver layer, with or without deduplication."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from triplake.feeds import TRIP_COLUMNS, TRIP_KEY_COLUMNS
from triplake.sources.lake import Lake
from triplake.sources.table import Table
from triplake.streaming.raw_streams import read_trip_stream
from triplake.streaming.sinks import (
    DeduplicatingSink,
    append_batch,
    build_job_writer,
    with_batch_id,
)


def _trips_table(lake: Lake) -> Table:
    return lake.table("silver", "trips", partition_by=("batch_id", "file_month"))


def silver_trips(lake: Lake) -> DataStreamWriter:
    """Append clean trips from all feeds to `silver/trips`, exactly once."""
    table = _trips_table(lake)
    trips_df = read_trip_stream(lake).select(*TRIP_COLUMNS, "file_month")
    table.create_if_missing(with_batch_id(trips_df, 0).schema)
    return build_job_writer(
        lake, "silver_trips", trips_df, partial(append_batch, table)
    )


def read_silver_trips(lake: Lake) -> DataFrame:
    return _trips_table(lake).read().select(*TRIP_COLUMNS)


def _distinct_trips_sink(lake: Lake) -> DeduplicatingSink:
    return DeduplicatingSink(lake, "distinct_trips", "silver", "distinct_trips")


def distinct_trips(lake: Lake) -> DataStreamWriter:
    """Append clean trips to `silver/distinct_trips`, dropping duplicates no matter how late they arrive."""
    sink = _distinct_trips_sink(lake)
    trips_df = read_trip_stream(lake).select(*TRIP_KEY_COLUMNS, "file_month")
    sink.create_if_missing(trips_df)
    return build_job_writer(lake, sink.job, trips_df, sink)


def read_distinct_trips(lake: Lake) -> DataFrame:
    return _distinct_trips_sink(lake).table.read().select(*TRIP_KEY_COLUMNS)
