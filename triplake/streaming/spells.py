"""Sessionise pickups per zone into busy spells, allowing late trips to extend or merge existing sessions.

Spark's session windows need a watermark and can't update a session once emitted. Instead, the stored
sessions serve as state: each batch is aggregated into partial sessions, which are merged into them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from triplake.functions import clock
from triplake.operators.timelines import bucket_events, merge_sessions
from triplake.sources.lake import Lake
from triplake.sources.table import Partition, Table
from triplake.streaming.raw_streams import read_trip_stream
from triplake.streaming.sinks import MergingSink, build_job_writer

JOB = "zone_busy_spells"
ZONE_KEY = ("pickup_location_id",)

# A session ends when the gap between pickups exceeds this.
MAX_GAP_SECONDS = 600

# Sessions are partitioned by their start and end periods, so the partition values alone show whether
# a new trip can affect any session in that partition, regardless of session length.
PERIOD_SECONDS = 28 * clock.SECONDS_PER_DAY


def _sessions_table(lake: Lake) -> Table:
    return lake.table("gold", JOB, partition_by=("first_period", "last_period"))


def zone_busy_spells(lake: Lake) -> DataStreamWriter:
    """Maintain a table of pickup sessions per zone, with their ride count and revenue."""
    table = _sessions_table(lake)
    trips = read_trip_stream(lake)
    table.create_if_missing(_sessionise_trips(trips).schema)
    sink = MergingSink(
        lake,
        JOB,
        table,
        _merge_sessions,
        prepare=_sessionise_trips,
        affected=partial(_find_affected_partitions, table),
    )
    return build_job_writer(
        lake, JOB, trips.select(*ZONE_KEY, "pickup_datetime", "fare_amount"), sink
    )


def read_zone_busy_spells(lake: Lake) -> DataFrame:
    sessions_df = _sessions_table(lake).read()
    return sessions_df.select(
        *ZONE_KEY,
        clock.from_epoch_second(sessions_df.first_second).alias("spell_start"),
        clock.from_epoch_second(sessions_df.last_second).alias("spell_end"),
        "rides",
        "revenue",
    )


def _period_index(epoch_col: str, offset_seconds: int = 0) -> Column:
    return F.floor((F.col(epoch_col) + offset_seconds) / PERIOD_SECONDS)


def _with_period_columns(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.withColumns(
        {
            "first_period": _period_index("first_second"),
            "last_period": _period_index("last_second"),
        }
    )


def _sessionise_trips(trips: DataFrame) -> DataFrame:
    pickup_epoch = clock.epoch_second("pickup_datetime")
    return _with_period_columns(
        bucket_events(
            trips,
            ZONE_KEY,
            pickup_epoch,
            MAX_GAP_SECONDS,
            rides=F.lit(1),
            revenue=F.col("fare_amount"),
        )
    )


def _merge_sessions(stored: DataFrame, new_bursts: DataFrame) -> DataFrame:
    return _with_period_columns(
        merge_sessions(
            stored.unionByName(new_bursts),
            ZONE_KEY,
            MAX_GAP_SECONDS,
            ["rides", "revenue"],
        )
    )


def _find_affected_partitions(table: Table, new_bursts: DataFrame) -> list[Partition]:
    """Return the partitions whose period range comes within `MAX_GAP_SECONDS` of any new partial session."""
    period_range = F.sequence(
        _period_index("first_second", -MAX_GAP_SECONDS),
        _period_index("last_second", MAX_GAP_SECONDS),
    )
    periods = [
        period
        for (period,) in new_bursts.select(F.explode(period_range)).distinct().collect()
    ]
    return [
        (first_period, last_period)
        for first_period, last_period in table.partitions()
        if any(int(first_period) <= period <= int(last_period) for period in periods)
    ]
