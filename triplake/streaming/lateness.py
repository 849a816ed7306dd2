"""Advance a watermark as monthly app files arrive, and route late or future-dated trips to a side table.

The watermark differs from Spark's built-in one in two ways: future-dated trips don't advance
it, and late trips are retained instead of being dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from triplake.concurrency import map_concurrently
from triplake.feeds import APP
from triplake.functions.trips import trip_date
from triplake.operators.cleaning import union_all
from triplake.plans.silver import silver_rows
from triplake.sources.lake import Lake
from triplake.sources.table import Table
from triplake.streaming.raw_streams import read_raw_stream
from triplake.streaming.sinks import append_batch, build_job_writer, with_batch_id

ALLOWED_LATENESS = timedelta(hours=48)
DESTINATION_FILTERS = {
    "accepted": "outcome = 'accepted'",
    "diverted": "outcome != 'accepted'",
}


def trips_table(lake: Lake, destination: str) -> Table:
    """Return the `accepted` trips table or the `diverted` side table."""
    return lake.table("lateness", destination, partition_by=("batch_id",))


def late_trips(lake: Lake) -> DataStreamWriter:
    """Classify each monthly file's cleaned trips as 'accepted', 'late' or 'future'.

    A trip is 'future' if it is dated after its file month. It is 'late' if its pickup is more than 48
    hours before the latest accepted pickup in earlier files. That timestamp is read from the summary
    table, so it survives restarts. Files in the same micro-batch are processed oldest first.
    Batch size is unlimited because a file's cutoff depends on all rows of the earlier files. Trips are not shuffled.
    """
    trips_df = silver_rows(read_raw_stream(lake, APP, limit_batches=False), APP)
    trips_df = trips_df.withColumn("is_future", trip_date() > F.last_day("file_month"))
    _create_missing_tables(lake, trips_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_summary_df = (
            _summary_table(lake).read().filter(F.col("batch_id") < batch_id)
        )
        cutoff = _compute_cutoff(with_batch_id(batch_df, batch_id), prior_summary_df)

        def write_trips(destination: str) -> DataFrame:
            table = trips_table(lake, destination)
            append_batch(
                table,
                _classify_trips(batch_df, cutoff).filter(
                    DESTINATION_FILTERS[destination]
                ),
                batch_id,
            )
            return table.read().filter(F.col("batch_id") == batch_id)

        written_df = union_all(
            map_concurrently(lake.spark, write_trips, DESTINATION_FILTERS)
        )
        append_batch(_summary_table(lake), _summarise_outcomes(written_df), batch_id)

    return build_job_writer(lake, "late_trips", trips_df, process_batch, [APP])


def read_late_trips(lake: Lake) -> DataFrame:
    """Return the applied cutoff, trip count and revenue for each file month and outcome."""
    return (
        _summary_table(lake)
        .read()
        .groupBy("file_month", "outcome")
        .agg(
            F.max("cutoff").alias("cutoff"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
        )
    )


def _summary_table(lake: Lake) -> Table:
    return lake.table("lateness", "summary", partition_by=("batch_id",))


def _create_missing_tables(lake: Lake, trips_df: DataFrame) -> None:
    classified_df = with_batch_id(_classify_trips(trips_df, cutoff=F.lit(None)), 0)
    for destination in DESTINATION_FILTERS:
        trips_table(lake, destination).create_if_missing(classified_df.schema)
    _summary_table(lake).create_if_missing(
        with_batch_id(_summarise_outcomes(classified_df), 0).schema
    )


def _compute_cutoff(batch_df: DataFrame, prior_summary_df: DataFrame) -> Column:
    """Build the lateness cutoff expression from one aggregated row per file month, ordered by first arrival.

    A late trip is always older than a previously accepted pickup. The latest accepted pickup is
    therefore the latest non-future pickup, which can be computed without classifying any trips.
    """
    prior_df = prior_summary_df.selectExpr(
        "batch_id", "file_month", "outcome = 'future' AS is_future", "latest_pickup"
    )
    months_df = (
        prior_df.unionByName(
            batch_df.withColumnRenamed("pickup_datetime", "latest_pickup").select(
                *prior_df.columns
            )
        )
        .groupBy("file_month")
        .agg(
            F.min("batch_id").alias("arrived_in"),
            F.expr("max(IF(is_future, NULL, latest_pickup)) AS latest_pickup"),
        )
        .select("arrived_in", "file_month", "latest_pickup")
    )
    cutoff_exprs, latest_pickup = [F.lit(None)], None
    for _, month, latest_in_month in sorted(months_df.collect()):
        if latest_pickup:
            cutoff = F.lit(str(latest_pickup)).cast("timestamp_ntz") - F.lit(
                ALLOWED_LATENESS
            )
            cutoff_exprs.append(F.when(F.col("file_month") == month, cutoff))
        latest_pickup = max(
            filter(None, (latest_pickup, latest_in_month)), default=None
        )
    return F.coalesce(*reversed(cutoff_exprs))


def _classify_trips(trips_df: DataFrame, cutoff: Column) -> DataFrame:
    outcome = F.when(F.col("is_future"), "future").when(
        F.expr("pickup_datetime < cutoff"), "late"
    )
    return (
        trips_df.withColumn("cutoff", cutoff.cast("timestamp_ntz"))
        .withColumn("outcome", outcome.otherwise("accepted"))
        .drop("is_future")
    )


def _summarise_outcomes(classified_df: DataFrame) -> DataFrame:
    return classified_df.groupBy("file_month", "outcome", "cutoff").agg(
        F.count("*").alias("trips"),
        F.sum("fare_amount").alias("revenue"),
        F.max("pickup_datetime").alias("latest_pickup"),
    )
