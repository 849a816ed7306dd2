"""Alerts for voided metered fares, emitted by the micro-batch that completes a charge/reversal pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from triplake.feeds import METERED
from triplake.operators.lookup import join_lookup
from triplake.quality.billing import REVERSAL_KEY, fare_entries
from triplake.sources.lake import Lake
from triplake.sources.table import Table
from triplake.streaming.raw_streams import read_raw_stream
from triplake.streaming.sinks import (
    DeduplicatingSink,
    append_batch,
    build_job_writer,
    with_batch_id,
)


def _alert_table(lake: Lake) -> Table:
    return lake.table("alerts", "fare_reversals", partition_by=("batch_id",))


def _to_alerts(entries_df: DataFrame) -> DataFrame:
    return entries_df.select(*REVERSAL_KEY).withColumnRenamed("amount", "voided_fare")


def fare_reversals(lake: Lake) -> DataStreamWriter:
    """Append one alert per voided fare. The charge and reversal may arrive in either order, with any delay.

    Each distinct charge and reversal is stored with the ID of the batch in which it first appeared.
    Only the later of the two batches emits the alert, which prevents duplicates.
    """
    entries_df = fare_entries(
        read_raw_stream(lake, METERED, vendorid="bigint"), keep=["file_month"]
    )
    dedup_sink = DeduplicatingSink(lake, "fare_reversals", "alerts", "fare_entries")
    alert_table = _alert_table(lake)
    dedup_sink.create_if_missing(entries_df)
    alert_table.create_if_missing(with_batch_id(_to_alerts(entries_df), 0).schema)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = dedup_sink(batch_df, batch_id)
        candidates_df = existing_df.unionByName(
            dedup_sink.table.read().filter(F.col("batch_id") == batch_id)
        )
        candidates_df = candidates_df.withColumn("key", F.struct(*REVERSAL_KEY))
        # Reversals are rare, so use them as the lookup side of the join to avoid shuffling the charges.
        reversals_df = candidates_df.filter("NOT is_charge").selectExpr(
            "key", "batch_id AS reversed_in"
        )
        voided_df = join_lookup(
            candidates_df.filter("is_charge"), reversals_df, ["key"]
        )
        append_batch(
            alert_table,
            _to_alerts(
                voided_df.filter(F.greatest("batch_id", "reversed_in") == batch_id)
            ),
            batch_id,
        )

    return build_job_writer(lake, dedup_sink.job, entries_df, write_alerts, [METERED])


def read_fare_reversals(lake: Lake) -> DataFrame:
    return _alert_table(lake).read().drop("batch_id")
