"""Maintain all four gold tables from a stream in which a republished file supersedes its previous version.

Running totals don't track each file's contribution. Instead, each micro-batch stores partial aggregates tagged
with the source file version, and gold is built from those that match the current version. Retracting a
file therefore requires no read of its old rows or of any other file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from triplake.concurrency import map_concurrently
from triplake.operators.totals import as_totals
from triplake.plans.gold import (
    FILE_KEYS,
    GRAINS,
    ROLLUPS,
    Grain,
    Rollup,
    refresh_gold,
    require_single_writer,
)
from triplake.sources.constants import create_literal_df
from triplake.sources.lake import Lake
from triplake.sources.raw_zone import MonthlyFile
from triplake.streaming.raw_streams import (
    require_files_unchanged,
    read_trip_stream,
    list_complete_files,
)
from triplake.streaming.sinks import append_batch, job_state_table

JOB = "gold_tables"


def gold_tables(lake: Lake) -> DataStreamWriter:
    """Keep gold consistent with a full rebuild from the latest files. Run this instead of the batch gold loads.

    Use `landing.land_again` to republish a month. If another tool overwrites a single file in place, its path is
    unchanged and Spark wouldn't reprocess it, so the job fails.
    """
    require_single_writer(lake, JOB)
    require_files_unchanged(
        lake, JOB, _filter_single_file_tables(list_complete_files(lake))
    )
    trips_df = read_trip_stream(lake, skip_replaced=True)
    for rollup in ROLLUPS:
        rollup.table(lake).create_if_missing(rollup.compute(as_totals(trips_df)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = list_complete_files(lake)
        require_files_unchanged(
            lake, JOB, _filter_single_file_tables(files), remember=True
        )
        versions = [
            (file.feed.name, file.month.isoformat(), file.table.version())
            for file in files
        ]
        versions_df = F.broadcast(
            create_literal_df(
                lake.spark, versions, "feed string, file_month date, version string"
            )
        )

        def update_totals(grain: Grain) -> DataFrame:
            state_table = job_state_table(
                lake, JOB, grain.name, partition_by=("batch_id",)
            )
            append_batch(
                state_table,
                grain.compute(batch_df).join(versions_df, list(FILE_KEYS)),
                batch_id,
            )
            return state_table.read().join(
                versions_df, versions_df.columns, "left_semi"
            )

        totals = dict(zip(GRAINS, map_concurrently(lake.spark, update_totals, GRAINS)))
        batch_months = (
            totals[GRAINS[0]]
            .filter(F.col("batch_id") == batch_id)
            .select("file_month")
            .distinct()
            .collect()
        )

        def refresh_rollup(rollup: Rollup) -> None:
            if batch_id == 0:
                rollup.store(lake, totals[rollup.grain])
            else:
                refresh_gold(
                    lake,
                    rollup,
                    totals[rollup.grain],
                    [month for (month,) in batch_months],
                )

        map_concurrently(lake.spark, refresh_rollup, ROLLUPS)

    return trips_df.writeStream.option(
        "checkpointLocation", lake.checkpoint(JOB)
    ).foreachBatch(process_batch)


def _filter_single_file_tables(files: list[MonthlyFile]) -> list[MonthlyFile]:
    return [file for file in files if file.table.is_single_file()]
