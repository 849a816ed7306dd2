"""Deduplicate records that a publisher delivered more than once."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.feeds import Feed
from triplake.operators.heavy_hitters import find_heavy_hitters
from triplake.sources.lake import Lake
from triplake.sources.table import Table

# About 60 MB of app records in a hash table.
ROWS_PER_TASK = 200_000


def deduplicated_table(lake: Lake, feed: Feed) -> Table:
    return lake.table("deduplicated", feed.name)


def deduplicate_records(
    raw: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one row per distinct record, with its columns, `first_file_month` and occurrence count (`copies`).

    Rows are duplicates if they match on every column except `file_month`. The comparison uses the
    actual values, not hashes.

    Most records are unique, so map-side aggregation would hold an entire file split in memory. Instead, rows
    are first repartitioned to about `rows_per_task` rows per task, which doesn't affect the result. Only heavy
    hitters with more occurrences than that are aggregated before the shuffle, to avoid skewed partitions.
    """
    record_columns = [column for column in raw.columns if column != "file_month"]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*record_columns).agg(
            F.min("file_month").alias("first_file_month"), F.count("*").alias("copies")
        )

    row_count = raw.count()
    if row_count <= rows_per_task:
        return deduplicate(raw)
    record_hash = F.xxhash64(*record_columns)
    heavy_hitters = find_heavy_hitters(
        raw.select(record_hash.alias("digest")), ["digest"], rows_per_task / row_count
    )
    is_heavy_hitter = record_hash.isin([row.digest for row in heavy_hitters.collect()])
    num_partitions = max(
        math.ceil(row_count / rows_per_task),
        raw.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = raw.filter(~is_heavy_hitter).repartition(
        num_partitions, *record_columns
    )
    return deduplicate(repartitioned).unionByName(
        deduplicate(raw.filter(is_heavy_hitter))
    )
