"""The silver layer: each feed's clean trips, stored in the common schema."""

from collections.abc import Iterator, Sequence
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.concurrency import map_concurrently
from triplake.feeds import FEEDS, TRIP_COLUMNS, Feed
from triplake.operators.cleaning import clean, union_all
from triplake.sources.dataset import RawFeeds
from triplake.sources.lake import Lake
from triplake.sources.raw_zone import (
    FINGERPRINT_METADATA_KEY,
    MonthlyFile,
    read_monthly_files,
)
from triplake.sources.table import Partition


def silver_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Clean raw records and select the silver schema: the trip columns and `file_month`."""
    return clean(raw_df, feed, keep=["file_month"]).select(*TRIP_COLUMNS, "file_month")


def store_silver(lake: Lake, raw_feeds: RawFeeds) -> dict[str, int]:
    """Overwrite each feed's silver table in one job, without a shuffle, and return the row count per table."""

    def write_feed(feed: Feed) -> tuple[str, int]:
        return feed.silver_table, lake.silver(feed).overwrite(
            silver_rows(raw_feeds[feed], feed)
        )

    return dict(map_concurrently(lake.spark, write_feed, raw_feeds))


def rebuild_silver(
    lake: Lake, feed: Feed, files: Sequence[MonthlyFile], resume: bool, batch_size: int
) -> Iterator[MonthlyFile]:
    """Lazily rebuild a feed's table from all its raw files, yielding each file once its trips are written.

    Each month runs as a separate job and records the source fingerprint in its partition. With `resume`, months
    that already have one are skipped, so an interruption loses only the months in progress. The table is
    unreadable until the last month completes.
    """
    table = lake.silver(feed)
    empty_df = _empty_silver_df(lake, feed)
    can_resume = resume and set(table.partitions()) <= {
        _partition_for_file(file) for file in files
    }
    pending_files = [
        file for file in files if not (can_resume and file.is_in_silver(lake))
    ]
    # Building the plans validates each file's columns, so schema errors surface before anything is overwritten.
    trips_by_file = {
        file.name: clean(file.read(), feed).select(*TRIP_COLUMNS)
        for file in pending_files
    }

    def write_partition(file: MonthlyFile) -> MonthlyFile:
        _store_month(lake, file, trips_by_file[file.name])
        return file

    if len(pending_files) == len(files) and table.exists():
        table.overwrite(empty_df, finish=False)
    elif pending_files:
        table.mark_unfinished()
    for start in range(0, len(pending_files), batch_size):
        yield from map_concurrently(
            lake.spark, write_partition, pending_files[start : start + batch_size]
        )
    if not table.is_finished():
        table.mark_finished(empty_df.schema)


def replace_silver_month(lake: Lake, file: MonthlyFile) -> int:
    """Overwrite one file's silver partition directly and return the number of rows written."""
    silver_df = silver_rows(file.read(), file.feed)
    with lake.silver(file.feed).replacing(
        [_partition_for_file(file)], silver_df.schema
    ):
        return _store_month(lake, file, silver_df.select(*TRIP_COLUMNS))


def find_files_missing_from_silver(
    lake: Lake, files: Sequence[MonthlyFile]
) -> list[MonthlyFile]:
    """Return the files that have clean trips but no silver partition. Each scan stops at the first clean trip."""

    def is_missing(file: MonthlyFile) -> bool:
        may_be_loaded = (
            lake.silver(file.feed).is_single_file() or file.silver_folder(lake).exists()
        )
        return not (may_be_loaded or clean(file.read(), file.feed).isEmpty())

    return list(compress(files, map_concurrently(lake.spark, is_missing, files)))


def repair_silver(lake: Lake, feed: Feed, files: Sequence[MonthlyFile]) -> None:
    """Write the partitions for these files regardless of the table's state, then mark the table complete.

    If a new month fails before any of its trips are written, a previously readable table stays readable.
    """
    table = lake.silver(feed)
    was_complete = table.is_finished()
    existing_partitions = table.partitions()

    def is_partially_written(file: MonthlyFile) -> bool:
        partition = file.silver_folder(lake)
        return not partition.is_finished() and (
            _partition_for_file(file) in existing_partitions
            or partition.has_data_files()
        )

    if files or not was_complete:
        trips_by_file = {
            file.name: clean(file.read(), feed).select(*TRIP_COLUMNS) for file in files
        }
        schema = _empty_silver_df(lake, feed).schema
        table.mark_unfinished()
        try:
            map_concurrently(
                lake.spark,
                lambda file: _store_month(lake, file, trips_by_file[file.name]),
                files,
            )
        except Exception:
            if was_complete and not any(map(is_partially_written, files)):
                table.mark_finished(schema)
            raise
        table.mark_finished(schema)


def create_missing_silver(lake: Lake) -> None:
    """Create an empty silver table for each feed that doesn't have one yet."""
    for feed in FEEDS:
        if not lake.silver(feed).exists():
            lake.silver(feed).mark_finished(_empty_silver_df(lake, feed).schema)


def read_silver(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the union of the feeds' silver tables, with the trip columns, `file_month` and `feed`."""
    return union_all(
        lake.silver(feed).read().withColumn("feed", F.lit(feed.name)) for feed in feeds
    )


def read_complete_silver_months(lake: Lake) -> DataFrame:
    """Like `read_silver`, but tolerate missing or incomplete tables by reading only their complete partitions."""

    def read_complete_partitions(feed: Feed) -> DataFrame:
        table = lake.silver(feed)
        if table.is_finished():
            return table.read()
        partitions = {
            month: table.partition((month,)) for (month,) in table.partitions()
        }
        monthly_dfs = [
            partition.read().withColumn("file_month", F.lit(month).cast("date"))
            for month, partition in partitions.items()
            if partition.is_finished()
        ]
        return union_all([_empty_silver_df(lake, feed), *monthly_dfs])

    return union_all(
        read_complete_partitions(feed).withColumn("feed", F.lit(feed.name))
        for feed in FEEDS
    )


def _store_month(lake: Lake, file: MonthlyFile, trips: DataFrame) -> int:
    partition = file.silver_folder(lake)
    fingerprint = file.receipt()
    row_count = partition.overwrite(trips)
    partition.write_note(FINGERPRINT_METADATA_KEY, fingerprint)
    return row_count


def _partition_for_file(file: MonthlyFile) -> Partition:
    return (file.month.isoformat(),)


def _empty_silver_df(lake: Lake, feed: Feed) -> DataFrame:
    return silver_rows(read_monthly_files(lake.spark, feed, []), feed)
