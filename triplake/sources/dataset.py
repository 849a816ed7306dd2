"""Read source tables from a data directory, where each is stored at `<data_dir>/<name>.parquet`.

A feed's table, `metered_trips` or `app_trips`, contains all of its monthly files, identified by
`file_month`. The README lists the other tables.

A lake root is also a valid data directory. Its tables are the files in the raw zone, and a feed's table
is the union of that feed's monthly files.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.concurrency import map_concurrently, memoize
from triplake.feeds import FEEDS, FEEDS_BY_NAME, TRIP_COLUMNS, Feed
from triplake.operators.cleaning import clean, union_all
from triplake.sources.lake import Lake
from triplake.sources.landing import Source, UnreachableSourceError
from triplake.sources.raw_zone import (
    monthly_file_name,
    list_monthly_files,
    read_all_columns,
)
from triplake.sources.scratch import staged
from triplake.sources.storage import StoragePath

RawFeeds = dict[Feed, DataFrame]

FEEDS_BY_TABLE = {f"{feed.name}_trips": feed for feed in FEEDS}

# Staging a table costs several times as much as scanning it, so up to this many months are read with one scan each.
MAX_MONTHS_BY_FILTER = 4


def read_table(
    spark: SparkSession, data_dir: str, name: str, *scan_columns: Column
) -> DataFrame:
    """Read a table from the data directory. Raises `UnreachableSourceError` if it doesn't exist.

    `scan_columns` are added at the file scan, so they can reference Spark's `_metadata` column.
    """
    path = f"{data_dir}/{name}.parquet"
    lake = Lake(spark, str(data_dir))
    if StoragePath(spark, path).exists():
        return spark.read.parquet(path).select("*", *scan_columns)
    if name in FEEDS_BY_TABLE and (
        files := list_monthly_files(lake, FEEDS_BY_TABLE[name])
    ):
        return read_all_columns(spark, files, *scan_columns)
    if lake.raw(name).exists():
        return lake.raw(name).read().select("*", *scan_columns)
    raise UnreachableSourceError(f"{data_dir} has no table {name}")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw records from all of a feed's monthly files."""
    return read_table(spark, data_dir, f"{feed.name}_trips")


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> RawFeeds:
    """Return the raw records of the given feeds, keyed by feed."""
    return dict(
        zip(feeds, map_concurrently(spark, partial(read_feed, spark, data_dir), feeds))
    )


def clean_feeds(raw_feeds: RawFeeds, keep: Sequence[str] = ()) -> DataFrame:
    """Clean and union the feeds' trips, including `feed` and the raw columns listed in `keep`."""
    return union_all(clean(raw, feed, keep) for feed, raw in raw_feeds.items())


def read_trips(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read the feeds' cleaned trips, including `feed` and the raw columns listed in `keep`.

    If a lake's silver table covers all landed files and requested columns, it is used and no raw file
    is opened. Otherwise the raw records are cleaned on read.
    """
    lake = Lake(spark, str(data_dir))

    def read_feed_trips(feed: Feed) -> DataFrame:
        has_silver = set(keep) <= {"file_month"} and lake.silver(feed).is_finished()
        if has_silver and all(
            file.is_in_silver(lake) for file in list_monthly_files(lake, feed)
        ):
            return (
                lake.silver(feed)
                .read()
                .select(F.lit(feed.name).alias("feed"), *keep, *TRIP_COLUMNS)
            )
        return clean(read_feed(spark, data_dir, feed), feed, keep)

    return union_all(map_concurrently(spark, read_feed_trips, feeds))


def read_trips_with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all cleaned trips with `source_row`, a hash of file and row index, stable across splits and retries."""
    row_id = F.xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    ).alias("source_row")
    raw_feeds = {
        feed: read_table(spark, data_dir, name, row_id)
        for name, feed in FEEDS_BY_TABLE.items()
    }
    return clean_feeds(raw_feeds, keep=["source_row"])


def file_months(raw: DataFrame) -> list[date]:
    """Return the distinct file months in ascending order."""
    return sorted(
        {
            month.replace(day=1)
            for (month,) in raw.select("file_month").distinct().collect()
        }
    )


def rows_of_month(raw: DataFrame, month: date) -> DataFrame:
    """Filter the raw records to one file month."""
    return raw.filter(
        F.col("file_month").between(F.lit(month), F.last_day(F.lit(month)))
    )


def get_sources_by_month(
    spark: SparkSession, raw_feeds: RawFeeds
) -> dict[date, list[Source]]:
    """Return a source for each of the feeds' monthly files, grouped by month, oldest first."""
    sources_by_month: dict[date, list[Source]] = {}
    months_by_feed = map_concurrently(spark, file_months, raw_feeds.values())
    for (feed, raw), months in zip(raw_feeds.items(), months_by_feed):
        read_month = _make_month_reader(raw, len(months))
        for month in months:
            source = Source(monthly_file_name(feed, month), partial(read_month, month))
            sources_by_month.setdefault(month, []).append(source)
    return dict(sorted(sources_by_month.items()))


def get_all_sources(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> list[Source]:
    """Return a source for each of the feeds' monthly files in the data directory, oldest first."""
    return list(
        chain.from_iterable(
            get_sources_by_month(spark, read_feeds(spark, data_dir, feeds)).values()
        )
    )


def read_listed_sources(spark: SparkSession, data_dir: str) -> list[Source]:
    """Return the sources listed in the `source_files` table, including any that were never published."""

    def read_file(feed_name: str, month: date) -> DataFrame:
        if feed_name not in FEEDS_BY_NAME:
            raise UnreachableSourceError(f"there is no feed named {feed_name!r}")
        return read_feed(spark, data_dir, FEEDS_BY_NAME[feed_name]).filter(
            F.col("file_month") == month
        )

    manifest_df = read_table(spark, data_dir, "source_files").select(
        "file_name", "feed", "file_month"
    )
    return [
        Source(name, partial(read_file, feed, month))
        for name, feed, month in sorted(manifest_df.collect())
    ]


def _make_month_reader(raw: DataFrame, month_count: int) -> Callable[[date], DataFrame]:
    """Return a per-month reader. A table with many months is staged once, partitioned by month, on first use."""
    if month_count <= MAX_MONTHS_BY_FILTER:
        return partial(rows_of_month, raw)
    keyed_df = raw.withColumn("month_folder", F.trunc("file_month", "month"))
    get_staged_df = memoize(partial(staged, keyed_df, partition_by=["month_folder"]))
    return (
        lambda month: get_staged_df()
        .filter(F.col("month_folder") == month)
        .drop("month_folder")
    )
