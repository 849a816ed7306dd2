"""List and read a feed's monthly files in the raw zone.

A file's feed and month are determined solely by its name, such as `metered_2024_01` or `yellow_2024_01`.
"""

import hashlib
import json
import logging
import re
from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.concurrency import map_concurrently
from triplake.feeds import Feed
from triplake.operators.cleaning import conform, get_feed_rules, union_all
from triplake.sources.lake import Lake
from triplake.sources.storage import StoragePath
from triplake.sources.table import Table

log = logging.getLogger(__name__)

FINGERPRINT_METADATA_KEY = "receipt"


class MonthlyFile(NamedTuple):
    feed: Feed
    month: date
    name: str
    table: Table

    def read(self, *scan_columns: Column) -> DataFrame:
        """Read the file, cast the feed's required columns to their declared types and add `file_month`."""
        df = conform(
            self.table.read().select("*", *scan_columns),
            self.feed,
            label=self.table.path,
        )
        return df.withColumn("file_month", F.lit(self.month))

    def receipt(self) -> str:
        """Return a fingerprint of the file's name and version and its feed's column mapping and cleaning rules."""
        inputs = [
            self.name,
            self.table.version(),
            dict(self.feed.mapping),
            get_feed_rules(self.feed),
        ]
        return hashlib.sha256(json.dumps(inputs).encode()).hexdigest()

    def silver_folder(self, lake: Lake) -> Table:
        return lake.silver(self.feed).partition((self.month.isoformat(),))

    def is_in_silver(self, lake: Lake) -> bool:
        """Return whether the current version of the file is fully loaded into silver."""
        return (
            self.silver_folder(lake).read_note(FINGERPRINT_METADATA_KEY)
            == self.receipt()
        )


def monthly_file_name(feed: Feed, month: date) -> str:
    return f"{feed.name}_{month.year:04d}_{month.month:02d}"


def monthly_file_glob(lake: Lake, feed: Feed) -> str:
    """Return a glob pattern that matches all of the feed's monthly files."""
    year, month = "[0-9]" * 4, "{0[1-9],1[0-2]}"
    return lake.path(
        "raw", f"{{{feed.name},{feed.silver_table}}}_{year}_{month}.parquet"
    )


def month_of_scanned_file() -> Column:
    """Parse the month from each row's raw file path, for scans that span multiple files."""
    file_name_expr = (
        "substring_index(substring_index(_metadata.file_path, '/raw/', -1), '.', 1)"
    )
    return F.expr(f"date(replace(right({file_name_expr}, 7), '_', '-'))")


def list_monthly_files(
    lake: Lake, feed: Feed, month: date | None = None
) -> list[MonthlyFile]:
    """List the feed's fully landed files, oldest first, optionally filtered to one month.

    Raises `ValueError` if a month exists under both of the feed's names, since its trips would be double-counted.
    """
    files_by_month: dict[date, MonthlyFile] = {}
    for file in _glob_monthly_files(lake, feed):
        if month not in (None, file.month):
            continue
        if not file.table.is_finished():
            log.warning("Ignoring %s, which hasn't finished landing", file.table.path)
        elif file.month in files_by_month:
            raise ValueError(
                f"One month is landed twice, as {files_by_month[file.month].name} and {file.name}"
            )
        else:
            files_by_month[file.month] = file
    return sorted(files_by_month.values(), key=lambda file: file.month)


def list_partially_landed_files(lake: Lake, feed: Feed) -> list[MonthlyFile]:
    """List the feed's incomplete files that already have visible data."""
    return [
        file
        for file in _glob_monthly_files(lake, feed)
        if not file.table.is_finished() and file.table.has_data_files()
    ]


def read_monthly_files(
    spark: SparkSession, feed: Feed, files: Sequence[MonthlyFile]
) -> DataFrame:
    """Read the required columns and `file_month` from the given files into one DataFrame.

    Each file is validated and cast using its own schema, because a single scan over all of them would
    fail on a type that changed between months and read a missing column as nulls.
    """
    columns = {**feed.needed_columns, "file_month": "date"}
    if not files:
        return spark.range(0).selectExpr(
            *[f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()]
        )
    return union_all(
        df.select(*columns) for df in map_concurrently(spark, MonthlyFile.read, files)
    )


def read_all_columns(
    spark: SparkSession, files: Sequence[MonthlyFile], *scan_columns: Column
) -> DataFrame:
    """Read all columns from one or more files. Columns that the publisher added later are null in earlier months."""
    return union_all(
        map_concurrently(spark, lambda file: file.read(*scan_columns), files),
        fill_missing=True,
    )


def _glob_monthly_files(lake: Lake, feed: Feed) -> Iterator[MonthlyFile]:
    for path in StoragePath(lake.spark, monthly_file_glob(lake, feed)).matches():
        name, year, month = re.search(
            r"([^/]+_(\d{4})_(\d{2}))\.parquet$", path
        ).groups()
        yield MonthlyFile(feed, date(int(year), int(month), 1), name, lake.raw(name))
