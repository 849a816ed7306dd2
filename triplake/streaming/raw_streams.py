"""Streaming file sources over the raw zone.

A stream sees a replaced file as a second delivery of its month. The `gold_tables` job retracts the old
version. Every other job tracks the file versions it has read and fails if one of them changes.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from triplake.feeds import FEEDS, Feed
from triplake.operators.cleaning import clean, require_columns, union_all
from triplake.sources.lake import Lake
from triplake.sources.raw_zone import (
    MonthlyFile,
    list_partially_landed_files,
    month_of_scanned_file,
    monthly_file_glob,
    list_monthly_files,
)
from triplake.sources.storage import StoragePath
from triplake.sources.table import UnfinishedTableError

# By default Spark ignores a file whose modification time is a week behind the newest one seen.
ANY_FILE_AGE = "36500d"

# Cap each feed's input per micro-batch, so that a failure during a long backlog loses little work.
MAX_BATCH_BYTES = 2**40

# (stored type, declared type) pairs that the Parquet reader converts automatically.
ALLOWED_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


class ChangedFileError(ValueError):
    """A raw file was replaced after a stream read it, or has a column with an incompatible type."""


def read_raw_stream(
    lake: Lake,
    feed: Feed,
    limit_batches: bool = True,
    skip_replaced: bool = False,
    **extra_columns: str,
) -> DataFrame:
    """Stream the feed's raw records with its required columns, `extra_columns` (name=type) and `file_month`.

    The schemas of existing files are validated first, because a stream would read a missing column as nulls
    and fail mid-batch on a type mismatch. With `skip_replaced`, a replayed batch omits the rows of any file
    that has since been replaced.
    """
    column_types = {**feed.needed_columns, **extra_columns}
    for file in list_complete_files(lake, [feed]):
        df = file.table.read()
        require_columns(df, column_types, file.table.path)
        for name, actual in df.dtypes:
            if (expected := column_types.get(name.lower(), actual)) != actual and (
                actual,
                expected,
            ) not in ALLOWED_TYPE_WIDENINGS:
                raise ChangedFileError(
                    f"{file.name} has {name} as {actual}, not {expected}; land it with --conform"
                )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    reader = lake.spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
    if limit_batches:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    df = reader.option("ignoreMissingFiles", skip_replaced).parquet(
        monthly_file_glob(lake, feed)
    )
    return df.withColumn("file_month", month_of_scanned_file())


def read_trip_stream(lake: Lake, skip_replaced: bool = False) -> DataFrame:
    """Stream trips from all feeds, cleaned with the same rules as the batch pipeline.

    No watermark is set. Trips arrive weeks late and some timestamps are years in the future, so a
    watermark would drop valid trips.
    """
    streams = {
        feed: read_raw_stream(lake, feed, skip_replaced=skip_replaced) for feed in FEEDS
    }
    return union_all(
        clean(raw_df, feed, keep=["file_month"]) for feed, raw_df in streams.items()
    )


def list_complete_files(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> list[MonthlyFile]:
    """List the landed files. Raise if any is incomplete, as a stream would reread its rows when landing is retried."""
    if incomplete_files := [
        file.name for feed in feeds for file in list_partially_landed_files(lake, feed)
    ]:
        raise UnfinishedTableError(
            f"Landing {', '.join(incomplete_files)} didn't finish; land it again"
        )
    return [file for feed in feeds for file in list_monthly_files(lake, feed)]


def require_files_unchanged(
    lake: Lake, job: str, files: Sequence[MonthlyFile], remember: bool = False
) -> None:
    """Raise if any file changed after the job read it. Set `remember` to record the versions about to be read."""
    versions_path = StoragePath(
        lake.spark, f"{lake.checkpoint(job)}/file_versions.json"
    )
    recorded = json.loads(versions_path.read_text() or "{}")
    current = {file.name: file.table.version() for file in files}
    if changed_files := [
        name
        for name, version in current.items()
        if recorded.get(name, version) != version
    ]:
        raise ChangedFileError(
            f"{', '.join(changed_files)} changed after the stream {job} read it, and would count twice. "
            f"To build the job's tables anew, move {lake.checkpoint(job)} away"
        )
    if remember and current.keys() - recorded.keys():
        versions_path.write_text(json.dumps(recorded | current))
