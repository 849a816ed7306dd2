"""Land source files unmodified in the raw zone. Landing is idempotent, and failures are isolated per file."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from triplake.concurrency import map_concurrently
from triplake.feeds import Feed
from triplake.operators.cleaning import require_columns
from triplake.sources.lake import Lake
from triplake.sources.raw_zone import monthly_file_name, list_monthly_files
from triplake.sources.scratch import staged
from triplake.sources.storage import StoragePath

log = logging.getLogger(__name__)

LANDED = "landed"
SKIPPED = "skipped"
FAILED = "failed"


class UnreachableSourceError(LookupError):
    """Raised when a requested source file is unavailable."""


@dataclass(frozen=True)
class Source:
    """A file to land: its name in the raw zone and a function that reads it as a DataFrame."""

    file_name: str
    open: Callable[[], DataFrame]

    @classmethod
    def from_parquet(cls, spark: SparkSession, file_name: str, path: str) -> "Source":
        return cls(file_name, lambda: spark.read.parquet(path))


class LandingResult(NamedTuple):
    """The result of landing a source. On failure, `row_count` is None; otherwise `error` is None."""

    file_name: str
    status: str
    row_count: int | None
    error: str | None = None


def land(lake: Lake, sources: Sequence[Source]) -> list[LandingResult]:
    """Copy each source into the raw zone in a separate Spark job, skipping those already landed.

    A file counts as landed only once its write completes, so failed or interrupted writes are
    retried on the next call.
    """
    duplicates = [
        name
        for name, count in Counter(source.file_name for source in sources).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"File names are listed more than once: {', '.join(duplicates)}"
        )
    StoragePath(lake.spark, lake.path("raw")).make_folder()

    def try_land(source: Source) -> LandingResult:
        try:
            return _land_source(lake, source)
        except Exception as error:
            message = f"{type(error).__name__}: {error}".splitlines()[0]
            log.warning("Could not land %s: %s", source.file_name, message)
            return LandingResult(source.file_name, FAILED, None, message)

    return map_concurrently(lake.spark, try_land, sources)


def land_again(lake: Lake, feed: Feed, month: date, raw: DataFrame) -> None:
    """Write `raw` as the feed's file for `month`. An existing file is overwritten only after `raw` is fully staged."""
    require_columns(raw, feed.needed_columns, f"The new {feed.name} file")
    if existing_files := list_monthly_files(lake, feed, month.replace(day=1)):
        existing_files[0].table.overwrite(staged(raw))
    else:
        lake.raw(monthly_file_name(feed, month)).overwrite(raw)


def require_landed(results: Sequence[LandingResult]) -> None:
    """Raise if any source failed to land. Use this in jobs that need every source to produce correct output."""
    errors = [
        f"{result.file_name} ({result.error})"
        for result in results
        if result.status == FAILED
    ]
    if errors:
        raise UnreachableSourceError(f"Could not land {', '.join(errors)}")


def _land_source(lake: Lake, source: Source) -> LandingResult:
    target = lake.raw(source.file_name)
    if target.is_finished():
        return LandingResult(source.file_name, SKIPPED, target.read().count())
    df = source.open()
    if df.isEmpty():
        raise UnreachableSourceError("the source has no rows")
    return LandingResult(source.file_name, LANDED, target.overwrite(df))
