"""Run a streaming job on the available files, or replay historical data in publication order."""

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

from triplake.sources.dataset import RawFeeds, get_sources_by_month
from triplake.sources.lake import Lake
from triplake.sources.landing import land, require_landed

# Builds a stream over a lake's raw zone. The caller sets the trigger and starts the query.
StreamJob = Callable[[Lake], DataStreamWriter]


def process_available_files(lake: Lake, job: StreamJob) -> None:
    """Resume the job from its checkpoint, process all newly landed files, and stop."""
    query = job(lake).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(lake: Lake, job: StreamJob, raw_feeds: RawFeeds) -> None:
    """Land the feeds a month at a time, oldest first, restarting the job to catch up after each month."""
    for sources in get_sources_by_month(lake.spark, raw_feeds).values() or [[]]:
        require_landed(land(lake, sources))
        process_available_files(lake, job)
