"""Incremental loads that add or replace one month at a time, at a cost independent of the lake's history."""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from triplake.concurrency import map_concurrently
from triplake.feeds import FEEDS, Feed
from triplake.plans.gold import (
    GRAINS,
    ROLLUPS,
    Grain,
    is_gold_complete,
    refresh_gold,
    require_single_writer,
    store_gold,
)
from triplake.plans.receipts import (
    read_gold_manifest,
    build_manifest,
    write_gold_manifest,
)
from triplake.plans.silver import (
    create_missing_silver,
    read_silver,
    replace_silver_month,
)
from triplake.sources.lake import Lake
from triplake.sources.landing import land_again
from triplake.sources.raw_zone import MonthlyFile, list_monthly_files

log = logging.getLogger(__name__)


def list_pending_files(
    lake: Lake, feeds: Sequence[Feed] = FEEDS, month: date | None = None
) -> list[MonthlyFile]:
    """List landed files that are new or changed compared with the gold manifest, optionally for a single month."""
    manifest = read_gold_manifest(lake)
    landed_files = [
        file for feed in feeds for file in list_monthly_files(lake, feed, month)
    ]
    return [file for file in landed_files if manifest.get(file.name) != file.receipt()]


def load_month(
    lake: Lake, month: date, feeds: Sequence[Feed] = FEEDS
) -> dict[str, int]:
    """Load one month's raw files into silver and gold, without reading any other month's trips.

    Each step overwrites the month's previous output, so an interrupted load can be recovered by rerunning it.
    A completed load records its files in the manifest, and later loads skip them. Feeds without a file for
    the month are left unchanged. Returns the number of rows written per silver table.
    """
    require_single_writer(lake)
    month = month.replace(day=1)
    files = list_pending_files(lake, feeds, month)
    if not files:
        log.info("There are no new files for %s", month)
        return {}

    manifest = read_gold_manifest(lake) | build_manifest(files)
    changed_feeds = [file.feed for file in files]
    row_counts = map_concurrently(
        lake.spark, partial(replace_silver_month, lake), files
    )
    if is_gold_complete(lake):
        file_keys = [(feed.name, month) for feed in changed_feeds]
        map_concurrently(
            lake.spark, lambda grain: replace_totals(lake, grain, file_keys), GRAINS
        )
        totals = {grain: grain.table(lake).read() for grain in GRAINS}
        map_concurrently(
            lake.spark,
            lambda rollup: refresh_gold(lake, rollup, totals[rollup.grain], [month]),
            ROLLUPS,
        )
    else:
        create_missing_silver(lake)
        store_gold(lake, read_silver(lake))
    write_gold_manifest(lake, manifest)
    return {
        feed.silver_table: row_count
        for feed, row_count in zip(changed_feeds, row_counts)
    }


def load_new_months(lake: Lake) -> dict[date, dict[str, int]]:
    """Load every month that has a new or changed file, oldest first. Returns the row counts written per month."""
    return {
        month: load_month(lake, month)
        for month in sorted({file.month for file in list_pending_files(lake)})
    }


def replace_month(
    lake: Lake, feed: Feed, month: date, raw: DataFrame
) -> dict[str, int]:
    """Land `raw` as the feed's file for `month`, replacing any existing file, and load it.

    The raw zone is updated too, so a later full run produces the same tables.
    """
    require_single_writer(lake)
    land_again(lake, feed, month, raw)
    return load_month(lake, month, [feed])


def replace_totals(
    lake: Lake, grain: Grain, file_keys: Collection[tuple[str, date]]
) -> None:
    """Recompute totals from silver and overwrite the partitions for the given (feed name, month) pairs."""
    table = grain.table(lake)
    partitions = [(feed, month.isoformat()) for feed, month in file_keys]
    table.replace_partitions(
        grain.rows_to_store(read_silver(lake).filter(table.in_partitions(partitions))),
        partitions,
    )
