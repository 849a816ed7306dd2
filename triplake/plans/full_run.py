"""A full pipeline run, raw to silver to gold, that can be interrupted at any point and resumed."""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.concurrency import MAX_CONCURRENT_JOBS
from triplake.feeds import FEEDS
from triplake.operators.cleaning import union_all
from triplake.plans.gold import (
    ROLLUPS,
    is_gold_complete,
    require_single_writer,
    store_gold,
)
from triplake.plans.receipts import (
    read_gold_manifest,
    build_manifest,
    require_loaded_files_complete,
    write_gold_manifest,
)
from triplake.plans.silver import read_silver, rebuild_silver
from triplake.session import configure_object_store
from triplake.sources.lake import Lake
from triplake.sources.landing import Source, land, require_landed
from triplake.sources.raw_zone import list_monthly_files
from triplake.sources.table import Table

log = logging.getLogger(__name__)


def run_pipeline(
    lake: Lake, sources: Sequence[Source] = (), resume: bool = False
) -> DataFrame:
    """Land the sources, then rebuild silver from the entire raw zone and gold from silver.

    With `resume`, a silver month or the entire gold layer is skipped if it is complete and was built from the
    current raw files with the current rules. Nothing is rebuilt if a source fails to land; to continue without
    it, call `land` first and pass no sources. Object store settings are read from the environment, if set.
    Returns the table inventory from `build_table_inventory`.
    """
    for step in iter_pipeline_steps(lake, sources, resume):
        log.info("%s is up to date", step)
    return build_table_inventory(lake)


def iter_pipeline_steps(
    lake: Lake,
    sources: Sequence[Source] = (),
    resume: bool = False,
    files_at_once: int = MAX_CONCURRENT_JOBS,
) -> Iterator[str]:
    """Run the steps of `run_pipeline` lazily, yielding each step's name once it completes."""
    configure_object_store(lake.spark)
    require_single_writer(lake)
    require_landed(land(lake, sources))
    require_loaded_files_complete(lake)
    yield "raw"

    manifest = {}
    for feed in FEEDS:
        files = list_monthly_files(lake, feed)
        manifest |= build_manifest(files)
        for file in rebuild_silver(lake, feed, files, resume, files_at_once):
            yield f"silver/{feed.silver_table}/{file.month}"
        yield f"silver/{feed.silver_table}"

    if not (resume and is_gold_complete(lake) and read_gold_manifest(lake) == manifest):
        store_gold(lake, read_silver(lake))
        write_gold_manifest(lake, manifest)
    yield "gold"


def build_table_inventory(lake: Lake) -> DataFrame:
    """Return one row per silver and gold table, with its row count and the number of rides it represents."""

    def summarise_table(
        layer: str, name: str, table: Table, ride_count: Column
    ) -> DataFrame:
        return table.read().select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.coalesce(ride_count, F.lit(0)).alias("rides"),
        )

    silver_stats = [
        summarise_table("silver", feed.silver_table, lake.silver(feed), F.count("*"))
        for feed in FEEDS
    ]
    gold_stats = [
        summarise_table(
            "gold", rollup.name, rollup.table(lake), F.sum(rollup.rides_column)
        )
        for rollup in ROLLUPS
    ]
    return union_all(silver_stats + gold_stats)
