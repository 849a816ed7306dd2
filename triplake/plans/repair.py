"""Repair silver and gold tables that are out of sync with the raw files."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Row

from triplake.concurrency import map_concurrently
from triplake.feeds import FEEDS
from triplake.plans.gold import GRAINS, ROLLUPS, Grain, require_single_writer
from triplake.plans.incremental import replace_totals
from triplake.plans.receipts import (
    read_gold_manifest,
    build_manifest,
    require_loaded_files_complete,
    write_gold_manifest,
)
from triplake.plans.reconciliation import audit_files
from triplake.plans.silver import (
    repair_silver,
    find_files_missing_from_silver,
    read_silver,
)
from triplake.sources.lake import Lake
from triplake.sources.raw_zone import MonthlyFile, list_monthly_files

LOADED = "loaded"
RELOADED = "reloaded"
KEPT = "kept"
REPAIR_ACTIONS = {
    "not_loaded": LOADED,
    "silver_differs": RELOADED,
    "raw_missing": RELOADED,
}


class RepairResult(NamedTuple):
    """The repair action taken for a raw file's silver partition."""

    feed: str
    file_month: date
    action: str


def repair_lake(
    lake: Lake, on_audit: Callable[[list[Row]], object] | None = None
) -> list[RepairResult]:
    """Audit the lake and rebuild only the missing or stale silver partitions, aggregates and gold tables.

    Unlike a refresh, this doesn't rely on fingerprints: it fully scans raw and silver once, so it also detects
    external corruption. Raw files are never modified, and trips from files removed from the raw zone are retained.
    Nothing is written if the lake is consistent, and an interrupted repair can be completed by rerunning it.

    `on_audit` is called with the audit rows, including `silver_revenue`. Their silver metrics remain valid for
    `KEPT` files, so callers can report on those without reading them again.
    """
    require_single_writer(lake)
    require_loaded_files_complete(lake)
    files = [file for feed in FEEDS for file in list_monthly_files(lake, feed)]
    # Unloaded files have no silver data to compare against, so only the load needs to scan them in full.
    unloaded_files = find_files_missing_from_silver(lake, files)
    # Loading any file rebuilds all gold tables, which makes the gold comparison unnecessary.
    audit_rows = audit_files(
        lake, with_revenue=True, skip=unloaded_files, compare_gold=not unloaded_files
    ).collect()
    if on_audit:
        on_audit(audit_rows)
    verdicts = {(row.feed, row.file_month): row.verdict for row in audit_rows}
    verdicts |= {(file.feed.name, file.month): "not_loaded" for file in unloaded_files}

    def get_action(file: MonthlyFile) -> str:
        return REPAIR_ACTIONS.get(verdicts.get((file.feed.name, file.month)), KEPT)

    def needs_load(file: MonthlyFile) -> bool:
        is_complete = (
            lake.silver(file.feed).is_finished()
            or file.silver_folder(lake).is_finished()
        )
        return get_action(file) != KEPT or not is_complete

    files_to_load = [file for file in files if needs_load(file)]
    map_concurrently(
        lake.spark,
        lambda feed: repair_silver(
            lake, feed, [f for f in files_to_load if f.feed is feed]
        ),
        FEEDS,
    )

    stale_file_keys = [
        key for key, verdict in verdicts.items() if verdict == "totals_differ"
    ]
    stale_file_keys += [(file.feed.name, file.month) for file in files_to_load]
    stale_tables = {
        name for row in audit_rows for name in (row.stale_gold or "").split(",")
    }

    def repair_gold(grain: Grain) -> None:
        has_new_totals = _repair_totals(lake, grain, stale_file_keys)
        for rollup in (r for r in ROLLUPS if r.grain is grain):
            if (
                has_new_totals
                or rollup.name in stale_tables
                or not rollup.table(lake).is_finished()
            ):
                rollup.store(lake, grain.table(lake).read())

    map_concurrently(lake.spark, repair_gold, GRAINS)
    if read_gold_manifest(lake) != build_manifest(files):
        write_gold_manifest(lake, build_manifest(files))
    return [
        RepairResult(file.feed.name, file.month, get_action(file)) for file in files
    ]


def _repair_totals(
    lake: Lake, grain: Grain, stale_file_keys: list[tuple[str, date]]
) -> bool:
    """Rebuild incomplete or stale aggregates at this grain and return whether anything was written."""
    if not grain.table(lake).is_finished():
        grain.table(lake).overwrite(grain.rows_to_store(read_silver(lake)))
        return True
    if stale_file_keys:
        replace_totals(lake, grain, stale_file_keys)
    return bool(stale_file_keys)
