"""Load manifests that track which raw files the tables were built from, so only changed data is rebuilt."""

import json
from collections.abc import Iterable

from triplake.plans.gold import BY_HOUR, is_gold_complete
from triplake.sources.lake import Lake
from triplake.sources.raw_zone import MonthlyFile
from triplake.sources.table import UnfinishedTableError

MANIFEST_METADATA_KEY = "receipts"

# Maps each raw file name to its fingerprint.
LoadManifest = dict[str, str]


def build_manifest(files: Iterable[MonthlyFile]) -> LoadManifest:
    return {file.name: file.receipt() for file in files}


def read_gold_manifest(lake: Lake) -> LoadManifest:
    """Return the manifest of files loaded into gold, or an empty manifest if any gold table is incomplete."""
    if not is_gold_complete(lake):
        return {}
    try:
        return json.loads(BY_HOUR.table(lake).read_note(MANIFEST_METADATA_KEY) or "{}")
    except json.JSONDecodeError:
        return {}


def write_gold_manifest(lake: Lake, manifest: LoadManifest) -> None:
    """Store the manifest with the hourly aggregates, so starting a gold rebuild invalidates it immediately."""
    BY_HOUR.table(lake).write_note(MANIFEST_METADATA_KEY, json.dumps(manifest))


def require_loaded_files_complete(lake: Lake) -> None:
    """Raise if a raw file loaded into gold is partially overwritten, as a rebuild would silently drop its month."""
    incomplete = [
        name
        for name in read_gold_manifest(lake)
        if lake.raw(name).exists() and not lake.raw(name).is_finished()
    ]
    if incomplete:
        raise UnfinishedTableError(
            f"Replacing {', '.join(incomplete)} didn't finish; restate or land it again"
        )
