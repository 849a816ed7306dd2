"""Landing files whose columns and types have changed in one standard layout, so that all months read alike."""

import json
import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from triplake.feeds import Feed
from triplake.operators.cleaning import require_columns, union_all
from triplake.sources.lake import Lake
from triplake.sources.landing import (
    LANDED,
    LandingResult,
    Source,
    UnreachableSourceError,
    land,
)
from triplake.sources.raw_zone import list_monthly_files

log = logging.getLogger(__name__)

MISSING_COLUMNS = "lost_columns"
SCHEMA_CHANGES_METADATA_KEY = "layout_changes"


def get_canonical_schema(lake: Lake, feed: Feed) -> StructType:
    """The columns of the feed's oldest landed file, with those that cleaning needs in their declared types."""
    for oldest in list_monthly_files(lake, feed):
        stored = [
            name for name in oldest.table.schema().names if name != MISSING_COLUMNS
        ]
        return oldest.read().select(*map(_quoted_column, stored)).schema
    raise UnreachableSourceError(
        f"No {feed.name} file has landed yet, so there is no layout to follow"
    )


def land_with_schema(
    lake: Lake, feed: Feed, sources: Sequence[Source], layout: StructType
) -> list[LandingResult]:
    """Like `land`, but each file is written as `in_layout` gives it. Sources of one name are parts of one file.

    A file that lacks a column which cleaning needs fails, and the others go on. How a file differed from the
    layout is logged, and kept for `landed_changes`.
    """
    parts = defaultdict(list)
    changes = defaultdict(dict)
    for source in sources:
        parts[source.file_name].append(source)

    def open_file(name: str) -> DataFrame:
        delivered = [source.open() for source in parts[name]]
        for rows in delivered:
            require_columns(rows, feed.needed_columns, name)
            changes[name] |= layout_changes(rows.schema, layout)
        if changes[name]:
            log.warning("The layout of %s has changed: %s", name, changes[name])
        return union_all(conform_to_schema(rows, layout) for rows in delivered)

    outcomes = land(lake, [Source(name, partial(open_file, name)) for name in parts])
    for outcome in outcomes:
        if outcome.status == LANDED:
            lake.raw(outcome.file_name).write_note(
                SCHEMA_CHANGES_METADATA_KEY, json.dumps(changes[outcome.file_name])
            )
    return outcomes


def read_schema_changes(lake: Lake, file_name: str) -> dict[str, str]:
    """The `layout_changes` of a file as it was delivered."""
    return json.loads(
        lake.raw(file_name).read_note(SCHEMA_CHANGES_METADATA_KEY) or "{}"
    )


def layout_changes(found: StructType, layout: StructType) -> dict[str, str]:
    """For each column that differs, in lower case: 'missing', 'extra' or 'retyped from <its type>'."""
    delivered, standard = (
        {field.name.lower(): field.dataType for field in each}
        for each in (found, layout)
    )
    changes = {name: "missing" for name in standard if name not in delivered}
    for name, kind in delivered.items():
        if kind != standard.get(name):
            changes[name] = (
                f"retyped from {kind.simpleString()}" if name in standard else "extra"
            )
    return changes


def conform_to_schema(rows: DataFrame, layout: StructType) -> DataFrame:
    """The rows in the layout's columns and types, matched by name. Missing columns are null and extra ones go.

    A value that its new type can't hold, such as 1.5 passengers, becomes null, and `lost_columns` names the
    columns of a row in which that happened.
    """
    delivered = {field.name.lower(): field for field in rows.schema}
    columns, lost = [], []
    for field in layout:
        found = delivered.get(field.name.lower())
        if found is None:
            value = F.lit(None).cast(field.dataType)
        elif found.dataType == field.dataType:
            value = _quoted_column(found.name)
        else:
            value = _cast_or_null(
                _quoted_column(found.name), found.dataType, field.dataType
            )
            lost.append(
                F.when(
                    value.isNull() & _quoted_column(found.name).isNotNull(), field.name
                )
            )
        columns.append(value.alias(field.name))
    return rows.select(
        *columns, F.nullif(F.concat_ws(",", *lost), F.lit("")).alias(MISSING_COLUMNS)
    )


def _cast_or_null(value: Column, found: DataType, wanted: DataType) -> Column:
    converted = value.try_cast(wanted)
    if isinstance(found, FractionalType) and isinstance(wanted, IntegralType):
        # A cast cuts off fractions, and takes 2^63 for the largest bigint.
        return F.when((converted == value) & (value < 2.0**63), converted)
    return converted


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
