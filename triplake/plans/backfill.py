"""Backfill a month from an export in which every column is a string."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.feeds import Feed
from triplake.functions.parsing import parse_id, parse_number, parse_time
from triplake.operators.cleaning import require_columns
from triplake.plans.incremental import replace_month
from triplake.sources.lake import Lake

PARSERS = {"timestamp_ntz": parse_time, "bigint": parse_id, "double": parse_number}


def parse_text_export(export: DataFrame, feed: Feed) -> DataFrame:
    """Parse the export into the feed's raw types. Values are trimmed, and unparseable values become null.

    Columns that are strings in the feed's schema, such as the licence, are left unchanged.
    """
    require_columns(export, feed.needed_columns, "The text export")
    parsed_columns = {
        column: PARSERS[spark_type](F.trim(column))
        for column, spark_type in feed.needed_columns.items()
        if spark_type != "string"
    }
    return export.withColumns(parsed_columns)


def backfill_month(
    lake: Lake, feed: Feed, month: date, export: DataFrame
) -> dict[str, int]:
    """Land a text export as the feed's typed raw file for `month`, and load it into silver and gold.

    A rerun overwrites the month instead of appending to it. Returns the number of rows written per silver table.
    """
    return replace_month(lake, feed, month, parse_text_export(export, feed))
