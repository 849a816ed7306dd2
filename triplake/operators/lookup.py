"""Helpers for joining a large table to small lookup tables, such as per-key statistics and the zone table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.sources.scratch import checkpoint_and_measure

# About 100 MB in memory for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(
    df: DataFrame, row_count: int, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is within the limit.

    Above the limit no hint is added. Both sides of the join are then plain shuffles, which is the
    plan shape that adaptive query execution (AQE) needs to split a skewed key across tasks.
    """
    return F.broadcast(df) if row_count <= max_broadcast_rows else df


def materialise_lookup(
    df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, adding a broadcast hint if it is small enough.

    Spark can't estimate the size of a trip aggregate in advance, so it would otherwise shuffle all
    trips before choosing a broadcast join.
    """
    df, metrics = checkpoint_and_measure(df, count=F.count("*"))
    return broadcast_if_small(df, metrics["count"], max_broadcast_rows)


def prepare_stored_lookup(df: DataFrame) -> DataFrame:
    """Like `materialise_lookup`, but for data read directly from Parquet, where footers provide the row count."""
    return broadcast_if_small(df, df.count())


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to `lookup`, broadcasting `lookup` if it is small enough to avoid shuffling `facts`."""
    return facts.join(materialise_lookup(lookup), list(keys), how)


def with_zone(
    df: DataFrame, zones: DataFrame, location_column: str, **attributes: str
) -> DataFrame:
    """Add zone attributes by joining on `location_column`. Pass each attribute as `new_name="zone column"`.

    Attributes are null for unmatched zones. Spark auto-broadcasts the zone table based on its size on disk.
    """
    attribute_exprs = [f"{source} AS {name}" for name, source in attributes.items()]
    return df.join(
        zones.selectExpr(f"locationid AS {location_column}", *attribute_exprs),
        location_column,
        "left",
    )
