"""Clean raw trip records: standardise column names, derive measures and apply validation rules.

All transformations are row-wise, so they need no shuffle and work for both batch and streaming.
Duplicates, out-of-range dates and unknown zones are not filtered; `triplake.quality` reports on those.
"""

from collections.abc import Iterable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.feeds import ROUTE_COLUMNS, TIME_COLUMNS, Feed
from triplake.functions import clock

# Validation rules for trips, in the order in which violations are reported.
# A null input violates a rule, and Spark treats NaN as greater than any number.
RULES = {
    "null_keys": " AND ".join(
        f"{column} IS NOT NULL" for column in (*TIME_COLUMNS, *ROUTE_COLUMNS)
    ),
    "distance": "trip_distance > 0",
    "fare": "fare_amount > 0",
    "passengers": "passenger_count >= 1 AND passenger_count <= 6",
    "duration": "trip_duration_minutes >= 1 AND trip_duration_minutes <= 300",
    "speed": "speed_mph < 100",
}

# Added to the duration when computing speed, to avoid division by zero for zero-duration trips.
SPEED_GUARD_HOURS = 0.001


class MissingColumnsError(ValueError):
    """Raised when raw data is missing required columns."""


def get_feed_rules(feed: Feed) -> dict[str, str]:
    """Return the validation rules that apply to a feed, in order."""
    return {
        name: condition
        for name, condition in RULES.items()
        if name not in feed.waived_rules
    }


def require_columns(raw: DataFrame, required: Iterable[str], label: str) -> None:
    """Raise `MissingColumnsError` listing any missing required columns. Matching is case-insensitive."""
    present = {column.lower() for column in raw.columns}
    missing = [column for column in required if column.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{label} lacks the needed columns: {', '.join(missing)}"
        )


def conform(raw: DataFrame, feed: Feed, label: str | None = None) -> DataFrame:
    """Check that the feed's required columns exist and cast them to their declared types.

    Source schemas drift between months, such as from int to bigint. Values that can't be cast
    become null.
    """
    require_columns(raw, feed.needed_columns, label or f"The {feed.name} feed")
    actual_types = {column.lower(): spark_type for column, spark_type in raw.dtypes}
    casts = {
        column: F.col(column).try_cast(spark_type)
        for column, spark_type in feed.needed_columns.items()
        if actual_types[column] != spark_type
    }
    return raw.withColumns(casts) if casts else raw


@cache
def _derived_columns() -> dict[str, Column]:
    minutes = (
        clock.epoch_second("dropoff_datetime") - clock.epoch_second("pickup_datetime")
    ) / 60
    return {
        "pickup_hour": clock.hour_of_day("pickup_datetime"),
        "pickup_day_of_week": clock.day_of_week("pickup_datetime"),
        "trip_duration_minutes": minutes,
        "speed_mph": F.col("trip_distance") / (minutes / 60 + SPEED_GUARD_HOURS),
    }


def standardise(raw: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Map every raw row to the common trip schema, plus `feed` and the raw columns named in `keep`."""
    require_columns(raw, keep, f"The {feed.name} feed")
    select_exprs = [
        f"{expression} AS {column}" for column, expression in feed.mapping.items()
    ]
    return (
        conform(raw, feed)
        .selectExpr(f"'{feed.name}' AS feed", *keep, *select_exprs)
        .withColumns(_derived_columns())
    )


def passes_all_rules(feed: Feed) -> Column:
    """Return a predicate that is true for valid standardised rows, and false or null otherwise."""
    return F.expr(
        " AND ".join(f"({condition})" for condition in get_feed_rules(feed).values())
    )


def violates_rule(rule: str) -> Column:
    """Return a predicate that is true if a standardised row violates the rule. Never null."""
    return F.expr(f"({RULES[rule]}) IS NOT TRUE")


def clean(raw: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Return the standardised rows that pass all of the feed's rules."""
    return standardise(raw, feed, keep).filter(passes_all_rules(feed))


def get_rejected_rows(
    raw: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Return exactly the rows that `clean` drops, each with its comma-separated `broken_rules`."""
    violations = F.concat_ws(
        ",", *[F.when(violates_rule(rule), rule) for rule in get_feed_rules(feed)]
    )
    rejected = standardise(raw, feed, keep).filter(
        ~passes_all_rules(feed).eqNullSafe(True)
    )
    return rejected.withColumn("broken_rules", violations)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, widening mismatched types and keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
