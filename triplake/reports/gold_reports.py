"""The six standard reports. Each reads a single materialised gold table and never scans the trips.

Filters set to None or an empty string are ignored. Parameter values become literals in the plan, which
prevents SQL injection. An invalid date or limit, including an empty limit, raises `ValueError`.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.numbers import stable_round
from triplake.functions.parsing import DATE_PATTERN
from triplake.plans.gold import DOW_DEMAND, PROVIDER_SUMMARY, RIDES_PER_HOUR, TOP_ROUTES
from triplake.sources.lake import Lake

DEFAULT_LIMIT = 20
MAX_LIMIT = 200
COMPARED_PROVIDERS = ("uber", "lyft")

# Ordered by day-of-week number (1 = Sunday).
DAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]

# Provider report metrics: name -> (SQL expression over the gold table, decimal places).
PROVIDER_METRICS = {
    "avg_fare_usd": ("avg_fare", 2),
    "avg_tip_usd": ("avg_tip", 2),
    "tip_rate_pct": ("try_divide(avg_tip, avg_fare) * 100", 1),
    "avg_distance_miles": ("avg_distance_miles", 2),
    "fare_per_mile": ("try_divide(avg_fare, avg_distance_miles)", 2),
    "avg_duration_min": ("avg_duration_min", 1),
    "total_revenue_usd": ("total_revenue", 2),
    "avg_speed_mph": ("avg_speed_mph", 1),
}

DateLike = date | str | None


def rides_per_day(
    lake: Lake,
    provider: str | None = None,
    start_date: DateLike = None,
    end_date: DateLike = None,
) -> DataFrame:
    """Return ride count, mean fare and revenue per date and provider over an inclusive date range.

    The mean fare is an unweighted mean of hourly means, so each hour counts equally regardless of volume.
    """
    return (
        _read_hourly_rows(
            lake,
            provider,
            _parse_date(start_date, "start_date"),
            _parse_date(end_date, "end_date"),
        )
        .groupBy("trip_date", "provider")
        .agg(
            F.sum("ride_count").alias("total_rides"),
            stable_round(F.avg("avg_fare"), 2).alias("avg_fare_usd"),
            stable_round(F.sum("total_revenue"), 2).alias("total_revenue_usd"),
        )
        .orderBy("trip_date", "provider")
    )


def rides_per_hour(
    lake: Lake, provider: str | None = None, on_date: DateLike = None
) -> DataFrame:
    """Return ride count, mean fare and mean duration per hour of day and provider, for one date or all dates.

    The means are unweighted means of per-date means, so each date with trips in that hour counts equally.
    """
    report_date = _parse_date(on_date, "on_date")
    return (
        _read_hourly_rows(lake, provider, report_date, report_date)
        .groupBy("pickup_hour", "provider")
        .agg(
            F.sum("ride_count").alias("total_rides"),
            stable_round(F.avg("avg_fare"), 2).alias("avg_fare_usd"),
            stable_round(F.avg("avg_duration_min"), 1).alias("avg_duration_min"),
        )
        .orderBy("pickup_hour", "provider")
    )


def provider_summary(lake: Lake) -> DataFrame:
    """Return ride count, revenue and per-trip means for each provider, sorted by ride count descending."""
    metrics = _read_provider_metrics(lake, without=("tip_rate_pct", "fare_per_mile"))
    return metrics.orderBy(F.desc("total_rides"), "provider")


def head_to_head(
    lake: Lake, providers: Sequence[str] = COMPARED_PROVIDERS
) -> DataFrame:
    """Compare the given providers. Tip rate and fare per mile are ratios of the unrounded means."""
    metrics = _read_provider_metrics(lake, without=("avg_tip_usd", "avg_speed_mph"))
    return metrics.filter(F.col("provider").isin(*providers)).orderBy("provider")


def top_routes(
    lake: Lake, provider: str | None = None, limit: int | str | None = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top `limit` (1 to 200) route-provider combinations by ride count.

    The gold table holds only the top 500 across all providers, so filtering on a small provider may return
    fewer than `limit` rows. `analytics.routes.top_routes_per_provider` has no such cutoff.
    """
    row_limit = _parse_limit(limit)
    return (
        _filter_by_provider(TOP_ROUTES.read(lake), provider)
        .select(
            *TOP_ROUTES.keys,
            F.col("ride_count").alias("total_rides"),
            stable_round("avg_fare", 2).alias("avg_fare_usd"),
            stable_round("avg_duration_min", 1).alias("avg_duration_min"),
        )
        .orderBy(F.desc("total_rides"), *TOP_ROUTES.keys)
        .limit(row_limit)
    )


def day_of_week(lake: Lake, provider: str | None = None) -> DataFrame:
    """Return ride count, mean fare and day name per day of week and provider, starting with Sunday."""
    day_name = F.get(F.lit(DAY_NAMES), F.col("pickup_day_of_week") - 1)
    return (
        _filter_by_provider(DOW_DEMAND.read(lake), provider)
        .select(
            *DOW_DEMAND.keys,
            F.col("ride_count").alias("total_rides"),
            stable_round("avg_fare", 2).alias("avg_fare_usd"),
            F.coalesce(day_name, F.lit("?")).alias("day_name"),
        )
        .orderBy(*DOW_DEMAND.keys)
    )


# Report registry: public name -> (function, supported parameters).
REPORTS = {
    "rides-per-day": (rides_per_day, ("provider", "start_date", "end_date")),
    "rides-per-hour": (rides_per_hour, ("provider", "on_date")),
    "provider-summary": (provider_summary, ()),
    "uber-vs-lyft": (head_to_head, ()),
    "top-routes": (top_routes, ("provider", "limit")),
    "day-of-week": (day_of_week, ("provider",)),
}


def _read_hourly_rows(
    lake: Lake, provider: str | None, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Read the hourly table filtered by provider and date range, with partition pruning on `trip_month`."""
    hourly = _filter_by_provider(RIDES_PER_HOUR.table(lake).read(), provider)
    if start_date:
        hourly = hourly.filter(
            (F.col("trip_month") >= start_date.replace(day=1))
            & (F.col("trip_date") >= start_date)
        )
    if end_date:
        hourly = hourly.filter(
            (F.col("trip_month") <= end_date) & (F.col("trip_date") <= end_date)
        )
    return hourly


def _read_provider_metrics(lake: Lake, without: Sequence[str]) -> DataFrame:
    metric_columns = [
        stable_round(F.expr(expression), decimals).alias(name)
        for name, (expression, decimals) in PROVIDER_METRICS.items()
        if name not in without
    ]
    return PROVIDER_SUMMARY.read(lake).select(
        "provider", "total_rides", *metric_columns
    )


def _filter_by_provider(df: DataFrame, provider: str | None) -> DataFrame:
    return df.filter(F.col("provider") == F.lit(provider)) if provider else df


def _parse_date(value: DateLike, parameter: str) -> date | None:
    if not value:
        return None
    error = ValueError(
        f"{parameter} must be a real day written YYYY-MM-DD, not {value!r}"
    )
    if not re.fullmatch(DATE_PATTERN, str(value)):
        raise error
    try:
        return date.fromisoformat(str(value))
    except ValueError:
        raise error from None


def _parse_limit(value: int | str | None) -> int:
    if value is None:
        return DEFAULT_LIMIT
    if not re.fullmatch("[0-9]+", str(value)) or not 1 <= int(value) <= MAX_LIMIT:
        raise ValueError(
            f"limit must be a whole number from 1 to {MAX_LIMIT}, not {value!r}"
        )
    return int(value)
