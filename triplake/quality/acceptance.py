"""Pre-load acceptance checks for monthly files, using per-file thresholds and month-over-month comparisons."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.feeds import FEEDS
from triplake.functions.numbers import is_finite
from triplake.functions.trips import trip_date
from triplake.operators.cleaning import passes_all_rules, standardise, union_all
from triplake.sources.dataset import RawFeeds
from triplake.sources.lake import Lake
from triplake.sources.raw_zone import list_monthly_files, read_monthly_files

# Check name -> (metric as a SQL expression over a file's aggregates, maximum allowed value).
CHECKS = {
    "rejected_share": ("1 - trips / raw_rows", 0.2),
    "stray_share": ("try_divide(stray_trips, trips)", 0.02),
    "days_without_trips": ("days_in_month - days_with_trips", 0),
    # Cleaning keeps non-finite fares, and a single one turns its provider's averages and revenue into NaN.
    "non_finite_fares": ("trips - priced_trips", 0),
    "daily_trips_change": (
        "abs(try_divide(daily_trips, previous_daily_trips) - 1)",
        0.3,
    ),
    "mean_fare_change": ("abs(try_divide(mean_fare, previous_mean_fare) - 1)", 0.2),
}


def check_files(
    raw_feeds: RawFeeds, checks: Mapping[str, tuple[str, float]] = CHECKS
) -> DataFrame:
    """Return one row per feed, file month and check, with the `measured` and `allowed` values and a `passed` flag.

    A metric that can't be computed, e.g. because the previous month has no file, is null and passes.
    The records are scanned once, and only their daily aggregates are shuffled.
    """
    month_index = F.year("file_month") * 12 + F.month("file_month")
    previous_month_window = (
        Window.partitionBy("feed").orderBy(month_index).rangeBetween(-1, -1)
    )
    file_stats = _compute_file_totals(raw_feeds).withColumns(
        {
            f"previous_{name}": F.max(name).over(previous_month_window)
            for name in ("daily_trips", "mean_fare")
        }
    )
    stack_args = ", ".join(
        f"'{name}', double({metric}), double({limit})"
        for name, (metric, limit) in checks.items()
    )
    return file_stats.selectExpr(
        "feed",
        "file_month",
        f"stack({len(checks)}, {stack_args}) AS (check_name, measured, allowed)",
    ).withColumn("passed", F.expr("(measured > allowed) IS NOT TRUE"))


def check_landed_month(lake: Lake, month: date) -> DataFrame:
    """Run the checks on one month's landed files, reading only that month and the previous one from the raw zone."""
    months = (month, (month - timedelta(days=1)).replace(day=1))
    files_by_feed = {
        feed: [file for file in list_monthly_files(lake, feed) if file.month in months]
        for feed in FEEDS
    }
    if not any(
        file.month == month for files in files_by_feed.values() for file in files
    ):
        raise ValueError(f"No file has landed for {month:%Y-%m}")
    raw_feeds = {
        feed: read_monthly_files(lake.spark, feed, files)
        for feed, files in files_by_feed.items()
    }
    return check_files(raw_feeds).filter(F.col("file_month") == month)


def _compute_file_totals(raw_feeds: RawFeeds) -> DataFrame:
    records = union_all(
        standardise(raw_df, feed, keep=["file_month"]).withColumn(
            "is_clean", passes_all_rules(feed)
        )
        for feed, raw_df in raw_feeds.items()
    )
    valid_fare = F.when(
        F.col("is_clean") & is_finite("fare_amount"), F.col("fare_amount")
    )
    daily_stats = records.groupBy("feed", "file_month", trip_date()).agg(
        F.count("*").alias("raw_rows"),
        F.count_if("is_clean").alias("trips"),
        F.count(valid_fare).alias("priced_trips"),
        F.sum(valid_fare).alias("fares"),
    )
    return (
        daily_stats.withColumn(
            "in_month", F.trunc("trip_date", "month") == F.trunc("file_month", "month")
        )
        .groupBy("feed", "file_month")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("raw_rows", "trips", "priced_trips", "fares")
            ],
            F.expr("sum(IF(in_month, 0, trips))").alias("stray_trips"),
            F.expr("count_if(in_month AND trips > 0)").alias("days_with_trips"),
        )
        .withColumn("days_in_month", F.dayofmonth(F.last_day("file_month")))
        .selectExpr(
            "*",
            "trips / days_in_month AS daily_trips",
            "try_divide(fares, priced_trips) AS mean_fare",
        )
    )
