"""Entry points for running the reports on a data directory. Each first materialises the gold tables it reads.

To query an existing lake, call `gold_reports` and `request_log` directly.
"""

from pyspark.sql import DataFrame, SparkSession

from triplake.feeds import APP, FEEDS, Feed
from triplake.operators.totals import as_totals
from triplake.plans.gold import (
    DOW_DEMAND,
    PROVIDER_SUMMARY,
    RIDES_PER_HOUR,
    TOP_ROUTES,
    Rollup,
    store_gold,
)
from triplake.reports import gold_reports, request_log
from triplake.reports.gold_reports import DEFAULT_LIMIT, MAX_LIMIT, DateLike
from triplake.sources.dataset import read_table, read_trips
from triplake.sources.lake import Lake


def _build_lake_with_rollup(
    rollup: Rollup, spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...] = FEEDS
) -> Lake:
    lake = Lake.scratch(spark)
    rollup.store(lake, as_totals(read_trips(spark, data_dir, feeds)))
    return lake


def report_rides_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride count, mean fare and revenue per date and provider."""
    return gold_reports.rides_per_day(
        _build_lake_with_rollup(RIDES_PER_HOUR, spark, data_dir)
    )


def report_rides_per_day_filtered(
    spark: SparkSession,
    data_dir: str,
    provider: str | None = "uber",
    start_date: DateLike = "2024-01-20",
    end_date: DateLike = "2024-02-10",
) -> DataFrame:
    """Return daily ride count, mean fare and revenue for one provider within a date range."""
    lake = _build_lake_with_rollup(RIDES_PER_HOUR, spark, data_dir)
    return gold_reports.rides_per_day(lake, provider, start_date, end_date)


def report_rides_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's demand by hour of day, across all dates."""
    return gold_reports.rides_per_hour(
        _build_lake_with_rollup(RIDES_PER_HOUR, spark, data_dir)
    )


def report_rides_per_hour_filtered(
    spark: SparkSession,
    data_dir: str,
    provider: str | None = "",
    on_date: DateLike = "2024-02-14",
) -> DataFrame:
    """Return each provider's hourly demand for a single date."""
    return gold_reports.rides_per_hour(
        _build_lake_with_rollup(RIDES_PER_HOUR, spark, data_dir), provider, on_date
    )


def report_provider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all providers by rides, fares, tips, distance, duration, revenue and speed."""
    return gold_reports.provider_summary(
        _build_lake_with_rollup(PROVIDER_SUMMARY, spark, data_dir)
    )


def report_uber_vs_lyft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Uber and Lyft, including tip rate and fare per mile."""
    return gold_reports.head_to_head(
        _build_lake_with_rollup(PROVIDER_SUMMARY, spark, data_dir, (APP,))
    )


def report_top_routes(
    spark: SparkSession, data_dir: str, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top route-provider combinations by ride count."""
    return gold_reports.top_routes(
        _build_lake_with_rollup(TOP_ROUTES, spark, data_dir), limit=limit
    )


def report_top_routes_filtered(
    spark: SparkSession,
    data_dir: str,
    provider: str | None = "lyft",
    limit: int | None = MAX_LIMIT,
) -> DataFrame:
    """Return one provider's routes from the top 500 across all providers."""
    return gold_reports.top_routes(
        _build_lake_with_rollup(TOP_ROUTES, spark, data_dir), provider, limit
    )


def report_day_of_week(
    spark: SparkSession, data_dir: str, provider: str | None = None
) -> DataFrame:
    """Return ride count, mean fare and day name per day of week and provider."""
    return gold_reports.day_of_week(
        _build_lake_with_rollup(DOW_DEMAND, spark, data_dir), provider
    )


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and parsed filters of each logged report request."""
    return request_log.validate_requests(read_table(spark, data_dir, "report_requests"))


def answer_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response row count and totals for each logged 'rides-per-day' request."""
    hourly_gold = RIDES_PER_HOUR.read(
        _build_lake_with_rollup(RIDES_PER_HOUR, spark, data_dir)
    )
    return request_log.answer_daily_requests(
        read_table(spark, data_dir, "report_requests"), hourly_gold
    )


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, response row count and total rides for each logged request, across all six reports."""
    lake = Lake.scratch(spark)
    store_gold(lake, read_trips(spark, data_dir, keep=["file_month"]))
    return request_log.answer_requests(
        read_table(spark, data_dir, "report_requests"), lake
    )
