"""Entry points for running the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from triplake.feeds import APP, METERED
from triplake.operators.cleaning import union_all
from triplake.quality import (
    acceptance,
    billing,
    clean_trips,
    missing_rides,
    raw_files,
    rejects,
    restatements,
)
from triplake.sources.dataset import read_feed, read_feeds, read_table, read_trips
from triplake.sources.lake import Lake


def reject_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning rule rejects, independently and in sequence, per feed and monthly file."""
    return union_all(
        rejects.reject_profile(raw, feed)
        for feed, raw in read_feeds(spark, data_dir).items()
    )


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw rows into silver and quarantine, and return the quarantined rows with their rule violations."""
    lake = Lake.scratch(spark)
    rejects.store_silver_and_quarantine(lake, read_feeds(spark, data_dir))
    return rejects.quarantine_table(lake).read().select(*rejects.QUARANTINE_COLUMNS)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and numeric range of each column in each monthly file."""
    return union_all(
        raw_files.profile_columns(raw, feed)
        for feed, raw in read_feeds(spark, data_dir).items()
    )


def file_acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each monthly file for loading: check rejects, out-of-month dates, missing days and sudden changes."""
    return acceptance.check_files(read_feeds(spark, data_dir))


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily diff between `metered_restated` and the metered files it replaces."""
    restated = read_table(spark, data_dir, "metered_restated")
    return restatements.compute_daily_diff(
        read_feed(spark, data_dir, METERED), restated, METERED
    )


def restatement_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the trips that `metered_restated` withdraws, adds, repeats or corrects, and the changed columns."""
    restated = read_table(spark, data_dir, "metered_restated")
    return restatements.summarise_corrections(
        read_feed(spark, data_dir, METERED), restated, METERED
    )


def fare_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise metered charges later voided by a negative fare, and their revenue, per date."""
    return billing.match_reversals(read_feed(spark, data_dir, METERED))


def fare_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise metered bills whose total doesn't match their line items, by meter vendor and payment type."""
    return billing.check_totals(read_feed(spark, data_dir, METERED))


def stray_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean trips in each monthly file whose pickup falls outside the file's month."""
    return clean_trips.summarise_pickup_months(
        read_trips(spark, data_dir, keep=["file_month"])
    )


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone IDs that clean trips reference but that are missing from the zone table."""
    return clean_trips.find_unknown_zones(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def feed_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in which a provider reported no trips."""
    return clean_trips.find_outages(read_trips(spark, data_dir))


def outage_lost_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect statistically significant reporting gaps and estimate the rides and revenue missing from each."""
    return missing_rides.estimate_outage_losses(read_trips(spark, data_dir))


def other_provider_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute trips with a missing or malformed licence to providers, by licence or dispatching base."""
    trips = read_trips(
        spark, data_dir, [APP], keep=["hvfhs_license_num", "dispatching_base_num"]
    )
    return missing_rides.attribute_other_trips(trips)


def monthly_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each provider's fare distribution."""
    return clean_trips.compute_fare_drift(read_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is more than twice, or less than half, the median for their route."""
    return clean_trips.find_fare_outliers(read_trips(spark, data_dir))
