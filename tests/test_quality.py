"""Tests for the data quality checks, using synthetic data with known anomalies."""

import math
from datetime import timedelta

import pytest

from tests.checking import assert_same_rows, collect_rows
from tests.records import (
    FEBRUARY,
    JANUARY,
    app,
    app_trips,
    to_datetime,
    create_df,
    metered,
)
from triplake import APP, METERED
from triplake.operators.cleaning import clean
from triplake.quality.acceptance import CHECKS, check_files
from triplake.quality.missing_rides import attribute_other_trips, estimate_outage_losses
from triplake.quality.restatements import summarise_corrections
from triplake.sources.dataset import clean_feeds


def test_summarise_corrections_classifies_each_changed_trip(spark):
    unchanged, withdrawn, added, repeated, corrected, same_key = (
        metered(f"2024-01-0{day} 08:00") for day in range(1, 7)
    )
    original = [
        unchanged,
        withdrawn,
        repeated,
        corrected,
        same_key,
        same_key | {"fare_amount": 11.0},
    ]
    restated = [
        unchanged,
        added,
        repeated,
        repeated,
        corrected | {"fare_amount": 12.5, "tip_amount": None},
    ]
    restated += [same_key | {"fare_amount": 30.0}]
    changes_df = summarise_corrections(
        *(create_df(spark, "metered_trips", rows) for rows in (original, restated)),
        METERED,
    )

    assert_same_rows(
        changes_df.drop("file_month"),
        [
            ("withdrawn", None, 1, 1, 0, -10.0),
            ("added", None, 1, 0, 1, 10.0),
            ("repeated", None, 1, 0, 1, 10.0),
            ("corrected", "fare_amount,tip_amount", 1, 1, 1, 2.5),
            ("unclear", None, 1, 2, 1, 9.0),
        ],
    )


def test_valid_file_passes_and_invalid_file_fails_all_checks(spark):
    valid = [app(f"2024-01-{day:02d} 08:00") for day in range(1, 32)]
    invalid = [
        app("2024-02-01 08:00", fare=fare, file_month=FEBRUARY)
        for fare in (1000.0, math.nan, 0.0)
    ]
    checks_df = check_files(
        {
            APP: create_df(
                spark, "app_trips", [*valid, *invalid, app(file_month=FEBRUARY)]
            )
        }
    )

    expected = [
        (month, name, month == JANUARY)
        for month in (JANUARY, FEBRUARY)
        for name in CHECKS
    ]
    assert_same_rows(checks_df.select("file_month", "check_name", "passed"), expected)


def test_outage_detection_ignores_market_wide_drops_and_low_volume_providers(spark):
    outage_hours = (10, 11, 12)
    storm_hours = (16, 17, 18)

    def get_ride_counts(hour):
        if hour in storm_hours:
            return {"HV0003": 1}
        return {
            "HV0003": 20,
            "HV0005": 0 if hour in outage_hours else 10,
            "HV0002": int(hour % 23 == 0),
        }

    records = [
        app(to_datetime("2024-01-10 00:30") + timedelta(hours=hour), licence=licence)
        for hour in range(24)
        for licence, ride_count in get_ride_counts(hour).items()
        for _ in range(ride_count)
    ]
    lost_rides = 60 * 180 / (len(records) - 180 - 60)

    expected = [
        (
            "lyft",
            to_datetime("2024-01-10 10:00"),
            to_datetime("2024-01-10 13:00"),
            60,
            lost_rides,
            10 * lost_rides,
            False,
        )
    ]
    assert_same_rows(estimate_outage_losses(app_trips(spark, records)), expected)


def hourly_trips(spark, get_ride_counts):
    """Build two days of trips from the per-provider counts that `get_ride_counts` returns for each hour."""
    licences = {"uber": "HV0003", "lyft": "HV0005", "via": "HV0004"}
    records = {METERED: [], APP: []}
    for hour in range(48):
        pickup = to_datetime("2024-01-10 00:30") + timedelta(hours=hour)
        for provider, ride_count in get_ride_counts(hour).items():
            feed, record = (
                (APP, app(pickup, licence=licences[provider]))
                if provider in licences
                else (METERED, metered(pickup))
            )
            records[feed] += [record] * ride_count
    records[APP][0] = records[APP][0] | {"base_passenger_fare": math.nan}
    records[APP] += [
        app(f"{year}-01-01 08:00", licence="HV0005") for year in (2009, 2033)
    ]
    return clean_feeds(
        {
            feed: create_df(spark, f"{feed.name}_trips", rows)
            for feed, rows in records.items()
        }
    )


@pytest.mark.parametrize(
    "survivor", ["yellow", "via"], ids=["whole feed", "two providers of a feed"]
)
def test_concurrent_outage_losses_are_estimated_per_provider(spark, survivor):
    trips_df = hourly_trips(
        spark,
        lambda hour: ({} if 10 <= hour < 13 else {"uber": 60, "lyft": 25})
        | {survivor: 15},
    )

    outage = (to_datetime("2024-01-10 10:00"), to_datetime("2024-01-10 13:00"), 45)
    assert_same_rows(
        estimate_outage_losses(trips_df),
        [
            ("uber", *outage, 180.0, 1800.0, False),
            ("lyft", *outage, 75.0, 750.0, False),
        ],
    )


def test_provider_shutdown_is_open_ended_despite_outlier_timestamps(spark):
    trips_df = hourly_trips(spark, lambda hour: {"uber": 60, "lyft": 25 * (hour < 24)})

    expected = [
        (
            "lyft",
            to_datetime("2024-01-11 00:00"),
            to_datetime("2024-01-12 00:00"),
            1440,
            600.0,
            6000.0,
            True,
        )
    ]
    assert_same_rows(estimate_outage_losses(trips_df), expected)


def test_provider_without_competitors_has_no_outages(spark):
    assert (
        collect_rows(
            estimate_outage_losses(app_trips(spark, [app(), app("2024-01-20 08:00")]))
        )
        == []
    )


def test_attribution_by_base_requires_unique_provider(spark):
    # The base numbers are fictitious.
    licensed = [
        ("HV0003", "B00001"),
        ("HV0003", "B00002"),
        ("HV0005", "B00002"),
        ("HV0004", None),
        ("HV0004", "??"),
    ]
    unmatched = [
        ("hv0005 ", "B00001"),
        (None, " b00001"),
        ("", "B00002"),
        (None, None),
        (None, "??"),
    ]
    records = [
        app(licence=licence, dispatching_base_num=base)
        for licence, base in licensed + unmatched
    ]
    trips_df = clean(
        create_df(spark, "app_trips", records),
        APP,
        keep=["hvfhs_license_num", "dispatching_base_num"],
    )

    expected = [
        ("lyft", "licence", 1, 10.0),
        ("uber", "base", 1, 10.0),
        ("other", "none", 3, 30.0),
    ]
    assert_same_rows(attribute_other_trips(trips_df), expected)
