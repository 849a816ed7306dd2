import math

import pytest
from pyspark.sql import functions as F

from tests.checking import collect_rows
from tests.records import app, app_trips, create_df, metered
from triplake import APP, METERED
from triplake.operators.cleaning import MissingColumnsError, clean, get_rejected_rows

# Boundary cases as (record, violated rules); None means the record is valid.
CASES = [
    (metered(), None),
    (metered(pulocationid=None), "null_keys"),
    (metered(dolocationid=None), "null_keys"),
    (metered(tpep_pickup_datetime=None), "null_keys,duration,speed"),
    (metered(tpep_dropoff_datetime=None), "null_keys,duration,speed"),
    (metered(miles=0.01), None),
    (metered(miles=0.0), "distance"),
    (metered(miles=-1.0), "distance"),
    (metered(miles=None), "distance,speed"),
    (metered(miles=math.nan), "speed"),
    (metered(fare=0.01), None),
    (metered(fare=math.nan), None),
    (metered(fare=0.0), "fare"),
    (metered(fare=None), "fare"),
    (metered(passenger_count=0), "passengers"),
    (metered(passenger_count=6), None),
    (metered(passenger_count=7), "passengers"),
    (metered(passenger_count=None), "passengers"),
    (metered(miles=0.5, seconds=59), "duration"),
    (metered(miles=0.5, seconds=60), None),
    (metered("2024-01-10 10:00:00.900", miles=0.5, seconds=59.2), None),
    (metered("2024-01-10 10:00:00.000", miles=0.5, seconds=59.9), "duration"),
    (metered(seconds=18_000), None),
    (metered(seconds=18_001), "duration"),
    (metered(seconds=-300), "duration"),
    (metered(seconds=0), "duration,speed"),
    (metered(seconds=3600, miles=100.05), None),
    (metered(seconds=3600, miles=100.15), "speed"),
    (metered("2002-12-31 23:59"), None),
    (metered("2024-03-10 01:59:30", miles=0.5, seconds=3_630), None),
]


def test_each_row_is_valid_or_rejected_with_all_violated_rules(spark):
    raw_df = create_df(
        spark,
        "metered_trips",
        [record | {"vendorid": i} for i, (record, _) in enumerate(CASES)],
    )
    valid_rows = collect_rows(
        clean(raw_df, METERED, keep=["vendorid"]).select("vendorid", F.lit(None))
    )
    rejected_rows = collect_rows(
        get_rejected_rows(raw_df, METERED, keep=["vendorid"]).select(
            "vendorid", "broken_rules"
        )
    )

    assert sorted(valid_rows + rejected_rows) == [
        (i, rules) for i, (_, rules) in enumerate(CASES)
    ]


def test_derived_columns_use_wall_clock_time_truncated_to_seconds(spark):
    trips_df = app_trips(
        spark,
        [
            app("2024-01-07 23:59:59.900", seconds=1799.2, miles=10.0),
            app("2024-01-06 00:00"),
        ],
    )
    derived_df = trips_df.select(
        "pickup_hour", "pickup_day_of_week", "trip_duration_minutes", "speed_mph"
    )

    assert collect_rows(derived_df) == [
        (23, 1, 30.0, 10 / (30 / 60 + 0.001)),
        (0, 7, 10.0, 2 / (10 / 60 + 0.001)),
    ]


def test_provider_mapping_requires_exact_licence_match(spark):
    provider_by_licence = {
        "HV0002": "juno",
        "HV0003": "uber",
        "HV0004": "via",
        "HV0005": "lyft",
    }
    provider_by_licence |= dict.fromkeys(
        ["HV0009", "hv0003", "HV0005 ", "", None], "other"
    )
    trips_df = app_trips(
        spark, [app(licence=licence) for licence in provider_by_licence]
    )

    assert [trip.provider for trip in trips_df.collect()] == list(
        provider_by_licence.values()
    )


def test_null_tip_defaults_to_zero_for_app_trips_only(spark):
    metered_trip = clean(
        create_df(spark, "metered_trips", [metered(tip_amount=None)]), METERED
    ).first()
    app_trip = app_trips(spark, [app(tips=None)]).first()

    assert (metered_trip.tip_amount, metered_trip.passenger_count) == (None, 1)
    assert (app_trip.tip_amount, app_trip.passenger_count) == (0.0, None)


def test_columns_are_resolved_case_insensitively_and_cast(spark):
    raw_df = create_df(
        spark, "app_trips", [app(fare=10.0), app(fare=20.0)]
    ).withColumns(
        {
            "PULocationID": F.col("pulocationid").cast("int"),
            "tips": F.expr("IF(base_passenger_fare = 10, 'x', '1.5')"),
        }
    )
    trips_df = clean(raw_df, APP).select("pickup_location_id", "tip_amount")

    assert trips_df.dtypes == [
        ("pickup_location_id", "bigint"),
        ("tip_amount", "double"),
    ]
    assert collect_rows(trips_df) == [(1, 0.0), (1, 1.5)]


def test_error_lists_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="app feed lacks the needed columns: trip_miles, tips"
    ):
        clean(create_df(spark, "app_trips", [app()]).drop("tips", "trip_miles"), APP)
