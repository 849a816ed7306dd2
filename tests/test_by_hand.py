"""Test queries against hand-computed results, using records that cover boundary values and ties.

The reference SQL in `test_against_sql` could misinterpret a definition in the same way as the query, so these
results are derived independently from each definition. Unless overridden, each record is a ten-minute,
two-mile, ten-dollar trip from zone 1 to zone 2 on Wednesday 10 January 2024 at 8:00.
"""

import math
from datetime import date, timedelta

import pytest

from tests.checking import assert_same_rows, collect_rows, side_by_side
from tests.records import (
    FEBRUARY,
    JANUARY,
    MARCH,
    SCHEMAS,
    app,
    to_datetime,
    metered,
    write_data_folder,
)
from triplake.catalog import all_queries

LYFT, DAY = "HV0005", date(2024, 1, 10)
ZONES = [
    dict(zip(SCHEMAS["zones"].names, zone))
    for zone in [
        (1, "North", "Field", "airport"),
        (2, "South", "Market", "core"),
        (3, None, None, "Airport"),
    ]
]


def make_report_request(request_id, report_name, **parameters):
    return {"request_id": request_id, "report_name": report_name, **parameters}


def app_trip_with_wait(wait_seconds, **flags):
    return app(
        request_datetime=to_datetime("2024-01-10 08:00")
        - timedelta(seconds=wait_seconds),
        **flags,
    )


# Query name -> (input tables, expected rows, optional filter applied to the result before comparison).
CASES = {
    "trip_cube": (
        {
            "app_trips": [app(), app("2024-01-31 23:59:59", fare=30.0)],
            "metered_trips": [metered(route=(5, 2))],
        },
        [
            (None, None, None, None, 3, 50.0, 6.0, 30.0),
            (None, None, 8, None, 2, 20.0, 4.0, 20.0),
            (None, JANUARY, None, None, 3, 50.0, 6.0, 30.0),
            (None, JANUARY, 8, None, 2, 20.0, 4.0, 20.0),
            *[
                (provider, month, None, zone, 2, 40.0, 4.0, 20.0)
                for month in (None, JANUARY)
                for provider, zone in (("uber", None), ("uber", 1), (None, 1))
            ],
        ],
        "ride_count > 1",
    ),
    "deduplicate_app_trips": (
        {
            "app_trips": [
                app(file_month=FEBRUARY, tips=-0.0),
                app(),
                app(tolls=1.0, file_month=MARCH),
                app(licence="hv0003"),
            ],
        },
        [
            (
                licence,
                to_datetime("2024-01-10 08:00"),
                to_datetime("2024-01-10 08:10"),
                1,
                2,
                10.0,
                month,
                copies,
            )
            for licence, month, copies in (
                ("HV0003", JANUARY, 2),
                ("HV0003", MARCH, 1),
                ("hv0003", JANUARY, 1),
            )
        ],
    ),
    "validate_report_requests": (
        {
            "report_requests": [
                *[make_report_request(1, "top-routes", provider="", on_date="junk")]
                * 2,
                make_report_request(
                    2, "top-routes", provider=" Uber", row_limit="0200"
                ),
                make_report_request(3, "top-routes", provider="uber", row_limit="201"),
                make_report_request(4, "top-routes", row_limit=""),
                make_report_request(
                    5,
                    "rides-per-day",
                    start_date="2024-02-01",
                    end_date="2024-01-01",
                    row_limit="0",
                ),
                make_report_request(6, "rides-per-day", start_date="2023-02-29"),
                make_report_request(7, "rides-per-hour", on_date="2024-01-10"),
                make_report_request(8, "Top-Routes"),
            ]
        },
        [
            (1, "ok", None, None, None, 20),
            (2, "ok", " Uber", None, None, 200),
            (3, "bad_limit", None, None, None, None),
            (4, "bad_limit", None, None, None, None),
            (5, "ok", None, FEBRUARY, JANUARY, None),
            (6, "bad_date", None, None, None, None),
            (7, "ok", None, DAY, DAY, None),
            (8, "unknown_report", None, None, None, None),
        ],
    ),
    "reject_profile": (
        {
            "metered_trips": [
                metered(seconds=18_000, passenger_count=6),
                metered(tpep_dropoff_datetime=None),
                metered(miles=0.0, fare=0.0),
                metered(passenger_count=7),
                metered(seconds=59, miles=0.1),
                metered(miles=17.0),
            ]
        },
        [
            ("metered", JANUARY, "null_keys", 6, 1, 1, 5),
            ("metered", JANUARY, "distance", 6, 1, 1, 4),
            ("metered", JANUARY, "fare", 6, 1, 0, 4),
            ("metered", JANUARY, "passengers", 6, 1, 1, 3),
            ("metered", JANUARY, "duration", 6, 2, 1, 2),
            ("metered", JANUARY, "speed", 6, 2, 1, 1),
        ],
    ),
    "raw_column_profile": (
        {
            "app_trips": [
                app(tips=tip, licence=licence)
                for tip, licence in (
                    (0.0, "a"),
                    (-0.0, "A"),
                    (math.nan, ""),
                    (math.nan, "a "),
                    (None, "a"),
                    (2.5, None),
                )
            ]
        },
        [
            ("app", JANUARY, "tips", 6, 1, 3, 0.0, 2.5),
            ("app", JANUARY, "hvfhs_license_num", 6, 1, 4, None, None),
        ],
        "column_name IN ('tips', 'hvfhs_license_num', 'file_month')",
    ),
    "restatement_diff": (
        {
            "metered_trips": [
                *[metered()] * 3,
                metered(fare=7.0),
                metered(file_month=FEBRUARY),
            ],
            "metered_restated": [
                *[metered()] * 2,
                metered(fare=7.125),
                metered(tpep_pickup_datetime=None, fare=None),
            ],
        },
        [(JANUARY, DAY, 2, 2, 1, -9.88), (JANUARY, None, 0, 0, 1, 0.0)],
    ),
    "fare_reversal_matching": (
        {
            "metered_trips": [
                *[metered(vendorid=None)] * 3,
                *[metered(vendorid=None, fare=-10.0, miles=0.0, file_month=FEBRUARY)]
                * 2,
                *[metered(fare=fare) for fare in (-10.0, 5.0, 6.0, 0.0, math.inf)],
            ]
        },
        [(DAY, 5, 3, 2, 1, 41.0, 20.0)],
    ),
    "fare_total_check": (
        {
            "metered_trips": [
                *[
                    metered(total_amount=total)
                    for total in (11.004, 11.005, 10.5, None, 1e9 + 1)
                ],
                metered(total_amount=11.0, extra=math.nan, vendorid=None),
            ]
        },
        [(1, None, 5, 2, 1, 1, -49), (None, None, 1, 1, 0, 0, 0)],
    ),
    "stray_date_audit": (
        {
            "app_trips": [
                app(),
                app("2024-01-31 23:59:59"),
                app("2024-02-01 00:00"),
                app("2022-12-31 08:00"),
                app(fare=0.0),
            ],
        },
        [
            ("app", JANUARY, JANUARY, 0, 2, 20.0, 0.5),
            ("app", JANUARY, FEBRUARY, 1, 1, 10.0, 0.25),
            ("app", JANUARY, date(2022, 12, 1), -13, 1, 10.0, 0.25),
        ],
    ),
    "zone_reference_check": (
        {
            "app_trips": [
                app(route=(9, 9)),
                app("2024-01-12 08:00", route=(3, 9), fare=5.0),
                app(),
            ],
            "zones": ZONES,
        },
        [
            (
                "app",
                "pickup",
                9,
                1,
                10.0,
                to_datetime("2024-01-10 08:00"),
                to_datetime("2024-01-10 08:00"),
            ),
            (
                "app",
                "dropoff",
                9,
                2,
                15.0,
                to_datetime("2024-01-10 08:00"),
                to_datetime("2024-01-12 08:00"),
            ),
        ],
    ),
    "monthly_fare_drift": (
        {
            "app_trips": [
                *[app(fare=fare) for fare in (4.99, 100.0)],
                *[app("2024-02-10 08:00", fare=fare) for fare in (5.0, 900.0)],
                app("2024-04-10 08:00"),
            ]
        },
        [("uber", FEBRUARY, 2, 2, 2 / 12.5 * math.log(3))],
    ),
    "daily_market_share": (
        {
            "app_trips": [*[app()] * 3, app(licence=LYFT, fare=50.0)],
            "metered_trips": [metered(fare=20.0)],
        },
        [
            (DAY, "uber", 3, 60.0, 75.0, 30.0),
            (DAY, "lyft", 1, 20.0, 25.0, 50.0),
            (DAY, "yellow", 1, 20.0, None, 20.0),
        ],
    ),
    "daily_demand_trend": (
        {
            "app_trips": [
                app(f"2024-{day} 08:00") for day in ("01-25", "01-25", "01-26", "02-01")
            ]
        },
        [
            ("uber", date(2024, 1, 25), 2, 2 / 7, 0, None, 20.0),
            ("uber", date(2024, 1, 26), 1, 3 / 7, 0, None, 30.0),
            ("uber", FEBRUARY, 1, 2 / 7, 2, 0.5, 10.0),
        ],
    ),
    "zone_peak_hours": (
        {
            "app_trips": [
                *[app(f"2024-01-12 {hour}:00") for hour in (23, 23, 12, 11, 10)],
                app("2024-01-13 00:00", route=(9, 1)),
            ],
            "zones": ZONES,
        },
        [
            (1, "weekday", 1, "Field", 23, 2, 0.4),
            (1, "weekday", 2, "Field", 10, 1, 0.2),
            (1, "weekday", 3, "Field", 11, 1, 0.2),
            (9, "weekend", 1, None, 0, 1, 1.0),
        ],
    ),
    "zone_demand_spikes": (
        {
            "app_trips": [
                app(pickup, route=(zone, 1))
                for zone, pickup, rides in [
                    *[
                        (1, "2024-01-01 00:30", 12),
                        (1, "2024-01-29 00:00", 9),
                        (1, "2024-01-28 23:00", 9),
                    ],
                    *[(2, "2024-01-22 00:30", 12), (2, "2024-01-29 00:00", 8)],
                    *[(3, "2024-01-15 00:30", 60), (3, "2024-01-29 00:00", 29)],
                ]
                for _ in range(rides)
            ]
        },
        [(1, to_datetime("2024-01-29 00:00"), 9, 3.0, 3.0)],
    ),
    "daypart_fares": (
        {
            "app_trips": [
                app(f"2024-01-10 {time}", fare=fare)
                for times, fare in (
                    (("07:00", "08:59"), 20.0),
                    (("17:00", "19:59"), 40.0),
                    (("22:00", "01:59"), 30.0),
                )
                for time in times
            ]
            + [
                app(f"2024-01-10 {time}")
                for time in ("02:00", "06:59", "09:00", "16:59", "20:00", "21:59")
            ]
        },
        [
            ("uber", "morning_rush", 2, 1.0, 20.0, 10.0, 1.0),
            ("uber", "evening_rush", 2, 2 / 3, 40.0, 20.0, 2.0),
            ("uber", "late_night", 2, 0.5, 30.0, 15.0, 1.5),
            ("uber", "off_peak", 6, 0.4, 10.0, 5.0, 0.5),
        ],
    ),
    "distance_band_mix": (
        {
            "app_trips": [
                app(miles=miles, seconds=3_600)
                for miles in (0.5, 1.0, 1.5, 2.0, 5.0, 10.0, 20.0, 80.0)
            ]
        },
        [
            ("uber", band, rides, rides / 8, rides / 8, 10.0, per_mile)
            for band, rides, per_mile in (
                (0, 1, 20.0),
                (1, 2, 8.0),
                (2, 1, 5.0),
                (5, 1, 2.0),
                (10, 1, 1.0),
                (20, 2, 0.2),
            )
        ],
    ),
    "zone_surge_index": (
        {
            "app_trips": [
                app(),
                app("2024-01-10 09:00", fare=30.0),
                app("2024-01-10 08:59", licence=LYFT, fare=60.0),
            ]
        },
        [
            (1, to_datetime("2024-01-10 08:00"), 2, 70.0, 80.0, 0.875),
            (1, to_datetime("2024-01-10 09:00"), 1, 30.0, 20.0, 1.5),
        ],
    ),
    "route_price_gap": (
        {
            "app_trips": [
                *[app(), app(fare=30.0), app("2024-02-02 08:59", licence=LYFT)],
                *[
                    app("2024-01-10 09:00", fare=45.0),
                    app("2024-01-10 09:00", licence=LYFT, fare=35.0),
                ],
                *[
                    app("2024-01-10 10:00", fare=500.0),
                    app("2024-01-10 10:00", licence="hv0005"),
                ],
            ]
        },
        [(1, 2, 2, 5, 30.0, 20.0, 1.5)],
    ),
    "tipping_by_provider": (
        {
            "app_trips": [app(tips=None), app(tips=4.0)],
            "metered_trips": [
                metered(tip_amount=None),
                metered(tip_amount=4.0),
                metered(tip_amount=None, payment_type=2),
            ],
        },
        [
            ("uber", None, 2, 1, 0.5, 2.0, 20.0),
            ("yellow", None, 2, 1, 1.0, 4.0, 40.0),
            ("yellow", 2, 1, 1, None, None, None),
        ],
    ),
    "all_in_trip_prices": (
        {
            "app_trips": [
                app(tips=1.0, tolls=2.0, sales_tax=1.0, bcf=2.0, airport_fee=4.0)
            ],
            "metered_trips": [metered(extra=2.0, mta_tax=3.0, total_amount=14.0)],
        },
        [
            ("uber", JANUARY, 1, 10.0, 1.0, 2.0, 3.0, 4.0, None, 20.0, 0.5, 10.0),
            ("yellow", JANUARY, 1, 10.0, 1.0, 0.0, 3.0, 2.0, 14.0, 16.0, 0.625, 8.0),
        ],
    ),
    "driver_pay_share": (
        {
            "app_trips": [
                *[
                    app("2024-01-08 00:00", driver_pay=10.0),
                    app("2024-01-14 23:59", driver_pay=12.0),
                    app(),
                ],
                app("2024-01-15 00:00", driver_pay=-1.0),
            ]
        },
        [
            ("uber", date(2024, 1, 8), 2, 20.0, 22.0, 1.1, 66.0, 1),
            ("uber", date(2024, 1, 15), 1, 10.0, -1.0, -0.1, -6.0, 0),
        ],
    ),
    "top_routes_per_provider": (
        {
            "app_trips": [
                app(route=route)
                for route in [
                    (2, 1),
                    (2, 1),
                    (1, 9),
                    (1, 2),
                    *((n, 1) for n in range(10, 31)),
                ]
            ],
            "zones": ZONES,
        },
        [
            ("uber", 1, 2, 1, "Market", "Field", 2, 10.0, 0.08),
            ("uber", 2, 1, 2, "Field", "Market", 1, 10.0, 0.12),
            ("uber", 3, 1, 9, "Field", None, 1, 10.0, 0.16),
            ("uber", 20, 26, 1, None, "Field", 1, 10.0, 0.84),
        ],
        "route_rank NOT BETWEEN 4 AND 19",
    ),
    "airport_routes": (
        {
            "app_trips": [
                app(route=(1, 1)),
                app(route=(3, 1)),
                app(route=(9, 1), fare=20.0),
                app(route=(3, 2)),
            ],
            "zones": ZONES,
        },
        [
            (1, "from", "North", "uber", 1, 10.0, 2.0, 10.0),
            (1, "to", "North", "uber", 1, 10.0, 2.0, 10.0),
            (1, "to", None, "uber", 2, 15.0, 2.0, 10.0),
        ],
    ),
    "borough_flow_matrix": (
        {
            "app_trips": [
                app(route=(1, 3)),
                app(route=(1, 9), licence=None),
                app(route=(1, 1)),
                app(licence=LYFT),
            ],
            "metered_trips": [metered(route=(8, 1))],
            "zones": ZONES,
        },
        [
            ("North", None, 2, 0, 1, 0, 0, 0, 1, 1, 0.5),
            ("North", "North", 1, 0, 1, 0, 0, 0, 0, 1, 0.25),
            ("North", "South", 1, 0, 0, 1, 0, 0, 0, 0, 0.25),
            (None, "North", 1, 1, 0, 0, 0, 0, 0, 2, 1.0),
        ],
    ),
    "zone_net_flow": (
        {
            "app_trips": [
                app(route=(1, 1)),
                app("2024-01-10 08:50"),
                app("2024-01-10 23:55"),
            ]
        },
        [
            (1, to_datetime("2024-01-10 08:00"), 2, 1, -1, -1),
            (1, to_datetime("2024-01-10 23:00"), 1, 0, -1, -2),
            (2, to_datetime("2024-01-10 09:00"), 0, 1, 1, 1),
            (2, to_datetime("2024-01-11 00:00"), 0, 1, 1, 1),
        ],
    ),
    "special_service_levels": (
        {
            "app_trips": [
                *[
                    app_trip_with_wait(
                        seconds, wav_request_flag="Y", wav_match_flag="Y"
                    )
                    for seconds in (100, 300, -1)
                ],
                app_trip_with_wait(
                    0,
                    wav_request_flag="Y",
                    shared_request_flag="Y",
                    shared_match_flag="Y",
                ),
                app_trip_with_wait(60, wav_request_flag="y"),
            ]
        },
        [
            ("uber", "wheelchair", True, 3, 2, 200.0, 100, 300, 0.75),
            ("uber", "wheelchair", False, 1, 1, 0.0, 0, 0, 0.25),
            ("uber", "shared", True, 1, 1, 0.0, 0, 0, 1.0),
            ("uber", "standard", True, 1, 1, 60.0, 60, 60, 1.0),
        ],
    ),
    "stream_top_routes": (
        {
            "app_trips": [app(route=(zone // 2, zone)) for zone in range(12)],
            "metered_trips": [metered(route=(5, 11), file_month=FEBRUARY)],
        },
        [
            (DAY, 1, 5, 11, 2),
            *[(DAY, zone + 2, zone // 2, zone, 1) for zone in range(9)],
        ],
    ),
    "stream_zone_demand": (
        {
            "app_trips": [app()],
            "metered_trips": [
                metered("2024-01-10 07:59:59.999999", fare=30.0, file_month=FEBRUARY)
            ],
        },
        [
            (
                1,
                to_datetime(f"2024-01-10 {start}"),
                to_datetime(f"2024-01-10 {start}") + timedelta(hours=1),
                rides,
                fare,
            )
            for start, rides, fare in [
                *[("07:00", 1, 30.0), ("08:00", 1, 10.0)],
                *[("07:15", 2, 20.0), ("07:30", 2, 20.0), ("07:45", 2, 20.0)],
            ]
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dirs = {
        name: write_data_folder(tmp_path_factory.mktemp(name), **case[0])
        for name, case in CASES.items()
    }

    def run_query(name):
        _, _, *filters = CASES[name]
        return collect_rows(
            all_queries()[name]
            .run(spark, data_dirs[name])
            .filter(" AND ".join(filters) or "true")
        )

    with side_by_side(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(request, results, name):
    assert_same_rows(results[request.node.name].result(), CASES[name][1])
