from datetime import date

import pytest

from tests.checking import collect_rows
from tests.records import app, app_trips, create_df
from triplake import Lake
from triplake.operators.totals import as_totals
from triplake.plans.gold import ROLLUPS, TOP_ROUTES
from triplake.reports import gold_reports
from triplake.reports.request_log import answer_requests
from triplake.sources.table import UnfinishedTableError


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    records = [app("2024-01-31 08:00", fare=10.0)] * 3 + [
        app("2024-01-31 09:00", fare=30.0),
        app("2024-02-01 08:00", fare=20.0),
        app("2024-02-01 08:00", licence="HV0005", fare=10.0, miles=1.0, tips=5.0),
        app("2024-02-04 08:00", licence="HV0005", fare=90.0, miles=3.0, tips=None),
        app("2024-02-04 08:00", licence="HV0004"),
    ]
    lake = Lake(spark, str(tmp_path_factory.mktemp("gold")))
    for rollup in ROLLUPS:
        rollup.store(lake, as_totals(app_trips(spark, records)))
    return lake


def rides(report_df):
    return sum(row.total_rides for row in report_df.collect())


@pytest.mark.parametrize(
    ("parameters", "expected_rides"),
    [
        ({}, 8),
        ({"provider": "", "start_date": "", "end_date": None}, 8),
        ({"provider": "lyft"}, 2),
        ({"provider": "Lyft"}, 0),
        # Synthetic SQL injection attempt.
        ({"provider": "x' OR '1'='1"}, 0),
        ({"start_date": "2024-02-01"}, 4),
        ({"end_date": date(2024, 2, 1)}, 6),
        ({"provider": "uber", "start_date": "2024-01-31", "end_date": "2024-01-31"}, 4),
        ({"start_date": "2024-02-04", "end_date": "2024-01-31"}, 0),
    ],
)
def test_daily_filters(gold, parameters, expected_rides):
    assert rides(gold_reports.rides_per_day(gold, **parameters)) == expected_rides


def test_hourly_and_weekday_filters(gold):
    assert rides(gold_reports.rides_per_hour(gold, on_date="2024-02-01")) == 2
    assert rides(gold_reports.rides_per_hour(gold, "uber", "2024-02-01")) == 1
    assert collect_rows(gold_reports.day_of_week(gold, "lyft")) == [
        (1, "lyft", 1, 90.0, "Sunday"),
        (5, "lyft", 1, 10.0, "Thursday"),
    ]


@pytest.mark.parametrize(
    "day",
    ["2024-02-30", "20240201", "2024-2-1", "2024-W05-4", " 2024-02-01", "yesterday"],
)
def test_rejects_malformed_date(gold, day):
    with pytest.raises(ValueError, match="end_date"):
        gold_reports.rides_per_day(gold, end_date=day)
    with pytest.raises(ValueError, match="on_date"):
        gold_reports.rides_per_hour(gold, on_date=day)


@pytest.mark.parametrize("limit", ["", 0, 201, -1, 1.5, "ten", True])
def test_rejects_limit_outside_1_to_200(gold, limit):
    with pytest.raises(ValueError, match="limit"):
        gold_reports.top_routes(gold, limit=limit)


def test_mean_fares_are_unweighted_means_of_hourly_means(gold):
    assert collect_rows(gold_reports.rides_per_day(gold, "uber"))[0] == (
        date(2024, 1, 31),
        "uber",
        4,
        20.0,
        60.0,
    )
    assert collect_rows(gold_reports.rides_per_hour(gold, "uber"))[0] == (
        8,
        "uber",
        4,
        15.0,
        10.0,
    )


def test_head_to_head_uses_ratios_of_means(gold):
    lyft, uber = gold_reports.head_to_head(gold).collect()

    assert (lyft.provider, lyft.tip_rate_pct, lyft.fare_per_mile, uber.provider) == (
        "lyft",
        5.0,
        25.0,
        "uber",
    )
    assert gold_reports.head_to_head(gold, ["juno", "yellow"]).isEmpty()


def test_top_routes_filters_after_top_n_and_breaks_ties_by_zone(spark, lake):
    records = [app(route=(zone, 1)) for zone in range(499)] * 2
    records += [app(route=(zone, 1), licence="HV0005") for zone in (9, 8, 7)]
    TOP_ROUTES.store(lake, as_totals(app_trips(spark, records)))

    assert [
        row.pickup_location_id
        for row in gold_reports.top_routes(lake, "lyft", 200).collect()
    ] == [7]
    assert [
        gold_reports.top_routes(lake, limit=limit).count() for limit in (1, "200", None)
    ] == [1, 200, 20]


def test_comparison_request_returns_not_found_when_both_providers_are_missing(
    spark, lake
):
    for rollup in ROLLUPS:
        rollup.store(lake, as_totals(app_trips(spark, [app(licence="HV0004")])))
    requests = [
        {"request_id": request_id, "report_name": name}
        for request_id, name in enumerate(gold_reports.REPORTS)
    ]
    responses_df = answer_requests(
        create_df(spark, "report_requests", requests), lake
    ).drop("request_id")

    expected = dict.fromkeys(gold_reports.REPORTS, ("ok", 1, 1)) | {
        "uber-vs-lyft": ("not_found", None, None)
    }
    assert {row[0]: row[1:] for row in collect_rows(responses_df)} == expected


def test_report_raises_when_gold_table_is_missing(lake):
    with pytest.raises(UnfinishedTableError, match="provider_summary"):
        gold_reports.provider_summary(lake)
