import random
from datetime import timedelta

import numpy as np
import pytest

from tests.checking import assert_same_rows
from tests.records import app, app_trips, to_datetime
from triplake.analytics.comparisons import compare_providers, compute_revenue_bridge

CHEAP, DEAR = (1, 2), (1, 3)


def make_app_trips(trip_date, route_fares):
    return [
        app(f"{trip_date} 08:00", route=route, fare=fare) for route, fare in route_fares
    ]


@pytest.mark.parametrize(
    ("january", "effects"),
    [
        ([(CHEAP, 10.0), (DEAR, 30.0)] * 2, (0.0, 40.0, 0.0, 0.0)),
        ([(DEAR, 30.0), (DEAR, 30.0)], (0.0, 0.0, 20.0, 0.0)),
        ([(CHEAP, 11.0), (DEAR, 33.0)], (0.0, 0.0, 0.0, 4.0)),
    ],
    ids=["volume", "mix", "price"],
)
def test_revenue_bridge_isolates_volume_mix_and_price_effects(spark, january, effects):
    records = make_app_trips(
        "2023-12-05", [(CHEAP, 10.0), (DEAR, 30.0)]
    ) + make_app_trips("2024-01-05", january)
    bridge_df = compute_revenue_bridge(app_trips(spark, records)).drop(
        "provider", "trip_month"
    )

    assert_same_rows(
        bridge_df, [(40.0, *effects, 40.0 + sum(effects), 2, len(january))]
    )


def test_shorter_month_at_same_daily_rate_has_only_calendar_effect(spark):
    records = make_app_trips("2024-01-05", [(CHEAP, 10.0)] * 31) + make_app_trips(
        "2024-02-05", [(CHEAP, 10.0)] * 29
    )
    bridge_df = compute_revenue_bridge(app_trips(spark, records)).drop(
        "provider", "trip_month"
    )

    assert_same_rows(bridge_df, [(310.0, -20.0, 0.0, 0.0, 0.0, 290.0, 31, 29)])


def test_standard_error_uses_paired_daily_differences_regardless_of_trip_count(spark):
    rng = random.Random(5)
    daily_base_fares = [rng.uniform(20, 60) for _ in range(30)]
    fares = np.array(
        [(base_fare + 1 + rng.gauss(0, 1), base_fare) for base_fare in daily_base_fares]
    )
    records = [
        app(
            to_datetime("2024-01-01 08:00") + timedelta(days=day),
            fare=fare,
            licence=licence,
        )
        for day, fare_pair in enumerate(fares.tolist())
        for licence, fare in zip(("HV0003", "HV0005"), fare_pair)
    ]
    metrics = {
        row.figure: row
        for row in compare_providers(app_trips(spark, records * 20)).collect()
    }
    fare_diffs = fares[:, 0] - fares[:, 1]

    assert metrics["avg_fare"].difference == pytest.approx(fare_diffs.mean())
    assert metrics["avg_fare"].standard_error == pytest.approx(
        fare_diffs.std(ddof=1) / np.sqrt(30)
    )
    assert (
        metrics["avg_fare"].is_significant
        and not metrics["minutes_per_mile"].is_significant
    )
