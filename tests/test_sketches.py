import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np

from tests.checking import assert_same_rows, collect_rows, get_sql_rows
from tests.records import app, app_trips
from triplake.sketches import estimates, queries


def test_fare_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = (
        "SELECT provider, pickup_hour, list(fare_amount) FROM trips GROUP BY ALL"
    )
    fares = {
        (provider, hour): np.sort(values)
        for provider, hour, values in get_sql_rows(data_dir, exact_sql)
    }
    actual = collect_rows(queries.approx_fare_quantiles(spark, data_dir))

    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(values)) for key, values in fares.items()],
    )
    for provider, hour, ride_count, *quantiles in actual:
        for probability, estimate in zip(estimates.FARE_QUANTILES.values(), quantiles):
            min_rank = max(math.floor((probability - 0.005) * ride_count), 1)
            allowed_fares = fares[provider, hour][
                min_rank - 1 : math.ceil((probability + 0.005) * ride_count) + 1
            ]
            assert np.isclose(
                allowed_fares, estimate, rtol=0, atol=0, equal_nan=True
            ).any()


def test_nan_fares_rank_above_infinity(spark):
    fares = [math.nan] * 5 + [10.0] * 80 + [math.inf] * 15
    quantiles_df = estimates.estimate_fare_quantiles(
        app_trips(spark, [app(fare=fare) for fare in fares])
    )

    assert_same_rows(quantiles_df, [("uber", 8, 100, 10.0, math.inf, math.nan)])


def test_distinct_route_estimates_are_within_five_percent(spark, data_dir):
    route_expr = "concat(pickup_location_id, '>', dropoff_location_id)"
    exact_sql = (
        f"SELECT provider, trip_date, list({route_expr}) FROM trips GROUP BY ALL"
    )
    routes = {
        (provider, day): values
        for provider, day, values in get_sql_rows(data_dir, exact_sql)
    }
    actual = collect_rows(queries.approx_distinct_routes(spark, data_dir))

    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(values)) for key, values in routes.items()],
    )
    for provider, day, _, *approx_counts in actual:
        for days, estimate in zip((1, 7), approx_counts):
            exact = len(
                {
                    route
                    for lag in range(days)
                    for route in routes.get((provider, day - timedelta(lag)), [])
                }
            )
            assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_route_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    trips_df = spark.range(250_000).selectExpr(
        "'uber' AS provider",
        "TIMESTAMP_NTZ '2024-01-10 08:00:00' AS pickup_datetime",
        "id DIV 500 AS pickup_location_id",
        "id % 500 AS dropoff_location_id",
    )
    sketches_df = estimates.daily_route_sketches(trips_df)

    assert len(sketches_df.first().sketch) < 17_000
    assert (
        abs(estimates.estimate_distinct_routes(sketches_df).first().routes_7d - 250_000)
        < 0.05 * 250_000
    )


def test_stratified_sample_covers_every_stratum_and_estimates_revenue(
    spark, sample_dir
):
    columns = "pickup_datetime, pickup_location_id, dropoff_location_id, trip_distance, fare_amount"
    population = get_sql_rows(
        sample_dir, f"SELECT provider, trip_date, {columns} FROM trips"
    )
    fares = defaultdict(list)
    for trip in population:
        fares[trip[:2]].append(trip[-1])
    sample_sizes = {
        stratum: math.ceil(len(values) / 100) for stratum, values in fares.items()
    }
    sample = collect_rows(queries.stratified_trip_sample(spark, sample_dir))

    assert Counter(row[:-1] for row in sample) <= Counter(population)
    assert Counter(row[:2] for row in sample) == sample_sizes
    assert all(row[-1] == len(fares[row[:2]]) / sample_sizes[row[:2]] for row in sample)
    variance = sum(
        len(values)
        * (len(values) - sample_sizes[stratum])
        * np.var(values, ddof=1)
        / sample_sizes[stratum]
        for stratum, values in fares.items()
        if len(values) > 1
    )
    error = sum(row[-2] * row[-1] for row in sample) - sum(
        trip[-1] for trip in population
    )
    assert abs(error) < 5 * math.sqrt(variance)
