"""Test each model's accuracy on held-out trips and check for target leakage."""

import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.checking import assert_same_rows, collect_rows, get_sql_rows
from tests.records import app, app_trips, create_df
from triplake import APP
from triplake.models import (
    anomalies,
    demand_forecast,
    destinations,
    duration,
    queries,
    tipping,
    zone_types,
)
from triplake.models.backtesting import model_table, split_train_test
from triplake.models.queries import FORECAST_START, TRAINING_CUTOFF
from triplake.sources.dataset import read_table, read_trips

BEFORE_CUTOFF_FILTER = f"pickup_datetime < DATE '{TRAINING_CUTOFF}'"


def read_model_metrics(lake, model):
    return model_table(lake, model.MODEL, "quality").read().first()


def override_post_cutoff_columns(trips_df, **overrides):
    train_df, test_df = split_train_test(trips_df, TRAINING_CUTOFF)
    return train_df.unionByName(
        test_df.withColumns({name: F.lit(value) for name, value in overrides.items()})
    )


def test_duration_model_beats_constant_pace_baseline_without_leakage(
    spark, lake, sample_dir
):
    trips_df = read_trips(spark, sample_dir)
    scored_pdf = duration.backtest(lake, trips_df, TRAINING_CUTOFF).toPandas()
    pace_sql = f"SELECT sum(trip_duration_minutes) / sum(trip_distance) FROM trips WHERE {BEFORE_CUTOFF_FILTER}"
    [(minutes_per_mile,)] = get_sql_rows(sample_dir, pace_sql)
    mae = (scored_pdf.predicted_minutes - scored_pdf.actual_minutes).abs().mean()
    baseline_mae = (
        (scored_pdf.trip_distance * minutes_per_mile - scored_pdf.actual_minutes)
        .abs()
        .mean()
    )

    assert [(len(scored_pdf),)] == get_sql_rows(
        sample_dir, f"SELECT count(*) FROM trips WHERE NOT {BEFORE_CUTOFF_FILTER}"
    )
    assert mae <= 0.5 * baseline_mae
    assert tuple(read_model_metrics(lake, duration)) == pytest.approx(
        (len(scored_pdf), mae, baseline_mae)
    )

    modified_df = override_post_cutoff_columns(
        trips_df, trip_duration_minutes=5.0, fare_amount=1.0, speed_mph=1.0
    )
    rescored_pdf = duration.backtest(lake, modified_df, TRAINING_CUTOFF).toPandas()
    assert np.allclose(
        np.sort(rescored_pdf.predicted_minutes), np.sort(scored_pdf.predicted_minutes)
    )


def test_saved_duration_model_scores_unseen_zones_and_extreme_distances(spark, lake):
    constant_pace_records = [
        app(miles=miles, seconds=miles * 200) for miles in (1.0, 2.0, 4.0, 8.0)
    ]
    duration.train(lake, app_trips(spark, constant_pace_records * 200))
    edge_cases = [
        app(route=(77, 88), miles=3.0),
        app(miles=1e-300),
        app(miles=490.0, seconds=18_000),
    ]
    predictions = [
        trip.predicted_minutes
        for trip in duration.predict(lake, app_trips(spark, edge_cases)).collect()
    ]

    assert predictions == pytest.approx([10.0, 1.0, 300.0], rel=0.05)


def test_tip_model_meets_auc_and_calibration_thresholds_without_leakage(
    spark, lake, sample_dir
):
    trips_df = read_trips(spark, sample_dir, [APP])
    zones_df = read_table(spark, sample_dir, "zones")
    scored_pdf = tipping.backtest(lake, trips_df, zones_df, TRAINING_CUTOFF).toPandas()
    num_tipped = scored_pdf.tipped.sum()
    auc = (
        scored_pdf.tip_probability.rank()[scored_pdf.tipped].mean()
        - (num_tipped + 1) / 2
    ) / (len(scored_pdf) - num_tipped)

    counts_sql = f"SELECT count(*), count(*) FILTER (tip_amount > 0) FROM trips WHERE feed = 'app' AND NOT {BEFORE_CUTOFF_FILTER}"
    assert [(len(scored_pdf), num_tipped)] == get_sql_rows(sample_dir, counts_sql)
    assert auc >= 0.65
    assert scored_pdf.tip_probability.mean() == pytest.approx(
        scored_pdf.tipped.mean(), abs=0.02
    )
    assert read_model_metrics(lake, tipping).area_under_roc == pytest.approx(
        auc, abs=0.001
    )

    modified_df = override_post_cutoff_columns(trips_df, tip_amount=9.0)
    rescored_pdf = tipping.backtest(
        lake, modified_df, zones_df, TRAINING_CUTOFF
    ).toPandas()
    assert np.allclose(
        np.sort(rescored_pdf.tip_probability), np.sort(scored_pdf.tip_probability)
    )


def test_predictions_stay_in_range_on_edge_case_trips(spark, awkward_dir):
    assert (
        queries.trip_duration_model(spark, awkward_dir)
        .toPandas()
        .predicted_minutes.between(1, 300)
        .all()
    )
    assert (
        queries.tip_propensity_model(spark, awkward_dir)
        .toPandas()
        .tip_probability.between(0, 1)
        .all()
    )
    assert (
        queries.zone_demand_forecast(spark, awkward_dir)
        .toPandas()
        .forecast_pickups.between(0, 1e6)
        .all()
    )


def test_destination_model_beats_popularity_baseline(spark, lake, sample_dir):
    scored_rows = collect_rows(
        destinations.backtest(lake, read_trips(spark, sample_dir), TRAINING_CUTOFF)
    )
    ranked_zones_sql = f"SELECT dropoff_location_id FROM trips WHERE {BEFORE_CUTOFF_FILTER} GROUP BY 1 ORDER BY count(*) DESC, 1"
    ranked_zones = [zone for (zone,) in get_sql_rows(sample_dir, ranked_zones_sql)]
    hits = sum(row[2] in row[3:] for row in scored_rows)
    baseline_hits = sum(row[2] in ranked_zones[:3] for row in scored_rows)

    holdout_sql = f"SELECT pickup_datetime, pickup_location_id, dropoff_location_id FROM trips WHERE NOT {BEFORE_CUTOFF_FILTER}"
    assert_same_rows(
        [row[:3] for row in scored_rows], get_sql_rows(sample_dir, holdout_sql)
    )
    assert all(
        len(set(predictions) & set(ranked_zones)) == 3
        for predictions in {row[3:] for row in scored_rows}
    )
    assert hits >= 1.5 * baseline_hits
    assert tuple(read_model_metrics(lake, destinations)) == (
        len(scored_rows),
        hits / len(scored_rows),
        baseline_hits / len(scored_rows),
    )


def test_destination_model_falls_back_to_citywide_ranking_and_pads_with_null(
    spark, lake
):
    destinations.train(
        lake, app_trips(spark, [app(route=(1, 8))] * 50 + [app(route=(2, 9))] * 60)
    )
    predictions_df = destinations.predict(
        lake, app_trips(spark, [app(route=(1, 5)), app(route=(3, 5))])
    )

    assert_same_rows(
        predictions_df.select("pickup_location_id", *destinations.PREDICTION_COLUMNS),
        [(1, 8, 9, None), (3, 9, 8, None)],
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, lake, sample_dir
):
    trips_df = read_trips(spark, sample_dir)
    start = datetime.fromisoformat(str(FORECAST_START))
    result = collect_rows(demand_forecast.backtest(lake, trips_df, FORECAST_START))
    pickup_counts = Counter(
        get_sql_rows(
            sample_dir,
            "SELECT pickup_location_id, date_trunc('hour', pickup_datetime) FROM trips",
        )
    )
    expected = [
        (
            zone,
            hour,
            pickup_counts[zone, hour],
            pickup_counts[zone, hour - timedelta(days=7)],
        )
        for zone in {zone for zone, hour in pickup_counts if hour < start}
        for hour in [start + timedelta(hours=offset) for offset in range(168)]
    ]
    assert_same_rows([row[:4] for row in result], expected)

    actual, last_week, forecast = np.array([row[2:] for row in result]).T
    mse = np.mean((forecast - actual) ** 2)
    assert mse <= 0.7 * np.mean((last_week - actual) ** 2)
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.1)
    assert read_model_metrics(
        lake, demand_forecast
    ).mean_squared_error == pytest.approx(mse)

    train_only_forecast_df = demand_forecast.backtest(
        lake, split_train_test(trips_df, FORECAST_START)[0], FORECAST_START
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_pickups"),
        [(*row[:2], *row[3:]) for row in result],
    )


def test_daily_forecast_follows_trend_and_downweights_outlier_days(spark):
    def get_true_volume(day):
        return 10_000 * 1.002**day * (1.3 if day % 7 == 1 else 1)

    totals = {day: round(get_true_volume(day)) for day in range(-42, 0)} | {
        -3: 4_000,
        -55: 2,
    }
    daily_df = spark.createDataFrame(totals.items(), "day bigint, trips bigint")
    volumes, weights_df = demand_forecast.forecast_daily_totals(
        daily_df, half_life_days=28, day_tolerance=0.1
    )

    assert volumes == pytest.approx(
        [get_true_volume(day) for day in range(7)], rel=0.001
    )
    assert {day for day, weight in weights_df.collect() if weight < 0.01} == {-3, -55}


@pytest.mark.parametrize("recent_days", [28, 0], ids=["beside a busy zone", "alone"])
def test_forecast_includes_zone_without_recent_trips(spark, recent_days):
    start = datetime.fromisoformat(str(FORECAST_START))
    records = [
        app(start - timedelta(days=age, hours=-8), route=(7, 1))
        for age in range(60, 116)
    ] * 20
    records += [
        app(start - timedelta(days=age + 1, hours=-8)) for age in range(recent_days)
    ] * 20
    hourly_df = demand_forecast.count_hourly_pickups(
        app_trips(spark, records), FORECAST_START
    )
    forecast_pdf = (
        demand_forecast.forecast_week(hourly_df, FORECAST_START)
        .where("pickup_location_id = 7")
        .toPandas()
    )

    assert (forecast_pdf.forecast_pickups > 0).all()
    assert 10 < forecast_pdf.forecast_pickups.sum() < 141


def test_models_preserve_frequent_zone_effects_at_high_cardinality(spark, lake):
    def make_records(zone, count, minutes, tipped_share):
        return [
            app(
                route=(zone, 0),
                seconds=60 * minutes,
                tips=float(n < tipped_share * count),
            )
            for n in range(count)
        ]

    rare_zone_records = [
        trip for zone in range(10, 5_010) for trip in make_records(zone, 2, 18, 0.5)
    ]
    train_df = app_trips(
        spark,
        make_records(1, 2_000, 60, 0.9)
        + make_records(2, 2_000, 10, 0.1)
        + rare_zone_records,
    )
    zones_df = create_df(spark, "zones", [])
    test_df = app_trips(spark, [app(route=(1, 0)), app(route=(2, 0))]).coalesce(1)
    duration.train(lake, train_df)
    tipping.train(lake, train_df, zones_df)

    assert [
        trip.predicted_minutes for trip in duration.predict(lake, test_df).collect()
    ] == pytest.approx([60, 10], rel=0.05)
    probabilities = [
        trip.tip_probability
        for trip in tipping.predict(lake, test_df, zones_df).collect()
    ]
    assert probabilities == pytest.approx([0.9, 0.1], abs=0.02)


def test_zone_clustering_converges_to_compact_clusters(spark, lake, data_dir):
    hours_sql = "SELECT pickup_location_id, list(pickup_hour) FROM trips GROUP BY 1 HAVING count(*) >= 20 ORDER BY 1"
    hours_by_zone = dict(get_sql_rows(data_dir, hours_sql))
    profiles = np.array(
        [
            np.bincount(hours, minlength=24) / len(hours)
            for hours in hours_by_zone.values()
        ]
    )
    result = sorted(
        collect_rows(zone_types.cluster_zones(lake, read_trips(spark, data_dir)))
    )
    labels = np.array([row[2] for row in result])
    distances = np.array([row[3] for row in result])
    centroids = {
        label: profiles[labels == label].mean(axis=0) for label in set(labels.tolist())
    }

    assert [row[:2] for row in result] == [
        (zone, len(hours)) for zone, hours in hours_by_zone.items()
    ]
    assert len(centroids) == 4 and all(
        label == list(hours_by_zone)[np.argmax(labels == label)] for label in centroids
    )
    assert np.allclose(
        distances,
        np.linalg.norm(profiles - [centroids[label] for label in labels], axis=1),
    )
    assert all(
        (distances <= np.linalg.norm(profiles - centroid, axis=1) + 1e-6).all()
        for centroid in centroids.values()
    )
    assert (distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    centroids_df = model_table(lake, zone_types.MODEL, "centres").read().drop("zones")
    expected = [
        (label, hour, share)
        for label, centroid in centroids.items()
        for hour, share in enumerate(centroid.tolist())
    ]
    assert_same_rows(centroids_df, expected)


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, lake):
    records = (
        [app(route=(5, 1))] * 20
        + [app(route=(6, 1))] * 30
        + [app("2024-01-10 22:00", route=(7, 1))] * 20
    )
    clusters_df = zone_types.cluster_zones(
        lake, app_trips(spark, records + [app(route=(8, 1))] * 19)
    )

    assert_same_rows(clusters_df, [(5, 20, 5, 0.0), (6, 30, 5, 0.0), (7, 20, 7, 0.0)])


def test_injected_anomalies_are_flagged_by_cause_with_few_false_positives(
    spark, lake, sample_dir
):
    train_df, test_df = split_train_test(read_trips(spark, sample_dir), TRAINING_CUTOFF)
    anomalies.train(lake, train_df)

    def compute_anomaly_rate(trips_df, cause=None):
        is_flagged = F.col("is_unusual") & (
            F.col("main_cause") == cause if cause else F.lit(True)
        )
        return (
            anomalies.score(lake, trips_df)
            .select(F.avg(is_flagged.cast("int")))
            .first()[0]
        )

    # Inject synthetic anomalies into held-out trips: inflated fares, inflated durations and incorrect zones.
    inflated_fare_df = test_df.withColumn("fare_amount", F.col("fare_amount") * 6)
    inflated_duration_df = test_df.withColumn(
        "trip_duration_minutes", F.col("trip_duration_minutes") * 5
    )
    route_stats_df = model_table(lake, anomalies.MODEL, "routes").read()
    short_route = (
        route_stats_df.where("norm.trips >= 10")
        .orderBy("norm.spread", "norm.usual")
        .first()
    )
    wrong_zone_df = test_df.where("trip_distance > 10").withColumns(
        {
            name: F.lit(short_route[name])
            for name in ("pickup_location_id", "dropoff_location_id")
        }
    )

    assert compute_anomaly_rate(test_df) < 0.01
    assert compute_anomaly_rate(inflated_fare_df, "fare") > 0.95
    assert compute_anomaly_rate(inflated_duration_df, "duration") > 0.95
    assert compute_anomaly_rate(wrong_zone_df, "distance") > 0.95


def test_long_trip_between_short_trip_zones_is_flagged_on_rare_or_unseen_route(
    spark, lake
):
    def make_record(route, miles, **overrides):
        return app(
            route=route, miles=miles, seconds=200 * miles, fare=5 * miles, **overrides
        )

    short_trips = [
        make_record((a, b), miles)
        for a, b in ((1, 2), (2, 1), (3, 4), (4, 3))
        for miles in (0.8, 1.0, 1.2)
    ] * 20
    long_trips = [make_record((5, 6), miles) for miles in (25.0, 30.0, 35.0)] * 40
    overcharged_trip = make_record((1, 2), 1.0, licence="HV0002") | {
        "base_passenger_fare": 40.0
    }
    records = [
        *short_trips,
        *long_trips,
        make_record((1, 3), 30.0),
        make_record((2, 3), 1.3),
        overcharged_trip,
    ]
    anomalies.train(lake, app_trips(spark, records))
    scored_df = anomalies.score(
        lake,
        app_trips(
            spark, [*records, make_record((2, 4), 30.0), make_record((77, 88), 3.0)]
        ),
    )

    flagged_df = scored_df.where("is_unusual").select(
        "provider", "pickup_location_id", "dropoff_location_id", "main_cause"
    )
    assert_same_rows(
        flagged_df,
        [
            ("uber", 1, 3, "distance"),
            ("uber", 2, 4, "distance"),
            ("juno", 1, 2, "fare"),
        ],
    )


def test_anomaly_model_scores_every_edge_case_trip(spark, awkward_dir):
    scored_rows = queries.unusual_trip_scores(spark, awkward_dir).collect()

    assert [(len(scored_rows),)] == get_sql_rows(
        awkward_dir, "SELECT count(*) FROM trips"
    )
    assert all(
        trip.score >= 0 and math.isfinite(trip.score) == math.isfinite(trip.fare_amount)
        for trip in scored_rows
    )
