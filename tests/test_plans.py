"""Test the physical plan properties that jobs rely on to scale to 1,000x the trip volume."""

import re

import pytest
from pyspark.sql import functions as F

from triplake import APP
from triplake.analytics import queries as analytics
from triplake.models import queries as models
from triplake.operators.sampling import select_sample_candidates
from triplake.operators.totals import as_totals
from triplake.plans.gold import BY_ROUTE, RIDES_PER_HOUR, TOP_ROUTES
from triplake.plans.silver import read_silver, silver_rows, store_silver
from triplake.quality import queries as quality
from triplake.reports.gold_reports import rides_per_day
from triplake.sources.dataset import (
    read_feed,
    read_feeds,
    read_trips_with_row_id,
    read_trips,
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan):
    """Return the physical plan's operator names, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_cleaning_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(silver_rows(read_feed(spark, sample_dir, APP), APP))

    assert get_scanned_columns(plan) == {*APP.needed_columns, "file_month"}
    assert "GreaterThan(base_passenger_fare,0.0)" in plan
    assert "Exchange" not in steps(plan)


def test_top_routes_use_partial_aggregation_and_avoid_full_sort(
    spark, lake, sample_dir, plan_of
):
    store_silver(lake, read_feeds(spark, sample_dir))
    totals_df = BY_ROUTE.compute(read_silver(lake))

    assert get_scanned_columns(plan_of(totals_df)) == {
        *BY_ROUTE.keys,
        "fare_amount",
        "trip_duration_minutes",
    }
    assert steps(plan_of(totals_df))[-4:-1] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "Sort" not in steps(plan_of(TOP_ROUTES.compute(totals_df)))


def test_report_prunes_month_partitions(spark, lake, sample_dir, plan_of):
    RIDES_PER_HOUR.store(lake, as_totals(read_trips(spark, sample_dir)))
    plan = plan_of(rides_per_day(lake, "uber", start_date="2024-02-10"))

    assert re.search(r"PartitionFilters: .*trip_month#\d+ >= 2024-02-01", plan)
    assert "EqualTo(provider,uber)" in plan


@pytest.mark.parametrize(
    "query", [analytics.top_routes_per_provider, analytics.route_rank_changes]
)
def test_route_ranking_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of, query
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, sample_dir)))


def test_sample_candidate_selection_does_not_shuffle_trips(spark, sample_dir, plan_of):
    thresholds_df = F.broadcast(
        spark.range(1).selectExpr(
            "'uber' AS provider", "0.01D AS cut", "0D AS sure_below"
        )
    )
    plan = plan_of(
        select_sample_candidates(
            read_trips_with_row_id(spark, sample_dir),
            thresholds_df,
            ["provider"],
            seed=1,
        )
    )

    assert "Exchange" not in steps(plan) and "row_index" in plan


def test_asof_join_uses_single_shuffle_and_no_join_operator(spark, sample_dir, plan_of):
    operators = steps(plan_of(analytics.metered_vs_app_fare(spark, sample_dir)))

    assert operators.count("Exchange") == operators.count("Window") == 1
    assert not [name for name in operators if "Join" in name]


@pytest.fixture
def without_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "query",
    [
        quality.route_fare_outliers,
        models.trip_duration_model,
        models.tip_propensity_model,
        models.dropoff_zone_prediction,
        models.unusual_trip_scores,
    ],
)
def test_outlier_detection_and_model_scoring_do_not_shuffle_trips(
    without_automatic_broadcasts, awkward_dir, plan_of, query
):
    assert "Exchange" not in steps(
        plan_of(query(without_automatic_broadcasts, awkward_dir))
    )
