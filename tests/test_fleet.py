import re
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.checking import assert_same_rows, collect_rows, get_sql_rows
from tests.records import app, app_trips
from triplake.analytics.fleet import compute_minimum_runs
from triplake.analytics.queries import minimum_fleet_size
from triplake.operators.timelines import max_matching


def reference_minimum_runs(trips):
    """Return the minimum path cover size, using augmenting paths on the explicit graph of compatible trip pairs."""
    max_idle = timedelta(minutes=15)
    successors = [
        [
            i
            for i, (origin, _, pickup, _) in enumerate(trips)
            if origin == dest and dropoff <= pickup <= dropoff + max_idle
        ]
        for _, dest, _, dropoff in trips
    ]
    predecessors = {}

    def try_augment(trip_idx, visited):
        for successor in sorted(successors[trip_idx], key=predecessors.__contains__):
            if successor not in visited:
                visited.add(successor)
                if successor not in predecessors or try_augment(
                    predecessors[successor], visited
                ):
                    predecessors[successor] = trip_idx
                    return True
        return False

    return len(trips) - sum(
        try_augment(trip_idx, set()) for trip_idx in range(len(trips))
    )


def test_minimum_fleet_size_equals_bipartite_matching_reference(spark, data_dir):
    grouped_trips = defaultdict(list)
    columns = "provider, trip_date, pickup_location_id, dropoff_location_id, pickup_second, dropoff_second"
    for provider, trip_date, *trip in get_sql_rows(
        data_dir, f"SELECT {columns} FROM trips"
    ):
        grouped_trips[provider, trip_date].append(trip)
    min_runs = {
        key: reference_minimum_runs(trips) for key, trips in grouped_trips.items()
    }

    expected = [
        (*key, len(trips), min_runs[key], len(trips) / min_runs[key])
        for key, trips in grouped_trips.items()
    ]
    assert_same_rows(minimum_fleet_size(spark, data_dir), expected)


def test_longest_idle_vehicle_is_matched_first(spark):
    arrivals = [
        app("2024-01-10 07:50", route=(1, 2)),
        app("2024-01-10 08:00", route=(1, 2)),
    ]
    departures = [
        app(time, route=(2, 3))
        for time in ("2024-01-10 08:10", "2024-01-10 08:25", "2024-01-10 08:25:01")
    ]

    assert collect_rows(
        compute_minimum_runs(app_trips(spark, arrivals + departures)).select(
            "rides", "min_runs"
        )
    ) == [(5, 3)]


def get_operators_before_window(df, capsys):
    df.explain("formatted")
    operators = re.findall(
        r"^\(\d+\) (Exchange|\w*Aggregate|Window)",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    return operators[: operators.index("Window")]


def alternating_events(spark, num_rows, zone_expr):
    return spark.range(0, num_rows, 1, 2).selectExpr(
        f"{zone_expr} AS zone", "id % 10 AS second", "id % 2 = 0 AS is_supply"
    )


def test_trip_events_are_shuffled_once_without_pre_aggregation(spark, capsys):
    runs_df = compute_minimum_runs(app_trips(spark, [app(), app(route=(2, 3))]))

    assert get_operators_before_window(runs_df, capsys) == ["Exchange"]


def test_partition_size_stays_bounded_as_event_count_grows(spark):
    for num_rows in (10_000, 40_000):
        events_df = alternating_events(spark, num_rows, "id DIV 10")
        matches_df = max_matching(
            events_df, ["zone"], "second", "is_supply", 1, rows_per_task=1_000
        )
        partition_sizes = [
            2 * pairs
            for _, pairs in matches_df.groupBy(F.spark_partition_id())
            .sum("matched")
            .collect()
        ]

        assert sum(partition_sizes) == num_rows and max(partition_sizes) < 1_400


def test_skewed_key_is_pre_aggregated_per_second(spark, capsys):
    events_df = alternating_events(spark, 3_000, "least(id DIV 10, 2)")
    matches_df = max_matching(
        events_df, ["zone"], "second", "is_supply", 1, rows_per_task=1_000
    )

    assert get_operators_before_window(matches_df, capsys) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Exchange",
    ]
    assert_same_rows(matches_df, [(0, 5, 5), (1, 5, 5), (2, 1_490, 1_490)])


@pytest.mark.parametrize("rows_per_task", [1, 5, 100])
def test_matching_handles_nulls_and_duplicates_regardless_of_partitioning(
    spark, rows_per_task
):
    duplicates = (
        [(1, 0, True)] * 3
        + [(1, 0, False)] * 2
        + [(1, 10, False)] * 2
        + [(1, 20, True), (1, 31, False)]
    )
    null_zone = [(None, 0, True), (None, 5, False), (None, 5, False)]
    null_time_or_flag = [
        (2, None, True),
        (2, None, False),
        (2, 0, None),
        (2, 1, False),
        (3, 0, None),
    ]
    rows = [*duplicates, *null_zone, *null_time_or_flag, (4, 0, True)]
    events_df = spark.createDataFrame(
        rows, "zone bigint, second bigint, is_supply boolean"
    )

    def match_events(df):
        return max_matching(df, ["zone"], "second", "is_supply", 10, rows_per_task)

    assert_same_rows(
        match_events(events_df),
        [(1, 5, 3), (None, 2, 1), (2, 2, 0), (3, 0, 0), (4, 0, 0)],
    )
    assert collect_rows(match_events(events_df.limit(0))) == []
