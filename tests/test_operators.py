"""Compare the generic operators with brute-force results on small random inputs with many ties and duplicates."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.checking import assert_same_rows, collect_rows
from triplake.operators.asof import asof_join
from triplake.operators.heavy_hitters import find_heavy_hitters
from triplake.operators.lookup import materialise_lookup
from triplake.operators.quantiles import (
    interpolated_quantile,
    lower_median,
    nearest_rank_percentile,
    build_ranked_histogram,
)
from triplake.operators.range_sums import sum_over_ranges
from triplake.operators.ranking import rank_selected_rows
from triplake.operators.regression import fit_two_feature_ols
from triplake.operators.sampling import stratified_sample
from triplake.operators.timelines import (
    bucket_events,
    count_neighbours,
    find_gaps,
    hourly_overlap,
    merge_sessions,
)


@pytest.fixture
def chance():
    return random.Random(11)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def test_histogram_quantiles(spark, chance):
    rows = [
        (key, chance.choice([None, *range(8)]))
        for key in range(40)
        for _ in range(key + 1)
    ] + [(-1, None)]
    histogram_df = build_ranked_histogram(
        spark.createDataFrame(rows, "key int, x int"), ["key"], F.col("x")
    )
    actual_df = histogram_df.groupBy("key").agg(
        nearest_rank_percentile(50),
        nearest_rank_percentile(90),
        interpolated_quantile(0.95),
    )

    expected = []
    for key, values in group_by_key(rows):
        non_null = sorted(value for value in values if value is not None)
        percentiles = [
            non_null[-(-len(non_null) * decile // 10) - 1] if non_null else None
            for decile in (5, 9)
        ]
        expected.append(
            (
                key,
                *percentiles,
                float(np.quantile(non_null, 0.95)) if non_null else None,
            )
        )
    assert_same_rows(actual_df, expected)


def test_lower_median_of_close_distant_and_non_finite_values(spark, chance):
    def generate_value():
        return chance.choice(
            [
                20 + chance.random() / 1000,
                chance.uniform(-50, 50),
                0.0,
                1e300,
                math.inf,
                math.nan,
            ]
        )

    rows = [(key, generate_value()) for key in range(80) for _ in range(1 + key % 20)]
    actual_df = lower_median(
        spark.createDataFrame(rows, "key int, x double"), ["key"], "x"
    )

    assert_same_rows(
        actual_df,
        [
            (key, len(xs), float(np.sort(xs)[(len(xs) - 1) // 2]))
            for key, xs in group_by_key(rows)
        ],
    )


@pytest.mark.parametrize(
    "max_rows",
    [0, 2, 90, 1000],
    ids=["by instants", "mostly by seconds", "mixed", "by days"],
)
def test_asof_join(spark, chance, max_rows):
    def generate_event():
        offset = timedelta(
            minutes=20 * chance.randrange(200), microseconds=chance.choice([0, 0, 1])
        )
        return (
            chance.randrange(3),
            datetime(2024, 3, 9) + offset,
            float(chance.randrange(5)),
        )

    left = [generate_event() for _ in range(300)] * 2
    right = [generate_event() for _ in range(200)]
    dfs = [
        spark.createDataFrame(rows, "key int, t timestamp_ntz, x double")
        for rows in (left, right)
    ]

    def find_latest_match(key, time):
        candidates = [
            (t, x)
            for k, t, x in right
            if k == key and timedelta(0) <= time - t <= timedelta(hours=2)
        ]
        return max(
            candidates,
            key=lambda candidate: (candidate[0], -candidate[1]),
            default=(None, None),
        )

    expected = [(*row, *find_latest_match(*row[:2])) for row in left]
    assert_same_rows(
        asof_join(
            *dfs, ["key"], "t", "x", tolerance_seconds=7200, max_slice_rows=max_rows
        ),
        expected,
    )


def test_selected_rows_are_ranked_within_full_group(spark, chance):
    rows = [
        (key, value)
        for key in range(4)
        for value in chance.sample(range(-500, 500), 1 + 100 * key)
    ]
    selected_rows = [rows[0], max(rows), *chance.sample(rows[1:102], 5)]
    dfs = [
        spark.createDataFrame(data, "key int, x int") for data in (rows, selected_rows)
    ]

    expected = [
        (key, x, sum(k == key and other <= x for k, other in rows))
        for key, x in selected_rows
    ]
    assert_same_rows(
        rank_selected_rows(*dfs, ["key"], F.col("x"), sought_per_group=5), expected
    )


@pytest.fixture
def events(spark, chance):
    rows = [
        (
            chance.randrange(3),
            100 * chance.randrange(-150, 150) + chance.choice([0, 0, 1]),
        )
        for _ in range(300)
    ]
    return rows, spark.createDataFrame(rows, "key int, t bigint")


def test_gaps_and_sessions_are_complementary(events):
    rows, df = events
    expected_gaps = [
        (key, a, b)
        for key, times in group_by_key(rows)
        for a, b in pairwise(sorted(times))
        if b - a > 300
    ]
    assert_same_rows(find_gaps(df, ["key"], F.col("t"), 300), expected_gaps)

    expected_sessions = []
    for key, times in group_by_key(rows):
        bounds = [
            min(times),
            *(bound for k, *gap in expected_gaps if k == key for bound in gap),
            max(times),
        ]
        for start, end in zip(bounds[::2], bounds[1::2]):
            expected_sessions.append(
                (key, start, end, sum(start <= time <= end for time in times))
            )
    bucketed_dfs = [
        bucket_events(df.filter(predicate), ["key"], F.col("t"), 300, n=F.lit(1))
        for predicate in ("t % 3 = 0", "t % 3 != 0")
    ]
    partially_merged_df = merge_sessions(
        bucketed_dfs[0], ["key"], 300, ["n"]
    ).unionByName(bucketed_dfs[1])
    assert_same_rows(
        merge_sessions(partially_merged_df, ["key"], 300, ["n"]), expected_sessions
    )


def test_neighbours_are_counted_across_midnight(events):
    rows, df = events
    expected = [
        (key, time, count, sum(k == key and abs(t - time) <= 300 for k, t in rows) - 1)
        for (key, time), count in Counter(rows).items()
    ]
    assert_same_rows(count_neighbours(df, ["key"], F.col("t"), 300), expected)


def test_hourly_overlap(spark, chance):
    starts = [600 * chance.randrange(-20, 40) for _ in range(60)]
    rows = [
        (0, start, start + chance.choice([1, 600, 3600, 12_000])) for start in starts
    ]
    actual_df = hourly_overlap(
        spark.createDataFrame(rows, "key int, a bigint, b bigint"),
        ["key"],
        F.col("a"),
        F.col("b"),
    )

    concurrency_by_second = Counter(
        second for _, start, end in rows for second in range(start, end)
    )
    expected = [
        (
            0,
            hour,
            sum(a < (hour + 1) * 3600 and b > hour * 3600 for _, a, b in rows),
            sum(counts),
            max(counts),
        )
        for hour, counts in group_by_key(
            (second // 3600, count) for second, count in concurrency_by_second.items()
        )
    ]
    assert_same_rows(actual_df, expected)


def test_range_sums_ignore_values_outside_range(spark, chance):
    days = [
        date.min,
        date.max,
        *(date(2024, 1, 1) + timedelta(days=n) for n in range(70)),
    ]
    daily_rows = [
        (key, day, float(chance.randrange(100)))
        for key in "ab"
        for day in days
        if chance.random() < 0.8
    ]
    daily_rows += [("a", days[10], math.nan), ("b", days[10], 1e300)]
    ranges = [
        (n, chance.choice("abc"), *chance.choices([None] * 10 + days, k=2))
        for n in range(400)
    ]

    actual_df = sum_over_ranges(
        spark.createDataFrame(ranges, "n int, key string, since date, until date"),
        spark.createDataFrame(daily_rows, "key string, on_day date, x double"),
        *(["key"], "on_day", "since", "until", ["x"]),
    )

    def sum_range(key, start, end):
        return float(
            sum(
                x
                for k, day, x in daily_rows
                if k == key and (start or day) <= day <= (end or day)
            )
        )

    assert_same_rows(actual_df, [(*row, sum_range(*row[1:])) for row in ranges])


def test_ols_matches_numpy_and_returns_null_for_degenerate_groups(spark, chance):
    points = [
        (1e6 + chance.random(), chance.random(), chance.gauss(0, 1)) for _ in range(200)
    ]
    rows = [("free", a, b, 3 * a - 2 * b + noise) for a, b, noise in points]
    rows += [("constant", 0.1, b, noise) for _, b, noise in points]
    rows += [("collinear", b, 0.3 * b + 0.7, noise) for _, b, noise in points]
    rows += [
        ("exact", noise, b, 3.1 + 27.3 * noise + 0.7 * b) for _, b, noise in points
    ]
    fits_df = fit_two_feature_ols(
        spark.createDataFrame(rows, "key string, a double, b double, y double"),
        ["key"],
        "y",
        "a",
        "b",
    )
    actual = {key: fit for key, _, *fit in fits_df.collect()}

    design_matrix = np.array([(1, a - 1e6, b) for a, b, _ in points])
    (intercept, slope_a, slope_b), (rss,), *_ = np.linalg.lstsq(
        design_matrix, [row[3] for row in rows[:200]]
    )
    assert actual["free"] == pytest.approx(
        [intercept - 1e6 * slope_a, slope_a, slope_b, math.sqrt(rss / 200)]
    )
    assert actual["exact"] == pytest.approx([3.1, 27.3, 0.7, 0.0])
    assert actual["constant"] == actual["collinear"] == [None] * 4


def test_heavy_hitters_when_key_cardinality_exceeds_counter_capacity(spark):
    keys_df = spark.range(100_000).selectExpr(
        "CASE WHEN id < 5000 THEN -1 WHEN id < 10001 THEN -2 ELSE id END AS key"
    )

    assert collect_rows(find_heavy_hitters(keys_df, ["key"], min_share=0.05)) == [
        (-2, 5001, 100_000)
    ]
    assert collect_rows(find_heavy_hitters(keys_df, ["key"], min_share=0.5)) == []


def test_lookup_is_broadcast_only_within_row_limit(spark, capsys):
    for limit, expect_broadcast_hint in ((10, True), (9, False)):
        joined_df = spark.range(100).join(
            materialise_lookup(spark.range(10), max_broadcast_rows=limit), "id"
        )
        joined_df.explain(extended=True)
        assert (
            "strategy=broadcast" in capsys.readouterr().out
        ) == expect_broadcast_hint
        assert joined_df.count() == 10


def test_stratified_sample_has_exact_sizes_regardless_of_row_order_and_margin(spark):
    stratum_sizes = {0: 1, 1: 10, 2: 11, 3: 20_000}
    df = spark.createDataFrame(
        [(key, n) for key, size in stratum_sizes.items() for n in range(size)],
        "key int, n int",
    )
    sample = collect_rows(stratified_sample(df, ["key"], one_in=10, seed=3))

    assert len(set(sample)) == len(sample)
    assert Counter((key, weight) for key, _, weight in sample) == {
        (0, 1): 1,
        (1, 10): 1,
        (2, 5.5): 2,
        (3, 10): 2000,
    }
    assert_same_rows(
        stratified_sample(df.repartition(3), ["key"], 10, seed=3, margin=0.2), sample
    )
    assert set(collect_rows(stratified_sample(df, ["key"], 10, seed=4))) != set(sample)


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    # In each of 2,000 strata, half of the 20 rows are duplicates with n = 0.
    df = spark.range(40_000).selectExpr(
        "id DIV 20 AS key", "greatest(id % 20 - 9, 0) AS n", "id AS place_in_file"
    )
    sample = collect_rows(stratified_sample(df, ["key"], one_in=10, seed=1))

    duplicate_histogram = Counter(
        values.count(0) for _, values in group_by_key((key, n) for key, n, *_ in sample)
    )
    for num_duplicates in range(3):
        hypergeometric_pmf = (
            math.comb(10, num_duplicates)
            * math.comb(10, 2 - num_duplicates)
            / math.comb(20, 2)
        )
        assert duplicate_histogram[num_duplicates] / 2000 == pytest.approx(
            hypergeometric_pmf, abs=0.04
        )
