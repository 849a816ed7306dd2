import math
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tests.checking import assert_same_rows, collect_rows
from triplake.functions import clock
from triplake.functions.numbers import clamp, is_finite, stable_round, whole_cents
from triplake.functions.parsing import (
    parse_count,
    parse_date,
    parse_id,
    parse_number,
    parse_time,
)


def assert_maps(spark, spark_type, expression, expected):
    """Assert that `expression` maps each key of `expected`, supplied as column `x`, to its value."""
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"x {spark_type}"
    )
    assert_same_rows(
        input_df.select("x", expression), list(expected.items()), ordered=True
    )


def test_clock_functions_match_python_across_dst_and_before_epoch(spark):
    rng = random.Random(1)
    timestamps = [
        datetime.min + (datetime.max - datetime.min) * rng.random() for _ in range(300)
    ]
    timestamps += [
        datetime.min,
        datetime.max,
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    timestamps += [
        datetime(2024, 3, 10, 2, 30, 0, 900_000),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 4, 27, 2, 30),
    ]

    actual_df = spark.createDataFrame(
        [(ts,) for ts in timestamps], "t timestamp_ntz"
    ).withColumn("hour", clock.epoch_hour("t"))
    actual_df = actual_df.select(
        clock.epoch_second("t"),
        clock.from_epoch_second(clock.epoch_second("t")),
        clock.from_epoch_hour("hour"),
        clock.date_of("t"),
        clock.month_of("t"),
        clock.hour_of_day("t"),
        clock.day_of_week("t"),
        clock.epoch_microsecond("t"),
    )

    assert collect_rows(actual_df) == [
        (
            (ts - datetime(1970, 1, 1)) // timedelta(seconds=1),
            ts.replace(microsecond=0),
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date(),
            ts.date().replace(day=1),
            ts.hour,
            ts.isoweekday() % 7 + 1,
            (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1),
        )
        for ts in timestamps
    ]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    expected = {
        1.005: 1.01,
        1.0049999999999: 1.01,
        1.004999: 1.0,
        -2.675: -2.68,
        1e300: 1e300,
        None: None,
    }
    assert_maps(
        spark,
        "double",
        stable_round("x", 2),
        expected | {math.nan: math.nan, math.inf: math.inf},
    )


def test_whole_cents(spark):
    expected = {
        1.005: 101,
        -1.005: -101,
        0.125: 13,
        0.29: 29,
        0.004: 0,
        999_999_999.995: 10**11,
        None: None,
    }
    assert_maps(spark, "double", whole_cents("x"), expected)


def test_nan_and_infinities_are_not_finite_and_can_be_clamped(spark):
    assert_maps(
        spark,
        "double",
        is_finite("x"),
        {1e308: True, math.nan: False, -math.inf: False, None: None},
    )
    assert_maps(
        spark,
        "double",
        clamp(F.col("x"), 1.0, 5.0),
        {3.0: 3.0, math.nan: 5.0, -math.inf: 1.0},
    )


# The malformed strings below are synthetic test data.
def test_date_and_time_parsers_require_valid_values_in_exact_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
        " 2024-02-09",
        "2024-02-09\n",
        "２024-02-09",
        "",
        None,
    ]
    assert_maps(
        spark,
        "string",
        parse_date(F.col("x")),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )

    invalid_times = [
        "2024-03-10 24:00:00",
        "2024-03-10 23:59:60",
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00.5",
    ]
    valid_time = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    assert_maps(
        spark,
        "string",
        parse_time(F.col("x")),
        valid_time | dict.fromkeys(invalid_times),
    )


def test_numeric_parsers_require_plain_ascii_digits(spark):
    x = F.col("x")
    assert_maps(
        spark,
        "string",
        parse_id(x),
        {"007": 7, "9" * 18: 10**18 - 1, "1" * 19: None, "-1": None},
    )
    assert_maps(
        spark,
        "string",
        parse_count(x),
        {"0" * 40 + "7": 7, "9" * 40: None, "+7": None, "٧": None},
    )
    invalid_numbers = dict.fromkeys(
        ["1e3", ".5", "5.", "NaN", "Infinity", "1,5", "$1", "1d", ""]
    )
    assert_maps(
        spark, "string", parse_number(x), {"-1.50": -1.5, "3": 3.0} | invalid_numbers
    )
