"""Test deduplication of feeds that are too large for a single task."""

import math
import re

from pyspark.sql import functions as F

from tests.checking import assert_same_rows
from tests.records import FEBRUARY, JANUARY, MARCH, app, create_df
from triplake.plans.deduplication import deduplicate_records


def make_feed_df(spark, num_rows, fare_expr="id"):
    return spark.range(0, num_rows, 1, 2).select(
        F.expr(f"double({fare_expr}) AS fare"), F.lit(JANUARY).alias("file_month")
    )


def test_partition_size_stays_bounded_as_feed_grows(spark, capsys):
    for num_rows in (5_000, 20_000):
        deduped_df = deduplicate_records(
            make_feed_df(spark, num_rows), rows_per_task=500
        )
        deduped_df.explain("formatted")
        operators = re.findall(
            r"^\(\d+\) (Exchange|\w*Aggregate)", capsys.readouterr().out, re.MULTILINE
        )
        partition_sizes = [
            count
            for _, count in deduped_df.groupBy(F.spark_partition_id()).count().collect()
        ]

        assert operators == ["Exchange", "HashAggregate", "HashAggregate"]
        assert sum(partition_sizes) == num_rows and max(partition_sizes) < 650


def test_heavily_duplicated_record_is_aggregated_before_shuffle(spark, capsys):
    deduped_df = deduplicate_records(
        make_feed_df(spark, 3_000, "least(id, 1000)"), rows_per_task=500
    )
    deduped_df.explain("formatted")
    operators = re.findall(
        r"^\(\d+\) (Exchange|\w*Aggregate)", capsys.readouterr().out, re.MULTILINE
    )

    assert operators[3:] == ["HashAggregate", "Exchange", "HashAggregate"]
    assert_same_rows(
        deduped_df,
        [
            *((float(fare), JANUARY, 1) for fare in range(1_000)),
            (1_000.0, JANUARY, 2_000),
        ],
    )


def test_deduplicates_nulls_nans_and_signed_zeros_regardless_of_partitioning(spark):
    tips = [0.0, -0.0, math.nan, -math.nan, None, None]
    rows = [
        app(tips=tip, file_month=month)
        for tip, month in zip(tips, [MARCH, FEBRUARY] * 3)
    ]
    raw_df = create_df(
        spark,
        "app_trips",
        rows + [row | {"hvfhs_license_num": "hv0003"} for row in rows] * 4,
    )
    expected = [
        (licence, tip, FEBRUARY, copies)
        for licence, copies in (("HV0003", 2), ("hv0003", 8))
        for tip in tips[::2]
    ]
    deduped_df = deduplicate_records(raw_df, rows_per_task=3)

    assert_same_rows(
        deduped_df.select("hvfhs_license_num", "tips", "first_file_month", "copies"),
        expected,
    )
    assert_same_rows(deduped_df, deduplicate_records(raw_df))
