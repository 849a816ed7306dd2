"""Profile and quarantine rejected rows. Uses the same cleaning rules as silver, so the two stay consistent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.feeds import ROUTE_COLUMNS, TIME_COLUMNS, Feed
from triplake.operators.cleaning import (
    violates_rule,
    get_rejected_rows,
    get_feed_rules,
    standardise,
    union_all,
)
from triplake.plans.silver import store_silver
from triplake.sources.dataset import RawFeeds
from triplake.sources.lake import Lake
from triplake.sources.table import Table

QUARANTINE_COLUMNS = (
    "feed",
    "file_month",
    *TIME_COLUMNS,
    *ROUTE_COLUMNS,
    "trip_distance",
    "fare_amount",
    "passenger_count",
    "broken_rules",
)


def reject_profile(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count, per monthly file and rule, the rows that fail the rule, fail it first, and remain after it.

    A single scan aggregates rows by their combination of failed rules (at most 64 combinations).
    """
    rules = list(get_feed_rules(feed))
    violation_counts = (
        standardise(raw, feed, keep=["file_month"])
        .groupBy(
            "feed", "file_month", *[violates_rule(rule).alias(rule) for rule in rules]
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("broken", F.array(*rules))
        .selectExpr(
            "*", "array_position(array_append(broken, true), true) - 1 AS rules_passed"
        )
    )
    return (
        violation_counts.select(
            "*", F.posexplode(F.lit(rules)).alias("position", "rule_name")
        )
        .groupBy("feed", "file_month", "rule_name")
        .agg(
            F.sum("row_count").alias("raw_rows"),
            F.expr("sum(IF(broken[position], row_count, 0))").alias("broken_rows"),
            F.expr("sum(IF(rules_passed = position, row_count, 0))").alias(
                "first_broken_rows"
            ),
            F.expr("sum(IF(rules_passed > position, row_count, 0))").alias(
                "remaining_rows"
            ),
        )
    )


def quarantine_table(lake: Lake) -> Table:
    return lake.table("quarantine", "trips", partition_by=("feed", "file_month"))


def store_silver_and_quarantine(lake: Lake, raw_feeds: RawFeeds) -> dict[str, int]:
    """Write each raw row to its silver table or the quarantine table, and return the row count per table."""
    rejected = union_all(
        get_rejected_rows(raw, feed, keep=["file_month"])
        for feed, raw in raw_feeds.items()
    )
    # Each task rejects only a few rows, so rebalance before writing to avoid small files.
    table = quarantine_table(lake)
    quarantined_count = table.overwrite(
        rejected.select(*QUARANTINE_COLUMNS).hint("rebalance", *table.partition_by)
    )
    return store_silver(lake, raw_feeds) | {"quarantine": quarantined_count}
