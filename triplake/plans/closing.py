"""Financial close: reconcile reported revenue to net revenue by removing duplicate (resent) and voided trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.concurrency import map_concurrently
from triplake.feeds import METERED, ROUTE_COLUMNS, TIME_COLUMNS, TRIP_KEY_COLUMNS
from triplake.functions.trips import trip_month
from triplake.operators.cleaning import standardise
from triplake.operators.lookup import join_lookup
from triplake.sources.dataset import RawFeeds, clean_feeds
from triplake.sources.lake import Lake
from triplake.sources.scratch import staged
from triplake.sources.table import Table

# Join key that matches a void record to the original trip, after negating the void record's fare.
VOID_KEY = ("provider", *TIME_COLUMNS, *ROUTE_COLUMNS, "fare_amount")
# SQL predicate selecting the trips for each statement line (a pair of rides and revenue columns).
STATEMENT_LINES = {
    "reported": "true",
    "resent": "reason = 'resent'",
    "voided": "reason = 'voided'",
    "net": "reason IS NULL",
}


def books(lake: Lake, name: str) -> Table:
    """Return a financial close table: `net_trips`, `removed_trips` or `statement`."""
    return lake.table("books", name)


def apply_restatements(raw: DataFrame, restatements: DataFrame) -> DataFrame:
    """Return a feed's current records, replacing every file month that appears in `restatements`."""
    unchanged = join_lookup(
        raw, restatements.select("file_month").distinct(), ["file_month"], "left_anti"
    )
    return unchanged.unionByName(restatements, allowMissingColumns=True)


def close_books(lake: Lake, raw_feeds: RawFeeds) -> DataFrame:
    """Write the net trips, the removed trips (with `reason` and `rides`) and the statement, and return the statement.

    Each trip counts once, and its duplicates are marked 'resent'. It is 'voided' if a metered record reverses its fare.
    The statement has the rides and revenue for each line per provider and pickup month. It is built from the stored
    trips, and its reported figures match gold. The operation is idempotent.
    """
    voids = (
        standardise(raw_feeds[METERED], METERED)
        .filter("fare_amount < 0")
        .select(*VOID_KEY)
        .distinct()
    )
    voids = voids.withColumns(
        {"fare_amount": -F.col("fare_amount"), "is_voided": F.lit(True)}
    )
    trips = (
        clean_feeds(raw_feeds)
        .groupBy(*TRIP_KEY_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    trips = staged(join_lookup(trips, voids, VOID_KEY, "left"))

    reasons_expr = (
        "stack(2, 'resent', copies - 1, 'voided', bigint(is_voided)) AS (reason, rides)"
    )
    tables = {
        "net_trips": trips.filter("is_voided IS NULL").select(*TRIP_KEY_COLUMNS),
        "removed_trips": trips.filter("copies > 1 OR is_voided")
        .selectExpr(*TRIP_KEY_COLUMNS, reasons_expr)
        .filter("rides > 0"),
    }
    map_concurrently(
        lake.spark, lambda name: books(lake, name).overwrite(tables[name]), tables
    )

    net_trips, removed_trips = (books(lake, name).read() for name in tables)
    entries = removed_trips.unionByName(
        net_trips.withColumn("rides", F.lit(1)), allowMissingColumns=True
    )
    aggregations = [
        F.expr(f"sum(IF({predicate}, {amount}, 0)) AS {line}_{measure}")
        for line, predicate in STATEMENT_LINES.items()
        for measure, amount in (("rides", "rides"), ("revenue", "rides * fare_amount"))
    ]
    books(lake, "statement").overwrite(
        entries.groupBy("provider", trip_month()).agg(*aggregations)
    )
    return books(lake, "statement").read()
