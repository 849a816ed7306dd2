"""Reconciliation checks across the raw, silver and gold layers."""

from collections.abc import Collection
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.feeds import APP, FEEDS, METERED, TRIP_COLUMNS
from triplake.functions.trips import is_metered
from triplake.operators.cleaning import passes_all_rules, standardise, union_all
from triplake.operators.totals import as_totals
from triplake.plans.gold import (
    BY_HOUR,
    FILE_KEYS,
    GRAINS,
    RIDES_PER_HOUR,
    ROLLUPS,
    Grain,
    Rollup,
)
from triplake.plans.silver import read_silver, read_complete_silver_months
from triplake.sources.lake import Lake
from triplake.sources.raw_zone import (
    MonthlyFile,
    list_monthly_files,
    read_monthly_files,
)

# Relative tolerance for comparing sums. Floating-point error from summation order is far smaller.
SUM_TOLERANCE = 1e-10


def reconcile_providers(lake: Lake) -> DataFrame:
    """Join each provider's silver ride count to its row count, rides and revenue in the hourly gold table."""
    silver_df = (
        read_silver(lake).groupBy("provider").agg(F.count("*").alias("silver_rides"))
    )
    gold_df = (
        RIDES_PER_HOUR.read(lake)
        .groupBy("provider")
        .agg(
            F.count("*").alias("hourly_rows"),
            F.sum("ride_count").alias("gold_rides"),
            F.sum("total_revenue").alias("gold_revenue"),
        )
    )
    return silver_df.join(gold_df, "provider", "full")


def audit_files(
    lake: Lake,
    with_revenue: bool = False,
    skip: Collection[MonthlyFile] = (),
    compare_gold: bool = True,
) -> DataFrame:
    """Reconcile each monthly file across all layers to detect missed or incomplete loads.

    Returns one row per feed and file month found in any layer, with `raw_rows`, `clean_rows` (raw rows that pass
    cleaning), `silver_rows`, `totalled_rides` (rides in the aggregates that gold is derived from) and `stale_gold`
    (gold tables that don't match the feed's aggregates). `verdict` identifies the first inconsistent layer:
    'raw_missing', 'not_loaded', 'silver_differs' (in row count or any value), 'totals_differ' or 'gold_differs';
    otherwise it is 'ok'. The audit compares data, not file fingerprints, and treats a missing or incomplete table
    as empty.

    `with_revenue` adds `silver_revenue`, the sum of silver fares, which the audit already computes.
    Raw files in `skip` aren't read and are treated as not landed. If `compare_gold` is false, no gold table is
    read or reported as stale.
    """
    files_by_feed = {
        feed: [file for file in list_monthly_files(lake, feed) if file not in skip]
        for feed in FEEDS
    }
    raw_df = union_all(
        standardise(
            read_monthly_files(lake.spark, feed, files_by_feed[feed]),
            feed,
            keep=["file_month"],
        ).withColumn("is_clean", passes_all_rules(feed))
        for feed in FEEDS
    )
    silver_df = read_complete_silver_months(lake)
    totals_by_grain = {
        grain: (
            grain.table(lake).read()
            if grain.table(lake).is_finished()
            else grain.compute(silver_df.limit(0))
        )
        for grain in GRAINS
    }
    layer_stats = [
        raw_df.groupBy(*FILE_KEYS).agg(
            F.count("*").alias("raw_rows"),
            F.count_if("is_clean").alias("clean_rows"),
            _checksum(TRIP_COLUMNS, F.when(F.col("is_clean"), 1)).alias(
                "clean_checksum"
            ),
        ),
        as_totals(silver_df)
        .groupBy(*FILE_KEYS)
        .agg(
            F.count("*").alias("silver_rows"),
            _checksum(TRIP_COLUMNS, F.lit(1)).alias("silver_checksum"),
            *[_digest(grain).alias(f"silver_{grain.name}") for grain in GRAINS],
        ),
        *[
            df.groupBy(*FILE_KEYS).agg(_digest(grain).alias(grain.name))
            for grain, df in totals_by_grain.items()
        ],
    ]
    stale_df = union_all(
        _find_stale_feeds(lake, rollup, totals_by_grain[rollup.grain])
        for rollup in ROLLUPS
    )
    if not compare_gold:
        stale_df = stale_df.limit(0)
    stale_df = stale_df.groupBy("feed").agg(
        F.array_join(F.array_sort(F.collect_set("table")), ",").alias("stale_gold")
    )

    verdict = (
        F.when(F.col("raw_rows") == 0, "raw_missing")
        .when(F.expr("silver_rows = 0 AND clean_rows > 0"), "not_loaded")
        .when(
            F.expr("silver_rows != clean_rows OR silver_checksum != clean_checksum"),
            "silver_differs",
        )
        .when(reduce(or_, map(_digests_differ, GRAINS)), "totals_differ")
        .when(F.col("stale_gold").isNotNull(), "gold_differs")
        .otherwise("ok")
    )
    count_columns = ["raw_rows", "clean_rows", "silver_rows", "totalled_rides"]
    revenue_columns = (
        [F.col(f"silver_{BY_HOUR.name}")["fares"].alias("silver_revenue")]
        if with_revenue
        else []
    )
    return (
        reduce(
            lambda left, right: left.join(right, list(FILE_KEYS), "full"), layer_stats
        )
        .join(stale_df, "feed", "left")
        .withColumn("totalled_rides", F.col(BY_HOUR.name)["rides"])
        .fillna(0, count_columns)
        .select(
            *FILE_KEYS,
            *count_columns,
            *revenue_columns,
            "stale_gold",
            verdict.alias("verdict"),
        )
    )


def _checksum(columns: tuple[str, ...], weight: Column) -> Column:
    """Return a weighted sum of 64-bit row hashes that is independent of row order and grouping."""
    return F.sum(
        F.xxhash64(*columns).cast("decimal(19,0)") * weight.cast("decimal(13,0)")
    )


def _digest(grain: Grain) -> Column:
    """Return the key checksum and sums that must match between a file's trips and their aggregates at this grain."""
    return F.struct(
        _checksum(grain.keys, F.col("rides")).alias("keys"),
        *[F.sum(name).alias(name) for name in grain.sums],
    )


def _digests_differ(grain: Grain) -> Column:
    expected = F.col(f"silver_{grain.name}")
    actual = F.col(grain.name)
    sum_mismatches = (
        _values_differ(expected[name], actual[name]) for name in grain.sums
    )
    return reduce(or_, sum_mismatches, ~expected["keys"].eqNullSafe(actual["keys"]))


def _find_stale_feeds(lake: Lake, rollup: Rollup, totals: DataFrame) -> DataFrame:
    """Return `feed` and `table` for each row where a gold table differs from the rollup recomputed from `totals`."""

    def pack_measures(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*rollup.keys, F.struct(*rollup.measures).alias(alias))

    def differs_from(alias: str) -> Column:
        return reduce(
            or_,
            (
                _values_differ(F.col(alias)[name], F.col("stored")[name])
                for name in rollup.measures
            ),
        )

    join_keys = list(rollup.keys)
    expected = replace(rollup, keep_busiest=None).compute(totals)
    actual = (
        rollup.read(lake) if rollup.table(lake).is_finished() else expected.limit(0)
    )
    if rollup.keep_busiest:
        # Build a hash table from the small stored side to avoid sorting the full rollup.
        actual = actual.hint("shuffle_hash")
    diff = (
        pack_measures(expected, "uncut")
        .join(pack_measures(actual, "stored"), join_keys, "full")
        .filter(differs_from("uncut"))
    )
    if rollup.keep_busiest:
        # Only top-N rows count as missing. A stored row with correct measures that they should have displaced
        # isn't flagged; the mismatch is attributed to the missing rows' feed.
        diff = diff.join(
            pack_measures(rollup.compute(totals), "busiest"), join_keys, "left"
        ).filter(differs_from("busiest"))
    feed = F.when(is_metered(), METERED.name).otherwise(APP.name)
    return diff.select(feed.alias("feed"), F.lit(rollup.name).alias("table"))


def _values_differ(expected: Column, actual: Column) -> Column:
    is_close = F.abs(expected - actual) < SUM_TOLERANCE * F.least(
        F.abs(expected), F.abs(actual)
    )
    return ~(expected.eqNullSafe(actual) | is_close.eqNullSafe(True))
