"""Estimate rides missing from a provider's totals due to feed outages or invalid licence numbers."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.feeds import OTHER_PROVIDER, PROVIDERS, provider_by_licence
from triplake.functions import clock
from triplake.functions.numbers import is_finite
from triplake.functions.trips import is_metered
from triplake.operators.ranking import group_total
from triplake.sources.scratch import checkpoint_reliably

# Gaps-and-islands key: consecutive zero-ride hours share an `era` and a running count of active hours.
OUTAGE_KEYS = ["provider", "era", "active_hours"]

# Matches a dispatching base number after trimming and uppercasing.
BASE_PATTERN = r"\AB[0-9]{5}\z"


def estimate_outage_losses(
    trips: DataFrame, significance_level: float = 1e-6
) -> DataFrame:
    """Return one row per outage: a run of clock hours in which a provider unexpectedly reported no rides.

    `lost_rides` is the ride count of the competitors that kept reporting, scaled by the provider's baseline
    ratio to those competitors. A market-wide stop, such as a storm, is therefore not an outage, and a feed-wide
    outage yields a separate loss for each of its providers. A gap is an outage if its p-value is below
    `significance_level`. Baseline ratios are recomputed in a second pass that excludes suspected outages.
    `lost_revenue` uses the provider's mean finite fare.

    `is_open_ended` is true if the provider never reported again, e.g. because it shut down. Hours before its
    first trip and hours with no trips from any provider are ignored. A day without any trips starts a new
    `era`, so that trips with bad timestamps cannot start or end an outage.
    """
    hourly = checkpoint_reliably(_count_hourly_provider_rides(trips))
    suspected = _detect_outages(hourly, math.sqrt(significance_level)).select(
        *OUTAGE_KEYS, F.lit(True).alias("is_down")
    )
    hourly = hourly.join(suspected, OUTAGE_KEYS, "left")
    hourly = hourly.withColumn(
        "is_usual", F.expr("is_usual AND (rides > 0 OR is_down IS NULL)")
    )
    return _detect_outages(hourly, significance_level).drop(*OUTAGE_KEYS[1:])


def _count_hourly_provider_rides(trips: DataFrame) -> DataFrame:
    """Count `rides` per provider for every hour that has any trips, from the provider's first active hour.

    `is_usual` flags the baseline hours: those up to the provider's last active hour in the `era`.
    """
    finite_fare = F.when(is_finite("fare_amount"), F.col("fare_amount"))
    totals = F.struct(
        F.count("*").alias("rides"),
        F.sum(finite_fare).alias("fares"),
        F.count(finite_fare).alias("priced"),
    )
    grid = (
        trips.groupBy(clock.epoch_hour("pickup_datetime").alias("hour"), "provider")
        .agg(totals.alias("totals"))
        .groupBy("hour")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("provider", "totals"))).alias(
                "by_provider"
            ),
            F.collect_set(is_metered()).alias("feeds"),
        )
        .withColumn("provider", F.explode(F.lit(list(PROVIDERS))))
        .withColumns(
            {
                "own": F.expr("by_provider[provider]"),
                "feed_is_up": F.array_contains("feeds", is_metered()),
            }
        )
        .selectExpr(
            "provider",
            "hour",
            "feed_is_up",
            "nvl(own.rides, 0) AS rides",
            "own.fares",
            "own.priced",
        )
    )
    provider_window = Window.partitionBy("provider").orderBy("hour")
    active_count = F.count_if(F.col("rides") > 0)
    era_window = Window.partitionBy("provider", "era")
    return (
        grid.withColumn("pause", F.col("hour") - F.lag("hour").over(provider_window))
        .withColumn("era", F.count_if(F.col("pause") > 24).over(provider_window))
        .withColumns(
            {
                "active_hours": active_count.over(era_window.orderBy("hour")),
                "is_usual": F.col("hour")
                <= F.max(F.when(F.col("rides") > 0, F.col("hour"))).over(era_window),
                "mean_fare": F.try_divide(
                    group_total("fares", "provider"), group_total("priced", "provider")
                ),
            }
        )
        .filter("active_hours > 0")
        .withColumn("is_open_ended", ~F.col("is_usual"))
    )


def _detect_outages(hourly: DataFrame, significance_level: float) -> DataFrame:
    competitors = hourly.filter("is_usual").selectExpr(
        "hour",
        "provider AS rival",
        "rides AS rival_rides",
        "feed_is_up AS rival_reports",
    )
    baseline_totals = [
        group_total(F.when(F.col("is_usual"), F.col(name)), "provider", "rival")
        for name in ("rival_rides", "rides")
    ]
    lost_rides = F.sum(F.col("rival_rides") / F.col("rivals_per_ride"))
    return (
        hourly.join(competitors, "hour")
        .filter("provider != rival")
        .withColumn("rivals_per_ride", F.try_divide(*baseline_totals))
        .filter("rides = 0 AND rival_reports AND rivals_per_ride > 0")
        .groupBy(*OUTAGE_KEYS, "hour", "is_open_ended", "mean_fare")
        .agg(*[F.sum(name).alias(name) for name in ("rival_rides", "rivals_per_ride")])
        .groupBy(*OUTAGE_KEYS)
        .agg(
            clock.from_epoch_second(F.min("hour") * clock.HOUR).alias("outage_start"),
            clock.from_epoch_second((F.max("hour") + 1) * clock.HOUR).alias(
                "outage_end"
            ),
            F.sum("rival_rides").alias("rival_rides"),
            lost_rides.alias("lost_rides"),
            (lost_rides * F.max("mean_fare")).alias("lost_revenue"),
            F.max("is_open_ended").alias("is_open_ended"),
            # Log probability that all of these rides went to competitors by chance.
            F.expr("-sum(rival_rides * log1p(1 / rivals_per_ride))").alias(
                "log_chance"
            ),
        )
        .filter(F.col("log_chance") < math.log(significance_level))
        .drop("log_chance")
    )


def attribute_other_trips(trips: DataFrame, min_base_share: float = 0.95) -> DataFrame:
    """Infer the provider of app trips labelled 'other', aggregated by `likely_provider` and `evidence`.

    The evidence is 'licence' if the licence matches a known one after trimming and uppercasing. Otherwise
    it is 'base' if one provider has at least `min_base_share` (which must exceed 0.5) of the dispatching
    base's validly licensed trips. Unmatched trips stay 'other', with evidence 'none'. Requires the
    `hvfhs_license_num` and `dispatching_base_num` columns.
    """
    base = F.upper(F.trim("dispatching_base_num"))
    grouped = trips.groupBy(
        "provider",
        F.expr(provider_by_licence("upper(trim(hvfhs_license_num))")).alias(
            "by_licence"
        ),
        F.when(base.rlike(BASE_PATTERN), base).alias("base"),
    ).agg(F.count("*").alias("rides"), F.sum("fare_amount").alias("revenue"))

    licensed_rides = F.when(
        (F.col("provider") != OTHER_PROVIDER) & F.col("base").isNotNull(),
        F.col("rides"),
    )
    base_window = Window.partitionBy("base")
    has_min_share = F.max(licensed_rides).over(base_window) >= min_base_share * F.sum(
        licensed_rides
    ).over(base_window)
    return (
        grouped.withColumns(
            {
                "by_licence": F.nullif("by_licence", F.lit(OTHER_PROVIDER)),
                "by_base": F.when(
                    has_min_share,
                    F.max_by("provider", licensed_rides).over(base_window),
                ),
            }
        )
        .filter(F.col("provider") == OTHER_PROVIDER)
        .groupBy(
            F.coalesce("by_licence", "by_base", "provider").alias("likely_provider"),
            F.expr("nvl2(by_licence, 'licence', nvl2(by_base, 'base', 'none'))").alias(
                "evidence"
            ),
        )
        .agg(F.sum("rides").alias("rides"), F.sum("revenue").alias("revenue"))
    )
