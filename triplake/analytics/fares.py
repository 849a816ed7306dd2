"""Fare, tip and driver pay analytics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.feeds import APP, METERED, ROUTE_COLUMNS, Feed
from triplake.functions import clock
from triplake.functions.numbers import is_finite
from triplake.functions.trips import DAYPARTS, daypart, trip_month
from triplake.operators.asof import asof_join
from triplake.operators.cleaning import clean, union_all
from triplake.operators.lookup import join_lookup
from triplake.operators.ranking import group_total
from triplake.operators.regression import fit_two_feature_ols
from triplake.sources.dataset import RawFeeds

# Inclusive lower bound of each distance band, in miles.
DISTANCE_BANDS = (0, 1, 2, 5, 10, 20)

# Raw columns for charges other than the fare and tip, by feed and charge type.
EXTRA_CHARGES = {
    METERED: {
        "tolls": ("tolls_amount",),
        "taxes": ("mta_tax", "improvement_surcharge"),
        "surcharges": ("extra", "congestion_surcharge", "airport_fee"),
    },
    APP: {
        "tolls": ("tolls",),
        "taxes": ("sales_tax", "bcf"),
        "surcharges": ("congestion_surcharge", "airport_fee"),
    },
}
AMOUNT_CHARGED = {METERED: "total_amount", APP: "double(NULL)"}


def _aggregate_by_provider_segment(trips: DataFrame, segment: Column) -> DataFrame:
    """Aggregate rides and fares by provider and segment, and add provider-level totals."""
    return (
        trips.groupBy("provider", segment)
        .agg(
            F.count("*").alias("rides"),
            F.sum("fare_amount").alias("fares"),
            F.sum("trip_distance").alias("miles"),
        )
        .withColumns(
            {
                f"provider_{name}": group_total(name, "provider")
                for name in ("rides", "fares")
            }
        )
        .selectExpr("*", "fares / rides AS avg_fare", "fares / miles AS fare_per_mile")
    )


def aggregate_by_daypart(trips: DataFrame) -> DataFrame:
    """Aggregate demand and fares by provider and daypart (rush hours, late night and off-peak).

    `fare_index` is the ratio of the daypart's mean fare to the provider's all-day mean.
    """
    daypart_hours = F.map_from_arrays(
        F.lit(list(DAYPARTS)), F.lit([len(hours) for hours in DAYPARTS.values()])
    )
    return _aggregate_by_provider_segment(trips, daypart()).select(
        "provider",
        "daypart",
        "rides",
        (F.col("rides") / daypart_hours[F.col("daypart")]).alias(
            "rides_per_hour_of_day"
        ),
        "avg_fare",
        "fare_per_mile",
        F.expr("avg_fare / (provider_fares / provider_rides)").alias("fare_index"),
    )


def aggregate_by_distance_band(trips: DataFrame) -> DataFrame:
    """Compute each distance band's share of rides and revenue per provider."""
    band_starts = [
        F.when(F.col("trip_distance") >= start, start) for start in DISTANCE_BANDS
    ]
    return _aggregate_by_provider_segment(
        trips, F.greatest(*band_starts).alias("band_start_miles")
    ).selectExpr(
        "provider",
        "band_start_miles",
        "rides",
        "rides / provider_rides AS ride_share",
        "fares / provider_fares AS revenue_share",
        "avg_fare",
        "fare_per_mile",
    )


def surge_index(trips: DataFrame) -> DataFrame:
    """Compute the ratio of actual to baseline revenue per pickup zone and hour.

    The baseline prices each trip at the mean fare for its provider and route.
    The trips are scanned twice, which is cheaper than shuffling them once.
    """
    join_keys = ["provider", *ROUTE_COLUMNS]
    baseline_fares = trips.groupBy(*join_keys).agg(
        F.avg("fare_amount").alias("usual_fare")
    )
    return (
        join_lookup(trips, baseline_fares, join_keys)
        .groupBy(
            "pickup_location_id",
            clock.epoch_hour("pickup_datetime").alias("hour_start"),
        )
        .agg(
            F.count("*").alias("rides"),
            F.sum("fare_amount").alias("revenue"),
            F.sum("usual_fare").alias("usual_revenue"),
        )
        .withColumn("hour_start", clock.from_epoch_hour("hour_start"))
        .withColumn("surge_index", F.col("revenue") / F.col("usual_revenue"))
    )


def compute_price_gap(
    trips: DataFrame, provider_a: str = "uber", provider_b: str = "lyft"
) -> DataFrame:
    """Compare two providers' mean fares per route, controlling for hour of day.

    Only hours in which both providers served the route are included, each weighted by their combined
    trip count. This avoids bias against a provider with more trips during high-fare hours.
    """
    fare_columns = {
        provider: f"{provider}_fare" for provider in (provider_a, provider_b)
    }
    mean_fares = [
        F.avg(F.when(F.col("provider") == provider, F.col("fare_amount"))).alias(column)
        for provider, column in fare_columns.items()
    ]
    fare_a, fare_b = map(F.col, fare_columns.values())
    matched_hours = (
        trips.filter(F.col("provider").isin(provider_a, provider_b))
        .groupBy(*ROUTE_COLUMNS, "pickup_hour")
        .agg(F.count("*").alias("rides"), *mean_fares)
        .filter(fare_a.isNotNull() & fare_b.isNotNull())
    )
    return (
        matched_hours.groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").cast("int").alias("matched_hours"),
            F.sum("rides").alias("matched_rides"),
            *[
                (F.sum(F.col(name) * F.col("rides")) / F.sum("rides")).alias(name)
                for name in fare_columns.values()
            ],
        )
        .withColumn("price_ratio", fare_a / fare_b)
    )


def asof_join_app_fares(
    metered: DataFrame, app: DataFrame, max_age_seconds: int = clock.SECONDS_PER_DAY
) -> DataFrame:
    """As-of join each metered trip to the latest app trip on the same route at or before its pickup time."""
    metered_fares = metered.selectExpr(
        "pickup_datetime", *ROUTE_COLUMNS, "fare_amount AS metered_fare"
    )
    return asof_join(
        metered_fares,
        app,
        ROUTE_COLUMNS,
        "pickup_datetime",
        "fare_amount",
        max_age_seconds,
    ).selectExpr(
        *metered_fares.columns,
        "match_time AS app_pickup_datetime",
        "match_value AS app_fare",
        "metered_fare / match_value AS fare_ratio",
    )


def fit_monthly_tariffs(trips: DataFrame, min_rides: int = 10) -> DataFrame:
    """Estimate the base fare, per-mile rate and per-minute rate for each provider and month using OLS."""
    valid_trips = trips.filter(is_finite("fare_amount"))
    fits = fit_two_feature_ols(
        valid_trips,
        ["provider", trip_month()],
        "fare_amount",
        "trip_distance",
        "trip_duration_minutes",
    )
    return fits.filter(F.col("observations") >= min_rides).withColumnsRenamed(
        {
            "observations": "rides",
            "intercept": "base_fare",
            "slope_a": "per_mile",
            "slope_b": "per_minute",
        }
    )


def compute_tipping_stats(metered_raw: DataFrame, app_raw: DataFrame) -> DataFrame:
    """Compute tip frequency and amounts by provider and payment type.

    Takes raw records because silver drops the payment type and fills null app tips. Null app tips
    count as zero; null metered tips are unknown and excluded from the tip averages and rates.
    """
    common_columns = ("provider", "fare_amount", "tip_amount")
    metered = clean(metered_raw, METERED, keep=["payment_type"]).selectExpr(
        *common_columns, "payment_type", "tip_amount IS NULL AS unrecorded"
    )
    app = clean(app_raw, APP, keep=["tips"]).selectExpr(
        *common_columns, "tips IS NULL AS unrecorded"
    )
    return (
        metered.unionByName(app, allowMissingColumns=True)
        .groupBy("provider", "payment_type")
        .agg(
            F.count("*").alias("rides"),
            F.count_if("unrecorded").alias("unrecorded_tips"),
            F.expr("avg(int(tip_amount > 0))").alias("tipped_share"),
            F.avg("tip_amount").alias("avg_tip"),
            F.expr(
                "100 * sum(tip_amount) / sum(nvl2(tip_amount, fare_amount, NULL))"
            ).alias("tip_rate_pct"),
        )
    )


def compute_all_in_prices(raw_feeds: RawFeeds) -> DataFrame:
    """Sum fares, tips, tolls, taxes and surcharges by provider and month.

    Revenue elsewhere includes only the fare. Extra charges differ by feed, so only all-in prices are
    comparable across providers. Null amounts count as 0. `total_itemised` is the sum of the components
    and is used in both ratios. `total_charged` is the total reported by the meter, which often differs
    from that sum; it is null for feeds that don't report one.
    """

    def extract_charges(feed: Feed, raw: DataFrame) -> DataFrame:
        extras = EXTRA_CHARGES[feed]
        raw = raw.withColumn("total_charged", F.expr(AMOUNT_CHARGED[feed]))
        trips = clean(
            raw,
            feed,
            keep=[
                "total_charged",
                *(column for columns in extras.values() for column in columns),
            ],
        )
        sum_exprs = [
            f"{' + '.join(f'coalesce({column}, 0D)' for column in columns)} AS {charge_type}"
            for charge_type, columns in {
                "fares": ["fare_amount"],
                "tips": ["tip_amount"],
                **extras,
            }.items()
        ]
        return trips.selectExpr(
            "provider",
            "pickup_datetime",
            "trip_distance AS miles",
            "total_charged",
            *sum_exprs,
        )

    charge_types = ("fares", "tips", "tolls", "taxes", "surcharges")
    return (
        union_all(extract_charges(feed, raw) for feed, raw in raw_feeds.items())
        .groupBy("provider", trip_month())
        .agg(
            F.count("*").alias("rides"),
            *[
                F.sum(name).alias(name)
                for name in (*charge_types, "total_charged", "miles")
            ],
        )
        .selectExpr("*", f"{' + '.join(charge_types)} AS total_itemised")
        .selectExpr(
            "*",
            "try_divide(fares, total_itemised) AS fare_share",
            "total_itemised / miles AS paid_per_mile",
        )
        .drop("miles")
    )


def driver_pay(trips: DataFrame) -> DataFrame:
    """Compute drivers' share of fares and pay per occupied hour by provider and week (starting Monday).

    Requires a `driver_pay` column; rows where it is null are excluded.
    """
    week_start = F.trunc(clock.date_of("pickup_datetime"), "week").alias("week_start")
    return (
        trips.filter("driver_pay IS NOT NULL")
        .groupBy("provider", week_start)
        .agg(
            F.count("*").alias("rides"),
            F.sum("fare_amount").alias("total_revenue"),
            F.sum("driver_pay").alias("total_driver_pay"),
            F.expr("sum(driver_pay) / sum(fare_amount)").alias("pay_share"),
            F.expr("60 * sum(driver_pay) / sum(trip_duration_minutes)").alias(
                "pay_per_hour"
            ),
            F.expr("count_if(driver_pay > fare_amount)").alias("subsidised_rides"),
        )
    )
