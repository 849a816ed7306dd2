"""Checks on cleaned trips: out-of-month pickups, unknown zones, outages, fare drift and fare outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.feeds import ROUTE_COLUMNS
from triplake.functions import clock
from triplake.functions.trips import trip_month
from triplake.operators.lookup import join_lookup
from triplake.operators.quantiles import lower_median
from triplake.operators.ranking import group_total
from triplake.operators.timelines import find_gaps

FARE_BIN_WIDTH = 5
FARE_BINS = 21
# Additive smoothing: a pseudocount added to every bin to avoid log(0) for empty bins.
BIN_SMOOTHING = 0.5


def summarise_pickup_months(trips: DataFrame) -> DataFrame:
    """Break down each monthly file's trip count and revenue by pickup month.

    `trips` must include the `feed` and `file_month` columns.
    """
    return (
        trips.groupBy(
            "feed",
            "file_month",
            clock.month_of("pickup_datetime").alias("pickup_month"),
        )
        .agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("revenue"))
        .select(
            "feed",
            "file_month",
            "pickup_month",
            F.expr(
                "12 * (year(pickup_month) - year(file_month)) + month(pickup_month) - month(file_month)"
            ).alias("months_off"),
            "trips",
            "revenue",
            (F.col("trips") / group_total("trips", "feed", "file_month")).alias(
                "share_of_file"
            ),
        )
    )


def find_unknown_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return zone IDs used by trips but missing from `zones`, with usage statistics per feed and trip endpoint."""
    endpoints = trips.selectExpr(
        "feed",
        "pickup_datetime",
        "fare_amount",
        "stack(2, 'pickup', pickup_location_id, 'dropoff', dropoff_location_id) AS (trip_end, location_id)",
    )
    zone_stats = endpoints.groupBy("feed", "trip_end", "location_id").agg(
        F.count("*").alias("trips"),
        F.sum("fare_amount").alias("revenue"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    return zone_stats.join(
        zones, F.col("location_id") == F.col("locationid"), "left_anti"
    )


def find_outages(trips: DataFrame, threshold_seconds: int = clock.HOUR) -> DataFrame:
    """Return the gaps between each provider's consecutive pickups that exceed `threshold_seconds`."""
    gaps = find_gaps(
        trips, ["provider"], clock.epoch_second("pickup_datetime"), threshold_seconds
    )
    return gaps.select(
        "provider",
        clock.from_epoch_second(F.col("from_second")).alias("gap_start"),
        clock.from_epoch_second(F.col("to_second")).alias("gap_end"),
        (F.col("to_second") - F.col("from_second")).alias("gap_seconds"),
    )


def compute_fare_drift(trips: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of each provider's fares.

    Fares are grouped into $5 bins, with an open-ended last bin for $100 and above. As a rule
    of thumb, a PSI above 0.25 indicates significant drift.
    """
    last_bin_edge = F.lit(FARE_BIN_WIDTH * (FARE_BINS - 1))
    fare_bin = (
        F.floor(F.least("fare_amount", last_bin_edge) / FARE_BIN_WIDTH)
        .cast("int")
        .alias("bin")
    )
    histograms = (
        trips.groupBy("provider", trip_month(), fare_bin)
        .agg(F.count("*").alias("trips"))
        .groupBy("provider", "trip_month")
        .agg(
            F.sum("trips").alias("trips"),
            F.map_from_entries(F.collect_list(F.struct("bin", "trips"))).alias("bins"),
        )
    )
    month_window = Window.partitionBy("provider").orderBy("trip_month")
    month_pairs = histograms.withColumns(
        {
            f"previous_{name}": F.lag(name).over(month_window)
            for name in ("trip_month", "trips", "bins")
        }
    ).filter(F.add_months("previous_trip_month", 1) == F.col("trip_month"))

    def compute_bin_share(prefix: str, bin_index: Column) -> Column:
        bin_count = F.coalesce(F.try_element_at(f"{prefix}bins", bin_index), F.lit(0))
        return (bin_count + BIN_SMOOTHING) / (
            F.col(f"{prefix}trips") + BIN_SMOOTHING * FARE_BINS
        )

    def add_psi_term(acc: Column, bin_index: Column) -> Column:
        current = compute_bin_share("", bin_index)
        previous = compute_bin_share("previous_", bin_index)
        return acc + (current - previous) * F.log(current / previous)

    psi = F.aggregate(
        F.sequence(F.lit(0), F.lit(FARE_BINS - 1)), F.lit(0.0), add_psi_term
    )
    return month_pairs.select(
        "provider",
        "trip_month",
        "trips",
        "previous_trips",
        psi.alias("stability_index"),
    )


def find_fare_outliers(
    trips: DataFrame, factor: float = 2.0, min_route_trips: int = 5
) -> DataFrame:
    """Return trips with a fare above `median * factor` or below `median / factor`, using the route's exact median."""
    route_medians = (
        lower_median(trips, ROUTE_COLUMNS, "fare_amount")
        .filter(F.col("known") >= min_route_trips)
        .selectExpr(
            *ROUTE_COLUMNS, "known AS route_trips", "median AS route_median_fare"
        )
    )
    fare = F.col("fare_amount")
    median = F.col("route_median_fare")
    return (
        join_lookup(trips, route_medians, ROUTE_COLUMNS)
        .select(
            "provider",
            "pickup_datetime",
            *ROUTE_COLUMNS,
            "fare_amount",
            "route_trips",
            "route_median_fare",
        )
        .withColumn(
            "direction",
            F.when(fare > median * factor, "high").when(fare < median / factor, "low"),
        )
        .filter("direction IS NOT NULL")
    )
