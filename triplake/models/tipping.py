"""Tip propensity model: logistic regression on provider, time, location and fare."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.feeds import ROUTE_COLUMNS
from triplake.functions import clock
from triplake.functions.numbers import clamp
from triplake.functions.trips import daypart
from triplake.models.additive import fit_additive_model, with_score
from triplake.models.backtesting import model_table, report_metrics, split_train_test
from triplake.operators.lookup import prepare_stored_lookup, with_zone
from triplake.sources.lake import Lake
from triplake.sources.scratch import checkpoint_reliably

MODEL = "tip_propensity"
NUMERIC_FEATURES = ("log_fare",)
LOW_CARDINALITY_FEATURES = ("provider", "daypart", "is_weekend")
# Zones with few trips fall back on the borough and service zone effects.
LOCATION_FEATURES = (
    "pickup_service",
    "dropoff_service",
    "pickup_borough",
    "pickup_location_id",
)
TIPPED_CONDITION = "tip_amount > 0"

# Fares outside this range, including NaN, are clamped to it.
LOWEST_FARE, HIGHEST_FARE = 1.0, 500.0
FARE_BINS_PER_LOG_UNIT = 4
# Number of probability bins used to approximate ROC AUC.
PROBABILITY_BINS = 2_000


def _with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    zones = prepare_stored_lookup(zones)
    with_pickup_zone = with_zone(
        trips,
        zones,
        "pickup_location_id",
        pickup_borough="borough",
        pickup_service="service_zone",
    )
    return with_zone(
        with_pickup_zone, zones, "dropoff_location_id", dropoff_service="service_zone"
    ).select(
        "*",
        daypart(),
        clock.is_weekend("pickup_day_of_week").alias("is_weekend"),
        F.log(clamp(F.col("fare_amount"), LOWEST_FARE, HIGHEST_FARE)).alias("log_fare"),
    )


def train(lake: Lake, trips: DataFrame, zones: DataFrame) -> None:
    """Fit the model on trips with a non-null `tip_amount` and store it."""
    aggregated = (
        _with_features(trips.filter("tip_amount IS NOT NULL"), zones)
        .groupBy(
            *LOW_CARDINALITY_FEATURES,
            *LOCATION_FEATURES,
            F.floor(F.col("log_fare") * FARE_BINS_PER_LOG_UNIT).alias("fare_band"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"avg(int({TIPPED_CONDITION}))").alias("label"),
            F.avg("log_fare").alias("log_fare"),
        )
    )
    weights = fit_additive_model(
        checkpoint_reliably(aggregated),
        NUMERIC_FEATURES,
        LOW_CARDINALITY_FEATURES,
        LOCATION_FEATURES,
        logistic=True,
    )
    model_table(lake, MODEL, "weights").overwrite(weights)


def predict(lake: Lake, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the stored model's `tip_probability` to each trip."""
    scored = with_score(
        _with_features(trips, zones),
        model_table(lake, MODEL, "weights").read(),
        LOCATION_FEATURES,
    )
    return scored.selectExpr(*trips.columns, "1 / (1 + exp(-score)) AS tip_probability")


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics for `tip_probability` against the `tipped` label."""
    bins = (
        scored.groupBy(F.floor(F.col("tip_probability") * PROBABILITY_BINS))
        .agg(
            F.count_if("tipped"), F.count_if(~F.col("tipped")), F.sum("tip_probability")
        )
        .collect()
    )
    positives = negatives = probability_sum = concordant_pairs = 0
    for _, bin_positives, bin_negatives, bin_probability_sum in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        probability_sum = probability_sum + bin_probability_sum
    trip_count = positives + negatives
    return {
        "scored_trips": trip_count,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "mean_probability": probability_sum / trip_count if trip_count else None,
        "tipped_share": positives / trip_count if trip_count else None,
    }


def backtest(lake: Lake, trips: DataFrame, zones: DataFrame, cutoff: date) -> DataFrame:
    """Train on trips before `cutoff`, score the rest, and report the evaluation metrics."""
    train_trips, test_trips = split_train_test(trips, cutoff)
    train(lake, train_trips, zones)
    scored = predict(lake, test_trips, zones).selectExpr(
        "provider",
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "fare_amount",
        f"{TIPPED_CONDITION} AS tipped",
        "tip_probability",
    )
    report_metrics(lake, MODEL, quality(scored))
    return scored
