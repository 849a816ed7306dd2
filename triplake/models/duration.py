"""Predict trip duration from features known at pickup.

Log duration is modelled as a quadratic in log distance plus effects for the hour, weekend, feed and
both zones. The log scale makes congestion multiplicative rather than additive, and puts the
prediction near the median, which keeps the absolute error low.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.feeds import ROUTE_COLUMNS
from triplake.functions import clock
from triplake.functions.numbers import clamp
from triplake.functions.trips import is_metered
from triplake.models.additive import fit_additive_model, with_score
from triplake.models.backtesting import model_table, report_metrics, split_train_test
from triplake.sources.lake import Lake
from triplake.sources.scratch import checkpoint_and_measure

MODEL = "trip_duration"
NUMERIC_FEATURES = ("log_miles", "log_miles_squared")
LOW_CARDINALITY_FEATURES = ("pickup_hour", "is_weekend", "is_metered")

SHORTEST_MINUTES, LONGEST_MINUTES = 1.0, 300.0
# Meters report distances close to zero, whose logarithms would dominate the fit.
MIN_MILES = 0.1
DISTANCE_BINS_PER_LOG_UNIT = 2


def _with_features(trips: DataFrame) -> DataFrame:
    log_miles = F.log(F.greatest("trip_distance", F.lit(MIN_MILES)))
    return trips.withColumns(
        {
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
            "is_weekend": clock.is_weekend("pickup_day_of_week"),
            "is_metered": is_metered(),
        }
    )


def train(lake: Lake, trips: DataFrame) -> float | None:
    """Fit and store the model. Return the overall minutes per mile for use as a baseline."""
    aggregated = (
        _with_features(trips)
        .groupBy(
            *LOW_CARDINALITY_FEATURES,
            *ROUTE_COLUMNS,
            F.floor(F.col("log_miles") * DISTANCE_BINS_PER_LOG_UNIT).alias(
                "distance_band"
            ),
        )
        .agg(
            F.count("*").alias("trips"),
            F.avg(F.log("trip_duration_minutes")).alias("label"),
            *[F.avg(name).alias(name) for name in NUMERIC_FEATURES],
            F.sum("trip_duration_minutes").alias("minutes"),
            F.sum("trip_distance").alias("miles"),
        )
    )
    aggregated, metrics = checkpoint_and_measure(
        aggregated, pace=F.expr("sum(minutes) / sum(miles)")
    )
    model_table(lake, MODEL, "weights").overwrite(
        fit_additive_model(
            aggregated, NUMERIC_FEATURES, LOW_CARDINALITY_FEATURES, ROUTE_COLUMNS
        )
    )
    return metrics["pace"]


def predict(lake: Lake, trips: DataFrame) -> DataFrame:
    """Add the stored model's `predicted_minutes` to each trip. Zones unseen in training have no effect."""
    scored = with_score(
        _with_features(trips), model_table(lake, MODEL, "weights").read(), ROUTE_COLUMNS
    )
    predicted_minutes = clamp(F.exp("score"), SHORTEST_MINUTES, LONGEST_MINUTES)
    return scored.select(*trips.columns, predicted_minutes.alias("predicted_minutes"))


def backtest(lake: Lake, trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on trips before `cutoff`, score the rest, and report the MAE against a constant-pace baseline."""
    train_trips, test_trips = split_train_test(trips, cutoff)
    baseline_pace = train(lake, train_trips)
    scored = predict(lake, test_trips).selectExpr(
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "trip_distance",
        "trip_duration_minutes AS actual_minutes",
        "predicted_minutes",
    )
    actual = F.col("actual_minutes")
    metrics = scored.agg(
        F.count("*").alias("scored_trips"),
        F.avg(F.abs(F.col("predicted_minutes") - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("trip_distance") * F.lit(baseline_pace) - actual)).alias(
            "baseline_error"
        ),
    )
    report_metrics(lake, MODEL, metrics.first().asDict())
    return scored
