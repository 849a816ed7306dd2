"""Anomaly detection for trips that pass validation but have an unusual mix of route, distance, duration and fare.

The model computes three standardised residuals, all on a log scale: distance given the route,
duration given the distance and pickup hour, and fare given the distance, duration and provider.
Since each is conditional on the previous one, they are approximately independent, and their
Euclidean norm is a Mahalanobis distance.

Every trip is scored. Statistics for sparse routes are shrunk toward those of their two zones, and zone
statistics toward the citywide ones. Per-provider regressions are likewise shrunk toward the pooled fit.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.concurrency import map_concurrently
from triplake.feeds import PROVIDERS, ROUTE_COLUMNS
from triplake.functions.numbers import is_finite
from triplake.models.backtesting import model_table
from triplake.operators.lookup import prepare_stored_lookup
from triplake.operators.quantiles import nearest_rank_percentile, build_ranked_histogram
from triplake.operators.regression import fit_two_feature_ols
from triplake.sources.lake import Lake
from triplake.sources.scratch import staged

MODEL = "unusual_trips"
MEASURES = ("trip_distance", "trip_duration_minutes", "fare_amount")

DISTANCE_BINS_PER_LOG_UNIT = 50
# Keeps the regression solvable when a predictor is constant; negligible otherwise.
RIDGE = 1e-9

# Grouping keys for each distance statistics table.
DISTANCE_STATS_KEYS = {
    "routes": ROUTE_COLUMNS,
    "pickups": ROUTE_COLUMNS[:1],
    "dropoffs": ROUTE_COLUMNS[1:],
    "city": (),
}
# The target and two predictors of each per-provider regression.
REGRESSIONS = {
    "duration": ("log_minutes", "log_miles", "congestion"),
    "fare": ("log_fare", "log_miles", "log_minutes"),
}


def train(
    lake: Lake,
    trips: DataFrame,
    provider_prior: float = 20.0,
    trim_z_score: float = 3.5,
    min_rmse: float = 0.05,
    min_distance_stddev: float = 0.2,
) -> None:
    """Compute and store the distance statistics, hourly congestion and per-provider regressions.

    `provider_prior` is the weight of the pooled fit, in trips. Trips whose standardised residual in an initial fit
    exceeds `trim_z_score` are excluded from the refit, so outliers can't mask themselves. `min_rmse` and
    `min_distance_stddev` are log-scale floors that avoid flagging tiny deviations from a fixed tariff or route.
    """
    trips = staged(trips.select("provider", "pickup_hour", *ROUTE_COLUMNS, *MEASURES))
    stats = {
        part: _compute_distance_stats(trips, keys, min_distance_stddev)
        for part, keys in DISTANCE_STATS_KEYS.items()
    }
    stats["hours"] = _hourly_congestion(trips)
    map_concurrently(
        lake.spark,
        lambda part: model_table(lake, MODEL, part).overwrite(stats[part]),
        stats,
    )

    stack_args = ", ".join(
        f"'{aspect}', {', '.join(columns)}" for aspect, columns in REGRESSIONS.items()
    )
    samples = _with_log_features(
        lake, trips.filter(is_finite("fare_amount"))
    ).selectExpr(
        "provider", f"stack({len(REGRESSIONS)}, {stack_args}) AS (aspect, y, a, b)"
    )
    model_table(lake, MODEL, "untrimmed_fits").overwrite(
        _fit_provider_regressions(samples, provider_prior, min_rmse)
    )
    inliers = samples.join(
        _read_broadcast_table(lake, "untrimmed_fits"), ["provider", "aspect"]
    )
    inliers = inliers.filter(F.abs(_deviation("y", "a", "b")) <= trim_z_score)
    model_table(lake, MODEL, "fits").overwrite(
        _fit_provider_regressions(inliers, provider_prior, min_rmse)
    )


def score(
    lake: Lake,
    trips: DataFrame,
    score_threshold: float = 5.0,
    distance_prior: float = 3.0,
) -> DataFrame:
    """Return each trip with its three signed deviations, `score`, `main_cause` and `is_unusual` flag.

    Assuming normality, about one trip in 65,000 scores above 5. `distance_prior` is the weight, in trips, of the
    parent level's distance statistics. A deviation is infinite for a non-finite fare, and null only if the
    model had no training data. Trips aren't shuffled unless the route or zone tables are too large to
    broadcast.
    """
    df = _with_log_features(lake, trips)
    for part, keys in DISTANCE_STATS_KEYS.items():
        stats = prepare_stored_lookup(
            model_table(lake, MODEL, part).read()
        ).withColumnRenamed("norm", part)
        df = (
            df.join(stats, list(keys), "left")
            if keys
            else df.withColumn(part, _collect_as_literal(stats, part))
        )
    pickup, dropoff = (
        _shrink_to_prior(F.col(part), F.col("city"), distance_prior)
        for part in ("pickups", "dropoffs")
    )
    centre = (pickup.usual + dropoff.usual) / 2
    stddev = F.greatest(pickup.spread, dropoff.spread)
    zone_stats = F.struct(centre.alias("usual"), stddev.alias("spread"))
    df = df.withColumn("zones", zone_stats).withColumn(
        "norm", _shrink_to_prior(F.col("routes"), F.col("zones"), distance_prior)
    )
    df = df.selectExpr(
        "*", "(log_miles - norm.usual) / norm.spread AS distance_deviation"
    )

    fits = _read_broadcast_table(lake, "fits")
    for aspect, (y, a, b) in REGRESSIONS.items():
        deviation = F.when(is_finite(y), _deviation(y, a, b)).otherwise(math.inf)
        joined = df.join(fits.filter(F.col("aspect") == aspect), "provider", "left")
        df = joined.select(*df.columns, deviation.alias(f"{aspect}_deviation"))

    deviations = {
        aspect: F.col(f"{aspect}_deviation") for aspect in ("distance", *REGRESSIONS)
    }
    anomaly_score = F.sqrt(
        sum(F.zeroifnull(deviation * deviation) for deviation in deviations.values())
    )
    return df.select(
        "provider",
        "pickup_datetime",
        *ROUTE_COLUMNS,
        *MEASURES,
        *deviations.values(),
        anomaly_score.alias("score"),
        _most_anomalous_aspect(deviations).alias("main_cause"),
        (anomaly_score > score_threshold).alias("is_unusual"),
    )


def _compute_distance_stats(
    trips: DataFrame, keys: Sequence[str], min_stddev: float
) -> DataFrame:
    """Return a `norm` struct per group: count (`trips`), median (`usual`) and robust stddev (`spread`) of log miles."""
    binned_log_miles = (
        F.rint(F.log("trip_distance") * DISTANCE_BINS_PER_LOG_UNIT)
        / DISTANCE_BINS_PER_LOG_UNIT
    )
    # The 16th and 84th percentiles lie one standard deviation either side of a normal distribution's mean.
    stddev = F.greatest(
        (nearest_rank_percentile(84) - nearest_rank_percentile(16)) / 2,
        F.lit(min_stddev),
    )
    stats = F.struct(
        F.max("known").alias("trips"),
        nearest_rank_percentile(50).alias("usual"),
        stddev.alias("spread"),
    )
    return (
        build_ranked_histogram(trips, keys, binned_log_miles)
        .groupBy(*keys)
        .agg(stats.alias("norm"))
    )


def _collect_as_literal(stats: DataFrame, column: str) -> Column:
    fields = stats.first()[column].asDict()
    return F.struct(
        *[F.lit(value).cast("double").alias(field) for field, value in fields.items()]
    )


def _shrink_to_prior(stats: Column, prior: Column, prior_weight: float) -> Column:
    """Shrink group statistics toward the prior, less so as trips increase. One trip gives no variance estimate."""
    centre = (stats.trips * stats.usual + prior_weight * prior.usual) / (
        stats.trips + prior_weight
    )
    variance = (
        (stats.trips - 1) * stats.spread**2 + prior_weight * prior.spread**2
    ) / (stats.trips - 1 + prior_weight)
    return F.struct(
        F.nvl(centre, prior.usual).alias("usual"),
        F.nvl(F.sqrt(variance), prior.spread).alias("spread"),
    )


def _hourly_congestion(trips: DataFrame) -> DataFrame:
    """Return each pickup hour's mean log pace (minutes per mile) minus the average over all hours."""
    log_pace = F.log("trip_duration_minutes") - F.log("trip_distance")
    hourly_pace = trips.groupBy("pickup_hour").agg(F.avg(log_pace).alias("pace"))
    return hourly_pace.selectExpr(
        "pickup_hour", "pace - avg(pace) OVER () AS congestion"
    )


def _read_broadcast_table(lake: Lake, part: str) -> DataFrame:
    """Read a model table that is always small enough to broadcast: one row per hour of day, or two per provider."""
    return F.broadcast(model_table(lake, MODEL, part).read())


def _with_log_features(lake: Lake, trips: DataFrame) -> DataFrame:
    with_congestion = trips.join(
        _read_broadcast_table(lake, "hours"), "pickup_hour", "left"
    ).fillna({"congestion": 0.0})
    return with_congestion.selectExpr(
        "*",
        "ln(trip_distance) AS log_miles",
        "ln(trip_duration_minutes) AS log_minutes",
        "ln(fare_amount) AS log_fare",
    )


def _fit_provider_regressions(
    samples: DataFrame, prior_weight: float, min_rmse: float
) -> DataFrame:
    """Fit per-provider regressions, shrunk toward the pooled fit. Unseen providers get the pooled fit."""
    pooled, per_provider = (
        fit_two_feature_ols(samples, keys, "y", "a", "b", RIDGE)
        for keys in (["aspect"], ["provider", "aspect"])
    )
    pooled = pooled.withColumn("provider", F.explode(F.lit(list(PROVIDERS))))
    per_provider = per_provider.select("provider", "aspect", F.struct("*").alias("own"))
    provider_weight = F.col("own.observations") / (
        F.col("own.observations") + prior_weight
    )

    def shrink_to_pooled(name: str) -> Column:
        return F.nvl(
            provider_weight * F.col(f"own.{name}")
            + (1 - provider_weight) * F.col(name),
            F.col(name),
        )

    return pooled.join(per_provider, ["provider", "aspect"], "left").select(
        "provider",
        "aspect",
        *[
            shrink_to_pooled(name).alias(name)
            for name in ("intercept", "slope_a", "slope_b")
        ],
        F.greatest(shrink_to_pooled("rmse"), F.lit(min_rmse)).alias("rmse"),
    )


def _deviation(y: str, a: str, b: str) -> Column:
    return F.expr(f"({y} - intercept - slope_a * {a} - slope_b * {b}) / rmse")


def _most_anomalous_aspect(deviations: dict[str, Column]) -> Column:
    max_deviation = F.greatest(*map(F.abs, deviations.values()))
    return F.coalesce(
        *[
            F.when(F.abs(deviation) == max_deviation, aspect)
            for aspect, deviation in deviations.items()
        ]
    )
