"""Week-ahead forecast of hourly pickups per zone.

Each forecast is the citywide daily volume times the share of it for that zone and hour. The volume
comes from a trend fitted to daily totals. The share starts as the zone's size times the citywide
weekly profile, and moves toward the zone's own seasonality as its trip count grows.

All history is used. A day's weight decays exponentially with age and decreases with its residual
from the trend, so outliers such as outages or storms have little effect.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions import clock
from triplake.functions.clock import HOURS_PER_WEEK
from triplake.models.backtesting import model_table, report_metrics
from triplake.operators.lookup import join_lookup
from triplake.operators.ranking import group_total
from triplake.sources.lake import Lake
from triplake.sources.scratch import checkpoint_and_measure, checkpoint_reliably

MODEL = "zone_demand"
ZONE = "pickup_location_id"

REWEIGHTING_ITERATIONS = 5
# Cap the decay at this many half-lives so that weights don't round to zero.
MAX_HALF_LIVES = 40
# Ridge penalty shrinking growth toward zero, equivalent to one day of history at this squared distance in days.
GROWTH_PRIOR = 25.0
# A weekday with this share of the total weight (e.g. only outlier dates) is shrunk halfway to the overall level.
WEEKDAY_PRIOR_SHARE = 0.002

# Seasonal grouping keys from coarse to fine, each with the pickup count at which a zone's own pattern gets half the weight.
SEASONALITY_LEVELS = (
    (("hour_of_day",), 10),
    (("is_weekend", "hour_of_day"), 30),
    (("slot",), 200),
)


def count_hourly_pickups(trips: DataFrame, start: date) -> DataFrame:
    """Count pickups per zone and `hour`, the offset in hours from 00:00 on `start`."""
    hour = clock.epoch_hour("pickup_datetime") - F.unix_date(F.lit(start)) * 24
    return trips.groupBy(ZONE, hour.alias("hour")).agg(F.count("*").alias("pickups"))


def forecast_daily_totals(
    daily_totals: DataFrame, half_life_days: float, day_tolerance: float
) -> tuple[list[float], DataFrame]:
    """Return forecast trips for days 0 to 6 and each past day's `weight`, given `trips` for `day` -1, -2, ...

    Log trips are modelled as a weekday level plus a linear trend, fitted by iteratively reweighted least squares
    on seven rows of sums. Days are weighted by trip count, so outlier dates are negligible. A day that deviates from
    the trend by the fraction `day_tolerance` beyond sampling noise gets a quarter of its weight. The trend is
    extrapolated for at most four half-lives.
    """
    daily_totals, metrics = checkpoint_and_measure(daily_totals, newest=F.max("day"))
    day = F.col("day").cast("double")
    trips = F.col("trips")
    weekday = F.pmod("day", 7).cast("int")
    decay = F.pow(
        0.5,
        F.least(
            ((metrics["newest"] or 0) - day) / half_life_days, F.lit(MAX_HALF_LIVES)
        ),
    )
    weight, volumes = decay, [0.0] * 7
    for _ in range(REWEIGHTING_ITERATIONS if metrics["newest"] else 0):
        terms = (
            F.lit(1),
            day,
            F.log(trips),
            day * day,
            day * F.log(trips),
            weight * trips,
        )
        sums = np.zeros((7, len(terms)))
        for index, *values in (
            daily_totals.groupBy(weekday)
            .agg(*[F.sum(weight * trips * term) for term in terms])
            .collect()
        ):
            sums[index] = values
        centre, growth, levels = _fit_trend(*sums.T)
        volumes = [
            math.exp(level + growth * min(horizon - centre, 4 * half_life_days))
            for horizon, level in enumerate(levels)
        ]
        residual = F.log(trips) - F.lit(levels)[weekday] - growth * (day - centre)
        weight = (
            decay
            / (1 + (residual / (math.log1p(day_tolerance) + 3 / F.sqrt(trips))) ** 2)
            ** 2
        )
    return volumes, daily_totals.select("day", weight.alias("weight"))


def _fit_trend(*sums: np.ndarray) -> tuple[float, float, list[float]]:
    """Return the weighted mean day, the daily growth rate, and each weekday's level on that mean day."""
    weights, sum_days, sum_logs, sum_day_squares, sum_day_logs, sum_weight_squares = (
        sums
    )
    mean_days, mean_logs = (
        np.divide(total, weights, np.zeros(7), where=weights > 0)
        for total in (sum_days, sum_logs)
    )
    mean_day_weight = sum_weight_squares.sum() / weights.sum()
    denominator = (
        max((sum_day_squares - sum_days * mean_days).sum(), 0)
        + GROWTH_PRIOR * mean_day_weight
    )
    centre = sum_days.sum() / weights.sum()
    growth = (sum_day_logs - sum_days * mean_logs).sum() / denominator
    levels = mean_logs + growth * (centre - mean_days)
    shares = weights / weights.sum()
    blend_weights = shares**2 / (shares**2 + WEEKDAY_PRIOR_SHARE**2)
    return (
        float(centre),
        float(growth),
        (blend_weights * levels + (1 - blend_weights) * (shares @ levels)).tolist(),
    )


def forecast_week(
    hourly_pickups: DataFrame,
    start: date,
    half_life_days: float = 28.0,
    day_tolerance: float = 0.1,
) -> DataFrame:
    """Return `forecast_pickups` for each hourly `slot` of the week from `start`, for every zone seen before it.

    `hourly_pickups` is the output of `count_hourly_pickups`. Rows from `start` onward are ignored.
    """
    history = hourly_pickups.filter("hour < 0").selectExpr(
        "*", "floor(hour / 24) AS day"
    )
    daily_totals = history.groupBy("day").agg(F.sum("pickups").alias("trips"))
    volumes, weights = forecast_daily_totals(
        daily_totals, half_life_days, day_tolerance
    )

    slot = F.pmod("hour", HOURS_PER_WEEK).cast("int").alias("slot")
    weighted_pickups = join_lookup(history, weights, ["day"]).select(
        ZONE, slot, F.expr("pickups * weight AS pickups")
    )
    city_pickups = dict(
        weighted_pickups.groupBy("slot").agg(F.sum("pickups")).collect()
    )
    city_profile, scale_factors = _compute_city_weekly_profile(
        [city_pickups.get(slot, 0) for slot in range(HOURS_PER_WEEK)], volumes
    )

    zero_fill = history.select(ZONE).distinct()
    zero_fill = zero_fill.selectExpr(
        ZONE, f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot", "0D AS pickups"
    )
    grid = (
        weighted_pickups.unionByName(zero_fill)
        .groupBy(ZONE, "slot")
        .agg(F.sum("pickups").alias("seen"))
        .selectExpr(
            "*",
            "slot % 24 AS hour_of_day",
            f"({start.weekday()} + slot DIV 24) % 7 >= 5 AS is_weekend",
        )
        .withColumn(
            "expected", group_total("seen", ZONE) * F.lit(city_profile)[F.col("slot")]
        )
    )
    for keys, prior in SEASONALITY_LEVELS:
        lift = (group_total("seen", ZONE, *keys) + prior) / (
            group_total("expected", ZONE, *keys) + prior
        )
        grid = grid.withColumn("expected", F.col("expected") * lift)
    forecast = F.col("expected") * F.lit(scale_factors)[F.expr("slot DIV 24")]
    return grid.select(ZONE, "slot", forecast.alias("forecast_pickups"))


def _compute_city_weekly_profile(
    pickups: list[float], volumes: list[float]
) -> tuple[list[float], list[float]]:
    """Return each slot's share of past citywide pickups, and daily factors that scale past pickups to the forecast.

    Additive smoothing spreads one pickup over each day, so a weekday with no history still gets a forecast.
    """
    total = max(sum(pickups), 1)
    smoothed = [count + 1 / 24 for count in pickups]
    scale_factors = [
        volume / sum(smoothed[24 * day : 24 * day + 24])
        for day, volume in enumerate(volumes)
    ]
    return [count / total for count in smoothed], scale_factors


def backtest(lake: Lake, trips: DataFrame, start: date) -> DataFrame:
    """Forecast the week from `start`, store the forecast with the actuals, and report the error.

    The baseline is a seasonal naive forecast that repeats the previous week.
    """
    hourly_pickups = checkpoint_reliably(count_hourly_pickups(trips, start))
    actuals = (
        hourly_pickups.filter(
            F.col("hour").between(-HOURS_PER_WEEK, HOURS_PER_WEEK - 1)
        )
        .groupBy(ZONE, F.pmod("hour", HOURS_PER_WEEK).cast("int").alias("slot"))
        .agg(
            F.expr("sum(IF(hour >= 0, pickups, 0))").alias("actual_pickups"),
            F.expr("sum(IF(hour < 0, pickups, 0))").alias("last_week_pickups"),
        )
    )
    hour_start = F.timestamp_add(
        "HOUR", F.col("slot"), F.lit(start).cast("timestamp_ntz")
    )
    table = model_table(lake, MODEL, "forecast")
    table.overwrite(
        forecast_week(hourly_pickups, start)
        .join(actuals, [ZONE, "slot"], "left")
        .fillna(0, ["actual_pickups", "last_week_pickups"])
        .select(
            ZONE,
            hour_start.alias("hour_start"),
            "actual_pickups",
            "last_week_pickups",
            "forecast_pickups",
        )
    )
    metrics = table.read().selectExpr(
        "avg(pow(forecast_pickups - actual_pickups, 2)) AS mean_squared_error",
        "avg(pow(last_week_pickups - actual_pickups, 2)) AS last_week_error",
        "sum(forecast_pickups) AS forecast_total",
        "sum(actual_pickups) AS actual_total",
    )
    report_metrics(lake, MODEL, metrics.first().asDict())
    return table.read()
