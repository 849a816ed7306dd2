"""Predict a trip's most likely dropoff zones from its pickup zone and time.

The model is a lookup table of predictions per pickup zone and six-hour period, built from smoothed counts:
sparse periods are shrunk toward the zone's all-day distribution, and sparse zones toward the citywide one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.feeds import ROUTE_COLUMNS
from triplake.models.backtesting import model_table, report_metrics, split_train_test
from triplake.operators.lookup import prepare_stored_lookup
from triplake.operators.ranking import group_total, top_n_per_group
from triplake.sources.lake import Lake
from triplake.sources.scratch import checkpoint_and_measure

MODEL = "dropoff_zone"
PREDICTION_COLUMNS = ("guess_1", "guess_2", "guess_3")

PERIOD_HOURS = 6
PERIODS = 24 // PERIOD_HOURS
# Trip counts at which a zone's or period's observed counts have the same weight as its prior.
ZONE_PRIOR_TRIPS = 30
PERIOD_PRIOR_TRIPS = 300


def _period_of_day() -> Column:
    return F.expr(f"int(pickup_hour DIV {PERIOD_HOURS})")


def train(lake: Lake, trips: DataFrame) -> None:
    """Store predictions per zone and period (`guesses`) and the citywide fallback for unseen zones (`commonest`)."""
    period_counts = F.array(
        *[F.count_if(_period_of_day() == period) for period in range(PERIODS)]
    )
    routes, metrics = checkpoint_and_measure(
        trips.groupBy(*ROUTE_COLUMNS).agg(
            F.count("*").alias("rides"), period_counts.alias("by_period")
        ),
        rides=F.sum("rides"),
    )
    dropoff_counts = routes.groupBy("dropoff_location_id").agg(
        F.sum("rides").alias("arrivals")
    )
    model_table(lake, MODEL, "commonest").overwrite(
        dropoff_counts.orderBy(F.desc("arrivals"), "dropoff_location_id").limit(
            len(PREDICTION_COLUMNS)
        )
    )

    # Only the citywide top destinations need adding: no other destination unseen for a zone can outrank them.
    fallbacks = routes.select("pickup_location_id").distinct()
    fallbacks = fallbacks.withColumn("dropoff_location_id", F.explode(_commonest(lake)))
    candidates = routes.join(fallbacks, list(ROUTE_COLUMNS), "full").fillna(
        {"rides": 0}
    )
    city_probability = group_total("rides", "dropoff_location_id") / F.lit(
        metrics["rides"]
    )
    zone_probability = (F.col("rides") + ZONE_PRIOR_TRIPS * F.col("city_chance")) / (
        group_total("rides", "pickup_location_id") + ZONE_PRIOR_TRIPS
    )
    scored = (
        candidates.withColumn("city_chance", city_probability)
        .withColumn("zone_chance", zone_probability)
        .selectExpr("*", f"explode(sequence(0, {PERIODS - 1})) AS period")
        .selectExpr(
            "*",
            f"coalesce(by_period[period], 0) + {PERIOD_PRIOR_TRIPS} * zone_chance AS evidence",
        )
    )
    group_keys = ["pickup_location_id", "period"]
    top_candidates = top_n_per_group(
        scored,
        group_keys,
        [F.desc("evidence"), "dropoff_location_id"],
        len(PREDICTION_COLUMNS),
        "place",
    )
    predictions = [
        F.expr(f"max(IF(place = {rank}, dropoff_location_id, NULL))").alias(name)
        for rank, name in enumerate(PREDICTION_COLUMNS, start=1)
    ]
    model_table(lake, MODEL, "guesses").overwrite(
        top_candidates.groupBy(*group_keys).agg(*predictions)
    )


def _commonest(lake: Lake) -> Column:
    """Return the stored citywide top destinations as an array literal, most frequent first."""
    rows = model_table(lake, MODEL, "commonest").read().collect()
    sorted_rows = sorted(rows, key=lambda row: (-row.arrivals, row.dropoff_location_id))
    return F.lit([row.dropoff_location_id for row in sorted_rows]).cast("array<bigint>")


def predict(lake: Lake, trips: DataFrame) -> DataFrame:
    """Add the stored model's top three predicted destinations to each trip, most likely first."""
    fallbacks = _commonest(lake)
    lookup = prepare_stored_lookup(model_table(lake, MODEL, "guesses").read())
    predictions = [
        F.coalesce(name, F.get(fallbacks, index)).alias(name)
        for index, name in enumerate(PREDICTION_COLUMNS)
    ]
    joined = trips.withColumn("period", _period_of_day()).join(
        lookup, ["pickup_location_id", "period"], "left"
    )
    return joined.select(*trips.columns, *predictions)


def backtest(lake: Lake, trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on trips before `cutoff`, score the rest, and report the hit rate against a most-frequent baseline."""
    train_trips, test_trips = split_train_test(trips, cutoff)
    train(lake, train_trips)
    scored = predict(lake, test_trips).select(
        "pickup_datetime", *ROUTE_COLUMNS, *PREDICTION_COLUMNS
    )

    def hit_rate(predictions: Column) -> Column:
        return F.try_divide(
            F.count_if(F.array_contains(predictions, F.col("dropoff_location_id"))),
            F.count("*"),
        )

    metrics = scored.agg(
        F.count("*").alias("scored_trips"),
        hit_rate(F.array(*PREDICTION_COLUMNS)).alias("hit_rate"),
        hit_rate(_commonest(lake)).alias("baseline_hit_rate"),
    )
    report_metrics(lake, MODEL, metrics.first().asDict())
    return scored
