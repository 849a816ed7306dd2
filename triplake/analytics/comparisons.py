"""Month-over-month revenue decomposition and statistical comparison of providers."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.feeds import ROUTE_COLUMNS
from triplake.functions.trips import trip_month
from triplake.operators.ranking import group_total
from triplake.operators.totals import roll_up_totals, as_totals

# Provider comparison metrics, as (numerator, denominator) SQL expressions over the trip totals.
RATIOS = {
    "avg_fare": ("fares", "rides"),
    "fare_per_mile": ("fares", "miles"),
    "tip_rate_pct": ("100 * tips", "fares"),
    "minutes_per_mile": ("minutes", "miles"),
}


def compute_revenue_bridge(trips_df: DataFrame) -> DataFrame:
    """Decompose each provider's revenue change from the previous calendar month into four effects.

    `calendar_effect` captures the change in month length and `volume_effect` the change in rides per day, both
    at the previous mean fare. `price_effect` captures changes in mean fare on routes present in both months.
    `mix_effect` is the residual, caused by shifts between cheaper and more expensive routes. Ride counts for
    both months are included, since a month may contain only a few trips with incorrect timestamps.
    """

    def lag_one_month(name: str, *keys: str) -> Column:
        month_index = F.year("trip_month") * 12 + F.month("trip_month")
        return F.max(name).over(
            Window.partitionBy(*keys).orderBy(month_index).rangeBetween(-1, -1)
        )

    group_keys = ("provider", *ROUTE_COLUMNS)
    revenue_at_old_fares = (
        F.col("rides")
        * lag_one_month("fares", *group_keys)
        / lag_one_month("rides", *group_keys)
    )
    monthly_df = (
        roll_up_totals(
            as_totals(trips_df).select("*", trip_month()), [*group_keys, "trip_month"]
        )
        .withColumn(
            "price_effect",
            F.coalesce(F.col("fares") - revenue_at_old_fares, F.lit(0.0)),
        )
        .groupBy("provider", "trip_month")
        .agg(*[F.sum(name).alias(name) for name in ("rides", "fares", "price_effect")])
        .withColumns(
            {
                f"old_{name}": lag_one_month(name, "provider")
                for name in ("rides", "fares")
            }
        )
        .filter("old_rides IS NOT NULL")
        .withColumn(
            "length_ratio", F.expr("day(last_day(trip_month)) / day(trip_month - 1)")
        )
    )
    return monthly_df.selectExpr(
        "provider",
        "trip_month",
        "old_fares AS previous_revenue",
        "old_fares * (length_ratio - 1) AS calendar_effect",
        "old_fares * (rides / old_rides - length_ratio) AS volume_effect",
        "fares - price_effect - old_fares * (rides / old_rides) AS mix_effect",
        "price_effect",
        "fares AS revenue",
        "old_rides AS previous_rides",
        "rides",
    )


def compare_providers(
    trips_df: DataFrame,
    first: str = "uber",
    second: str = "lyft",
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the difference between two providers for each metric in `RATIOS`, with a confidence interval.

    Trips on the same day share weather and traffic, so observations are clustered by day; treating trips as
    independent would make trivial differences look significant. The standard error uses the delta method,
    based on each day's influence on the difference (the `pull` column). It needs a few dozen days to be
    reliable, and is null for a single day.
    """
    stack_args = ", ".join(
        f"'{name}', double({numer}), double({denom})"
        for name, (numer, denom) in RATIOS.items()
    )
    daily_df = roll_up_totals(
        as_totals(trips_df.filter(F.col("provider").isin(first, second))),
        ["provider", "trip_date"],
    )
    daily_df = daily_df.selectExpr(
        "provider",
        "trip_date",
        f"stack({len(RATIOS)}, {stack_args}) AS (figure, above, below)",
    )

    is_first = F.col("provider") == first
    denom_sum = group_total("below", "figure", "provider")
    influence_df = (
        daily_df.withColumns(
            {
                "ratio": group_total("above", "figure", "provider") / denom_sum,
                "all_below": denom_sum,
            }
        )
        .groupBy("figure", "trip_date")
        .agg(
            F.sum(
                F.when(is_first, 1).otherwise(-1)
                * F.expr("(above - ratio * below) / all_below")
            ).alias("pull"),
            F.max(F.when(is_first, F.col("ratio"))).alias("first_ratio"),
            F.max(F.when(~is_first, F.col("ratio"))).alias("second_ratio"),
        )
    )
    metrics_df = influence_df.groupBy("figure").agg(
        F.count("*").alias("days"),
        F.max("first_ratio").alias(f"{first}_value"),
        F.max("second_ratio").alias(f"{second}_value"),
        F.expr("max(first_ratio) - max(second_ratio)").alias("difference"),
        F.expr("sqrt(sum(pull * pull) * try_divide(count(*), count(*) - 1))").alias(
            "standard_error"
        ),
    )
    difference = F.col("difference")
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.col("standard_error")
    return metrics_df.filter(difference.isNotNull()).withColumns(
        {
            "lower_bound": difference - margin,
            "upper_bound": difference + margin,
            "is_significant": F.abs(difference) > margin,
        }
    )
