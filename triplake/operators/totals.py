"""Additive trip totals. Unlike averages, sums can be merged across files and batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.trips import trip_date

# SQL expressions for a single trip's contribution to each sum.
SUM_EXPRESSIONS = {
    "rides": "1L",
    "fares": "fare_amount",
    "miles": "trip_distance",
    "minutes": "trip_duration_minutes",
    "speeds": "speed_mph",
    "tips": "tip_amount",
    "known_tips": "IF(tip_amount IS NULL, 0L, 1L)",
}


def as_totals(trips: DataFrame) -> DataFrame:
    """Add `trip_date` and the additive measures to each trip, so trips can be rolled up like stored totals."""
    measure_exprs = [
        f"{expression} AS {name}" for name, expression in SUM_EXPRESSIONS.items()
    ]
    return trips.select("*", trip_date()).selectExpr("*", *measure_exprs)


def roll_up_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate totals to a coarser grain, keeping the same measures. Spark prunes any that are unused downstream."""
    return totals.groupBy(*keys).agg(
        *[
            F.expr(f"sum({name}) AS {name}")
            for name in totals.columns
            if name in SUM_EXPRESSIONS
        ]
    )
