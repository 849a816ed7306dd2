"""An additive OLAP cube with all subtotals, so dashboards can slice it without scanning trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.trips import trip_month
from triplake.operators.totals import roll_up_totals, as_totals
from triplake.sources.lake import Lake
from triplake.sources.table import Table

DIMENSIONS = ("provider", "trip_month", "pickup_hour", "pickup_location_id")


def cube_table(lake: Lake) -> Table:
    return lake.table("gold", "trip_cube", sort_by=DIMENSIONS)


def trip_cube(trips: DataFrame) -> DataFrame:
    """Aggregate rides, revenue, miles and minutes for all 16 grouping sets; a null dimension means all values.

    Trips are pre-aggregated to the finest grain, so the cube's 16-fold expansion applies to aggregates, not trips.
    """
    base_totals = roll_up_totals(as_totals(trips).select("*", trip_month()), DIMENSIONS)
    return base_totals.cube(*DIMENSIONS).agg(
        F.sum("rides").alias("ride_count"),
        F.sum("fares").alias("total_revenue"),
        F.sum("miles").alias("total_distance"),
        F.sum("minutes").alias("total_minutes"),
    )
