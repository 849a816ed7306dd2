"""Trip column expressions and sort orders shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.feeds import METERED_PROVIDER, ROUTE_COLUMNS
from triplake.functions import clock

# Pickup hours for each daypart.
DAYPARTS = {
    "morning_rush": (7, 8),
    "evening_rush": (17, 18, 19),
    "late_night": (22, 23, 0, 1),
    "off_peak": (2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 14, 15, 16, 20, 21),
}


def trip_date() -> Column:
    """Return the pickup date as `trip_date`."""
    return clock.date_of("pickup_datetime").alias("trip_date")


def trip_month() -> Column:
    """Return the first day of the pickup month as `trip_month`."""
    return clock.month_of("pickup_datetime").alias("trip_month")


def daypart() -> Column:
    """Map the pickup hour to its `daypart` label."""
    daypart_by_hour = {hour: name for name, hours in DAYPARTS.items() for hour in hours}
    return F.lit([daypart_by_hour[hour] for hour in range(24)])[
        F.col("pickup_hour")
    ].alias("daypart")


def duration_seconds() -> Column:
    """Convert the trip duration from minutes to the nearest whole second."""
    return F.rint(F.col("trip_duration_minutes") * 60).cast("bigint")


def is_metered() -> Column:
    """Return whether the trip came from the metered feed."""
    return F.col("provider") == METERED_PROVIDER


def route_sort_order(rides_col: str = "rides") -> list[Column | str]:
    """Return the route sort keys: ride count descending, then pickup and dropoff zone ascending."""
    return [F.desc(rides_col), *ROUTE_COLUMNS]
