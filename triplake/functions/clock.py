"""Arithmetic on wall-clock timestamps (`timestamp_ntz`), independent of the session time zone.

`date_trunc`, `timestampdiff` and casts to `timestamp` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These functions use wall-clock epoch seconds instead.
This is also several times faster than `hour` or `dayofweek`, which build a calendar object per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_SECOND = 1_000_000
HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_WEEK = 168

SUNDAY, THURSDAY, SATURDAY = 1, 5, 7

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
DAYS_FROM_YEAR_ONE_TO_EPOCH = 719_162


def epoch_second(time_col: str) -> Column:
    """Convert a timestamp column to seconds since 1970-01-01 00:00, rounded down."""
    # unix_timestamp truncates toward zero, which would round pre-1970 timestamps up to the next second.
    pre_epoch_expr = f"CAST(`{time_col}` - {_YEAR_ONE} AS BIGINT) - {DAYS_FROM_YEAR_ONE_TO_EPOCH * SECONDS_PER_DAY}"
    return F.expr(
        f"IF(`{time_col}` >= {_EPOCH}, unix_timestamp(`{time_col}`), {pre_epoch_expr})"
    )


def epoch_microsecond(time_col: str) -> Column:
    """Convert a timestamp column to microseconds since 1970-01-01 00:00."""
    return F.expr(f"(`{time_col}` - {_EPOCH}) DIV INTERVAL '0.000001' SECOND")


def epoch_hour(time_col: str) -> Column:
    """Convert a timestamp column to whole hours since 1970-01-01 00:00."""
    return F.floor(epoch_second(time_col) / HOUR)


def epoch_day(time_col: str) -> Column:
    """Convert a timestamp column to whole days since 1970-01-01."""
    return F.floor(epoch_second(time_col) / SECONDS_PER_DAY).cast("int")


def from_epoch_second(seconds: Column) -> Column:
    """Convert `epoch_second` values to wall-clock timestamps."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def from_epoch_hour(hour_col: str) -> Column:
    """Convert an `epoch_hour` column to the wall-clock timestamp at the start of the hour."""
    return from_epoch_second(F.col(hour_col) * HOUR)


def date_of(time_col: str) -> Column:
    """Return the timestamp's calendar date."""
    return F.date_from_unix_date(epoch_day(time_col))


def month_of(time_col: str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(date_of(time_col), "month")


def hour_of_day(time_col: str) -> Column:
    """Return the hour of day, from 0 to 23."""
    return F.pmod(epoch_hour(time_col), 24).cast("int")


def day_of_week(time_col: str) -> Column:
    """Return the day of week, from 1 (Sunday) to 7 (Saturday). Epoch day 0 was a Thursday."""
    return F.pmod(epoch_day(time_col) + (THURSDAY - 1), 7) + 1


def is_weekend(day_of_week_col: str) -> Column:
    """Return whether a `day_of_week` column is Saturday or Sunday."""
    return F.col(day_of_week_col).isin(SATURDAY, SUNDAY)
