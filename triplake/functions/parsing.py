"""Strict parsing of strings into typed values. Invalid input becomes null instead of raising an error.

Spark's built-in casts are too permissive: they accept `2024-1-5`, `1e3`, `NaN` and padded strings.
Each parser therefore validates the format first and relies on the cast only for the range check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _parse(text: Column, pattern: str, spark_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(spark_type))


def parse_date(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DD` date from year 1 onward."""
    return _parse(text, DATE_PATTERN, "date")


def parse_time(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DD HH:MM:SS` timestamp without a time zone."""
    return _parse(text, TIME_PATTERN, "timestamp_ntz")


def parse_id(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a bigint."""
    return _parse(text, "[0-9]{1,18}", "bigint")


def parse_count(text: Column) -> Column:
    """Parse a digits-only string as an int, allowing any number of leading zeros."""
    return _parse(text, "[0-9]+", "int")


def parse_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and an optional fractional part as a double."""
    return _parse(text, r"-?[0-9]+(?:\.[0-9]+)?", "double")
