"""Sums over many date ranges at once, using an equi-join instead of a range join.

Daily values are pre-aggregated into aligned blocks of 1, 2, 4, ... days, as in a segment tree. Any range
decomposes into at most two blocks of each size, so it needs a few dozen lookups regardless of its length.
Unlike with prefix sums, a NaN or a very large value outside a range can't affect that range's sum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.clock import DAYS_FROM_YEAR_ONE_TO_EPOCH
from triplake.operators.lookup import join_lookup

# 2**22 days cover year 1 to beyond year 9999.
LEVELS = 22
MAX_DAY_NUMBER = 2**LEVELS - 1

_EXPLODE_LEVELS_EXPR = f"explode(sequence(0, {LEVELS})) AS level"


def _day_number(date_column: str) -> str:
    """Return a SQL expression for days since year 0. Out-of-range dates are clamped, which preserves ordering."""
    return f"least(greatest(unix_date({date_column}) + {DAYS_FROM_YEAR_ONE_TO_EPOCH + 1}, 0), {MAX_DAY_NUMBER})"


def sum_over_ranges(
    ranges: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    date: str,
    first: str,
    last: str,
    measures: Sequence[str],
) -> DataFrame:
    """For each row of `ranges`, sum the `measures` of `daily` between its `first` and `last` dates.

    Daily rows are matched on `keys`. Both bounds are inclusive, a null bound means unbounded, and a
    range with no matching rows sums to 0. The rows of `ranges` must be distinct.
    """
    block_sums = (
        daily.selectExpr(
            *keys, *measures, f"{_day_number(date)} AS day", _EXPLODE_LEVELS_EXPR
        )
        .groupBy(*keys, "level", F.expr("shiftright(day, level)").alias("block"))
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
    )
    # At each level, the blocks fully inside a range are [low, high). A boundary block is needed only
    # if its sibling is outside the range; all others are covered by the level above.
    range_blocks = (
        ranges.selectExpr(
            "*",
            f"nvl2({first}, {_day_number(first)}, 0) AS start",
            f"nvl2({last}, {_day_number(last)}, {MAX_DAY_NUMBER}) + 1 AS stop",
            _EXPLODE_LEVELS_EXPR,
        )
        .selectExpr(
            "*",
            "shiftright(start - 1, level) + 1 AS low",
            "shiftright(stop, level) AS high",
        )
        .filter("low < high OR level = 0")
        .selectExpr(
            *ranges.columns,
            "level",
            "stack(2, IF(low < high AND low % 2 = 1, low, NULL),"
            " IF(low < high AND high % 2 = 1, high - 1, NULL)) AS block",
        )
    )
    return (
        join_lookup(range_blocks, block_sums, [*keys, "level", "block"], "left")
        .groupBy(*ranges.columns)
        .agg(
            *[
                F.coalesce(F.sum(measure), F.lit(0)).alias(measure)
                for measure in measures
            ]
        )
    )
