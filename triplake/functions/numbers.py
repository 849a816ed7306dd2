"""Rounding and validation for amounts that may be null, NaN, infinite or extremely large."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NOISE_DECIMALS = 8


def stable_round(value: Column | str, decimals: int) -> Column:
    """Round to `decimals` places, half away from zero. NaN and infinities pass through.

    The low-order bits of a distributed sum depend on the order of addition. Removing this floating-point
    noise first prevents a value at a midpoint from rounding up in one run and down in the next.
    """
    return F.round(F.round(value, NOISE_DECIMALS), decimals)


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to the given bounds. NaN maps to the upper bound."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def whole_cents(dollars: str) -> Column:
    """Convert a dollar column to integer cents, rounding half away from zero, so 1.005 becomes 101.

    The amount must be finite and fit in a bigint.
    """
    cents_expr = f"`{dollars}` * 100"
    # Decimal arithmetic is slow, so use it only near a midpoint, where floating-point error could change the result.
    decimal_expr = f"CAST(CAST(`{dollars}` AS DECIMAL(20, 2)) * 100 AS BIGINT)"
    return F.expr(
        f"IF(abs({cents_expr} - rint({cents_expr})) < 0.49D, CAST(rint({cents_expr}) AS BIGINT), {decimal_expr})"
    )
