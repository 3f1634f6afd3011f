"""Exact rounding and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VELTKAMP_SPLITTER = 2.0**27 + 1


def rounded_ratio(total: Column, count: Column, places: int) -> Column:
    """Divide two integers, rounding exact ties away from zero; null if `count` is 0."""
    ratio = F.try_divide(total.cast("decimal(19,0)"), count.cast("decimal(18,0)"))
    return F.round(ratio, places).cast("double")


def round_float(value: Column, places: int) -> Column:
    """Round a double by its exact binary value, ties to even, as Python's `round` does.

    Spark's `round` and `bround` use the decimal string representation, so both round 0.35
    (stored as 0.3499...) to 0.4. This function breaks apparent ties using the floating-point
    error introduced by scaling, which Dekker's product (1971) computes exactly.
    """
    scale = float(10**places)
    scaled = value * scale
    split_product = value * _VELTKAMP_SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    return (
        F.rint(F.when(is_tie, scaled + F.signum(error) * 0.25).otherwise(scaled))
        / scale
    )


def default_if_zero(value: Column, default: float) -> Column:
    """Replace null and zero with `default`."""
    return F.coalesce(F.nullif(value, F.lit(0)), F.lit(default))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def signed_text(number: Column) -> Column:
    """Format a number with its sign ('+3', '+0', '-2'); null becomes an empty string."""
    return F.concat_ws("", F.when(number >= 0, "+"), number.cast("string"))


def percent_text(share: Column) -> Column:
    """Format a fraction with three decimal places as a percentage, e.g. '22.0%'."""
    return F.concat((F.rint(share * 1000) / 10).cast("string"), F.lit("%"))
