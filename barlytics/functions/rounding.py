"""Rounding helpers and aggregates that are independent of summation order.

Indicators use half-even rounding and reports use half-up (ties away from zero). Prices and
indicators have at most four decimal places, so their means are often exact ties, where
floating-point summation error would determine the last digit. Sums therefore use fixed-point
values (integer ten-thousandths), which doubles add exactly up to 2**53 and without overflow
beyond it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIXED_POINT_PLACES = 4
FIXED_POINT_SCALE = 10.0**FIXED_POINT_PLACES


def to_fixed_point(value: Column) -> Column:
    """Scale `value` to ten-thousandths, giving an integer if it has at most four decimal places."""
    scaled = value * FIXED_POINT_SCALE
    rounded = F.rint(scaled)
    return F.when(rounded / FIXED_POINT_SCALE == value, rounded).otherwise(scaled)


def unscale_half_even(scaled: Column, places: int) -> Column:
    """Round a value already scaled by 10**places, with ties to even, and scale it back."""
    return _unscale(F.rint(scaled), places)


def unscale_half_up(scaled: Column, places: int) -> Column:
    """Like `unscale_half_even`, but round ties away from zero."""
    return _unscale(F.round(scaled), places)


def round_even(value: Column, places: int) -> Column:
    """Scale, round half to even and scale back, all in double precision.

    This matches NumPy. `bround` uses the decimal representation instead, and differs at 1.015.
    """
    return unscale_half_even(value * 10.0**places, places)


def round_away(value: Column, places: int) -> Column:
    """Round a value with four decimal places to fewer places, with ties away from zero."""
    return unscale_half_up(
        to_fixed_point(value) / 10.0 ** (FIXED_POINT_PLACES - places), places
    )


def round_down(value: Column) -> Column:
    """Return the floor as a double. `floor` alone returns a long, which clamps very large values."""
    return F.when(F.abs(value) < 2.0**53, F.floor(value)).otherwise(value)


def exact_sum(column: str) -> Column:
    """Aggregate non-null values into a sum that is independent of row order."""
    return F.sum(to_fixed_point(F.col(column))) / FIXED_POINT_SCALE


def mean_half_even(column: str, places: int) -> Column:
    """Aggregate non-null values into an exact mean, rounding ties to even."""
    return unscale_half_even(_scaled_mean(column, places), places)


def mean_half_up(column: str, places: int) -> Column:
    """Aggregate non-null values into an exact mean, rounding ties away from zero."""
    return unscale_half_up(_scaled_mean(column, places), places)


def _scaled_mean(column: str, places: int) -> Column:
    total = F.sum(to_fixed_point(F.col(column)))
    return F.try_divide(total, F.count(column) * 10.0 ** (FIXED_POINT_PLACES - places))


def _unscale(rounded: Column, places: int) -> Column:
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return rounded / 10.0**places + 0.0
