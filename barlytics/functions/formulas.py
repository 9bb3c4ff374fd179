"""Technical indicator formulas as column expressions.

Three rules apply throughout: a rolling value is null if its window is incomplete or contains a
null, division by zero returns null, and derived indicators use the rounded values of their inputs.

A rolling indicator has two parts: the per-row *terms* to sum, and a formula over those sums. The
sum function is passed in, so the same formula can be evaluated for every row or only the latest.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions.rounding import (
    FIXED_POINT_PLACES,
    round_even,
    to_fixed_point,
    unscale_half_even,
)
from barlytics.functions.windows import lag_value, cumulative_window

# RSI momentum zones and their bin edges. Lower bounds are exclusive and upper bounds inclusive.
RSI_BIN_EDGES = (0, 30, 50, 70, 100)
RSI_ZONES = ("Oversold", "Neutral-Low", "Neutral-High", "Overbought")
OVERSOLD, OVERBOUGHT = RSI_ZONES[0], RSI_ZONES[-1]

# Trend signal labels.
SIGNALS = ("Buy", "Sell", "Hold", "Insufficient Data")
BUY, SELL, HOLD, INSUFFICIENT_DATA = SIGNALS

RollingSumFn = Callable[[str, int], Column]


def percent_change(new: Column, old: Column) -> Column:
    """Return the unrounded percent change from `old` to `new`."""
    return (F.try_divide(new, old) - 1) * 100


def daily_return() -> Column:
    """Return the percent change in close from the previous row."""
    return round_even(percent_change(F.col("close"), lag_value("close")), 4)


def volume_change() -> Column:
    """Return the percent change in volume from the previous row."""
    return round_even(percent_change(F.col("volume"), lag_value("volume")), 2)


def cumulative_return() -> Column:
    """Return the percent change from the first row's close, or null if that close is null."""
    return round_even(
        percent_change(F.col("close"), F.first("close").over(cumulative_window())), 4
    )


def price_range() -> dict[str, Column]:
    """Return the high-low spread, both absolute and as a percentage of the close."""
    spread = round_even(F.col("high") - F.col("low"), 4)
    spread_pct = round_even(F.try_divide(spread, "close") * 100, 4)
    return {"price_range": spread, "price_range_pct": spread_pct}


def moving_average_terms() -> dict[str, Column]:
    """Return the fixed-point close summed by `moving_average`."""
    return {"_close": to_fixed_point(F.col("close"))}


def moving_average(rolling_sum: RollingSumFn, period: int) -> Column:
    """Return the simple moving average of the last `period` closes."""
    return unscale_half_even(rolling_sum("_close", period) / period, FIXED_POINT_PLACES)


def volatility_terms() -> dict[str, Column]:
    """Return the fixed-point daily return and its square, summed by `volatility`."""
    scaled_return = to_fixed_point(F.col("daily_return_pct"))
    return {"_return": scaled_return, "_square": scaled_return * scaled_return}


def volatility(rolling_sum: RollingSumFn, period: int) -> Column:
    """Return the sample standard deviation of the last `period` daily returns, not annualized."""
    variance_numerator = (
        period * rolling_sum("_square", period) - rolling_sum("_return", period) ** 2
    )
    stddev = F.sqrt(
        F.try_divide(F.abs(variance_numerator), F.lit(period * (period - 1)))
    )
    return unscale_half_even(stddev, FIXED_POINT_PLACES)


def rsi_terms(previous_close_col: str) -> dict[str, Column]:
    """Return the per-row gain and loss summed by `relative_strength_index`."""
    change = to_fixed_point(F.col("close")) - to_fixed_point(F.col(previous_close_col))
    return {
        "_rise": (F.abs(change) + change) / 2,
        "_fall": (F.abs(change) - change) / 2,
    }


def relative_strength_index(rolling_sum: RollingSumFn, period: int) -> Column:
    """Return RSI from unsmoothed gain and loss sums, or null (not 100) if there are no losses."""
    ratio = F.try_divide(rolling_sum("_rise", period), rolling_sum("_fall", period))
    return round_even(100 - 100 / (1 + ratio), 2)


def is_above(average_col: str) -> Column:
    """Return 1 if the close is strictly above the average, 0 if not, or null if either is null."""
    return (F.col("close") > F.col(average_col)).cast(schemas.FLAG)


def momentum_zone(rsi_col: str, bin_edges: Sequence[float] = RSI_BIN_EDGES) -> Column:
    """Bin RSI into momentum zones. An RSI of exactly 0 matches no zone and returns null."""
    rsi = F.col(rsi_col)
    zones = [
        F.when((rsi > low) & (rsi <= high), name)
        for name, (low, high) in zip(RSI_ZONES, pairwise(bin_edges), strict=True)
    ]
    return F.coalesce(*zones)


def trend_signal(fast_col: str, slow_col: str) -> Column:
    """Compare moving average levels, not crossovers: Buy whenever the fast average is higher."""
    spread = F.col(fast_col) - F.col(slow_col)
    signal = F.when(spread > 0, BUY).when(spread < 0, SELL).when(spread == 0, HOLD)
    return signal.otherwise(INSUFFICIENT_DATA)
