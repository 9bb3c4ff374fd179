"""Window specs, lag, lead and rolling sums over each ticker's time series.

All windows count rows, not calendar days, and use the same partitioning and ordering, so any
number of them share one shuffle and one sort.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Rows per partial sum. Seven suits the common window sizes of 7, 14, 21 and 50.
BLOCK_ROWS = 7


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date."""
    return Window.partitionBy("ticker").orderBy("date")


def cumulative_window() -> WindowSpec:
    """Return a window over a ticker's rows up to and including the current row."""
    return ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window() -> WindowSpec:
    """Return an unbounded window over all of a ticker's rows."""
    return ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def lag_value(column: str, rows: int = 1) -> Column:
    """Return the value `rows` rows back, or null before the start of the series."""
    return F.lag(column, rows).over(ticker_date_window()) if rows else F.col(column)


def lead_value(column: str, rows: int = 1) -> Column:
    """Return the value `rows` rows ahead, or null after the end of the series."""
    return F.lead(column, rows).over(ticker_date_window())


def block_sums(columns: Iterable[str]) -> dict[str, Column]:
    """Return the partial sum columns that must be added before using `trailing_sum`."""
    return {
        _block_column_name(name): _sum_columns(
            lag_value(name, offset) for offset in range(BLOCK_ROWS)
        )
        for name in columns
    }


def trailing_sum(column: str, rows: int) -> Column:
    """Sum the last `rows` rows, or return null if the window is incomplete or contains a null.

    A sliding frame recomputes the whole window for every row. Precomputing seven-row block sums
    and adding every seventh one is several times faster. Unlike a difference of cumulative sums,
    this also prevents a bad value from affecting windows that do not contain it.
    """
    if rows < 1:
        raise ValueError(f"A window needs at least one row, not {rows}.")
    rows_in_blocks = rows - rows % BLOCK_ROWS
    blocks = [
        lag_value(_block_column_name(column), offset)
        for offset in range(0, rows_in_blocks, BLOCK_ROWS)
    ]
    remainder = [lag_value(column, offset) for offset in range(rows_in_blocks, rows)]
    return _sum_columns(blocks + remainder)


def _block_column_name(column: str) -> str:
    return f"{column}_block"


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)
