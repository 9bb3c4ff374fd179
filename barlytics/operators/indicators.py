"""Technical indicators computed on a price series (see `barlytics.operators.series`).

The formulas are in `barlytics.functions.formulas`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions import formulas
from barlytics.functions.reuse import built_once
from barlytics.functions.windows import (
    block_sums,
    ticker_date_window,
    lag_value,
    trailing_sum,
    full_series_window,
)

# The standard window lengths, in trading days.
MA_WINDOWS = (7, 21, 50)
VOLATILITY_WINDOW = 21
RSI_PERIOD = 14

_PREVIOUS_CLOSE = "_previous_close"

ColumnMap = Mapping[str, Column]


def add_daily_return(series: DataFrame) -> DataFrame:
    """Add `daily_return_pct`: the percent change in close from the previous row."""
    return series.withColumn("daily_return_pct", formulas.daily_return())


def add_volume_change(series: DataFrame) -> DataFrame:
    """Add `volume_change_pct`: the percent change in volume from the previous row."""
    return series.withColumn("volume_change_pct", formulas.volume_change())


def cumulative_return(series: DataFrame) -> DataFrame:
    """Add `cumulative_return_pct`: the percent change in close from the first row."""
    return series.withColumn("cumulative_return_pct", formulas.cumulative_return())


def price_range(bars: DataFrame) -> DataFrame:
    """Add `price_range` (high minus low) and `price_range_pct` (as a percentage of the close)."""
    return bars.withColumns(formulas.price_range())


def add_moving_averages(
    series: DataFrame, windows: Sequence[int] = MA_WINDOWS
) -> DataFrame:
    """Add `ma_<n>` for each window: the simple moving average of the last n closes."""
    ma_columns = {
        f"ma_{window}": formulas.moving_average(trailing_sum, window)
        for window in windows
    }
    return _add_rolling(series, formulas.moving_average_terms(), ma_columns)


def add_rolling_volatility(
    returns: DataFrame, window: int = VOLATILITY_WINDOW
) -> DataFrame:
    """Add `volatility_<n>`: the sample standard deviation of the last n `daily_return_pct`."""
    volatility_columns = {
        f"volatility_{window}": formulas.volatility(trailing_sum, window)
    }
    return _add_rolling(returns, formulas.volatility_terms(), volatility_columns)


def add_rsi(series: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add `rsi_<n>`: the relative strength index over the last n changes in close."""
    with_previous_close = series.withColumn(_PREVIOUS_CLOSE, lag_value("close"))
    rsi_columns = {
        f"rsi_{period}": formulas.relative_strength_index(trailing_sum, period)
    }
    terms = formulas.rsi_terms(_PREVIOUS_CLOSE)
    return _add_rolling(with_previous_close, terms, rsi_columns).drop(_PREVIOUS_CLOSE)


def add_above_ma_flag(df: DataFrame, window: int = MA_WINDOWS[-1]) -> DataFrame:
    """Add `above_ma<n>`: 1 if the close is above `ma_<n>`, 0 if not, null if `ma_<n>` is null."""
    return df.withColumn(f"above_ma{window}", formulas.is_above(f"ma_{window}"))


def rsi_zone(
    df: DataFrame,
    edges: Sequence[float] = formulas.RSI_BIN_EDGES,
    column: str = "rsi_14",
) -> DataFrame:
    """Add `rsi_zone`: Oversold, Neutral-Low, Neutral-High or Overbought."""
    return df.withColumn("rsi_zone", formulas.momentum_zone(column, edges))


def add_trend_signal(
    df: DataFrame, fast: str = "ma_7", slow: str = "ma_21"
) -> DataFrame:
    """Add `signal`: Buy if the fast average is above the slow one, Sell if below, Hold if equal."""
    return df.withColumn("signal", formulas.trend_signal(fast, slow))


def enrich_bars(series: DataFrame) -> DataFrame:
    """Add all thirteen standard indicators, in three passes over the sorted rows.

    Indicators that a query does not use are pruned from the plan.
    """
    stages = (
        _change_columns(),
        _rolling_input_columns(),
        _block_sum_columns(),
        _rolling_indicator_columns(trailing_sum),
        _derived_columns(),
    )
    return reduce(DataFrame.withColumns, stages, series).select(
        _enriched_column_names(series)
    )


def compute_latest_features(series: DataFrame) -> DataFrame:
    """Return each ticker's latest fact row, as in `enrich_bars`, without enriching all history."""
    numbered = series.withColumns(
        {**_change_columns(), "_row": F.row_number().over(ticker_date_window())}
    )
    last_fact_row_number = F.max(F.when(has_return(), F.col("_row"))).over(
        full_series_window()
    )
    with_offset = numbered.withColumns(
        {**_rolling_input_columns(), "_age": last_fact_row_number - F.col("_row")}
    )
    passthrough_columns = [
        name for name in (*series.columns, *_change_columns()) if name != "ticker"
    ]
    latest = (
        with_offset.filter(F.col("_age").between(0, max(MA_WINDOWS) - 1))
        .groupBy("ticker")
        .agg(
            *[F.max_by(name, "date").alias(name) for name in passthrough_columns],
            *[
                expr.alias(name)
                for name, expr in _rolling_indicator_columns(
                    _rolling_sum_by_offset
                ).items()
            ],
        )
    )
    return latest.withColumns(_derived_columns()).select(_enriched_column_names(series))


def drop_warmup(enriched: DataFrame) -> DataFrame:
    """Keep only *fact rows* (rows with a daily return). Other warm-up nulls are retained."""
    return enriched.filter(has_return())


def has_return() -> Column:
    """Return a predicate matching fact rows, where `daily_return_pct` is not null."""
    return F.col("daily_return_pct").isNotNull()


def _add_rolling(series: DataFrame, terms: ColumnMap, outputs: ColumnMap) -> DataFrame:
    block_columns = block_sums(terms)
    return reduce(DataFrame.withColumns, (terms, block_columns, outputs), series).drop(
        *terms, *block_columns
    )


def _rolling_sum_by_offset(term: str, rows: int) -> Column:
    value = F.when(F.col("_age") < rows, F.col(term))
    return F.when(F.count(value) == rows, F.sum(value))


def _enriched_column_names(series: DataFrame) -> list[str]:
    return [*series.columns, *schemas.INDICATORS.names]


@built_once
def _change_columns() -> ColumnMap:
    return {
        "daily_return_pct": formulas.daily_return(),
        "volume_change_pct": formulas.volume_change(),
        "cumulative_return_pct": formulas.cumulative_return(),
        _PREVIOUS_CLOSE: lag_value("close"),
    }


@built_once
def _rolling_input_columns() -> ColumnMap:
    return {
        **formulas.moving_average_terms(),
        **formulas.volatility_terms(),
        **formulas.rsi_terms(_PREVIOUS_CLOSE),
    }


@built_once
def _block_sum_columns() -> ColumnMap:
    return block_sums(_rolling_input_columns())


@built_once
def _rolling_indicator_columns(total: formulas.RollingSumFn) -> ColumnMap:
    return {
        **{
            f"ma_{window}": formulas.moving_average(total, window)
            for window in MA_WINDOWS
        },
        "volatility_21": formulas.volatility(total, VOLATILITY_WINDOW),
        "rsi_14": formulas.relative_strength_index(total, RSI_PERIOD),
    }


@built_once
def _derived_columns() -> ColumnMap:
    return {
        **formulas.price_range(),
        "above_ma50": formulas.is_above("ma_50"),
        "rsi_zone": formulas.momentum_zone("rsi_14"),
        "signal": formulas.trend_signal("ma_7", "ma_21"),
    }
