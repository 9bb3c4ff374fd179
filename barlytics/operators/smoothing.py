"""Exponentially smoothed indicators (EMA and Wilder's RSI), as used by charting tools."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.kernels import smooth_columns
from barlytics.functions.windows import ticker_date_window, lag_value, cumulative_window
from barlytics.operators.indicators import RSI_PERIOD
from barlytics.schemas import BAR_KEY


def compute_smoothed_indicators(
    series: DataFrame, spans: Sequence[int] = (7, 21), period: int = RSI_PERIOD
) -> DataFrame:
    """Compute exponential moving averages and Wilder's RSI over rows with a non-null close.

    Window functions determine each recurrence's start row and seed value. The recurrence itself
    then streams over the sorted rows in Arrow batches, without an additional shuffle.
    """
    change = F.col("close") - lag_value("close")
    price_changes = series.dropna(subset="close").withColumns(
        {
            "_row": F.row_number().over(ticker_date_window()),
            "gain": (F.abs(change) + change) / 2,
            "loss": (F.abs(change) - change) / 2,
        }
    )
    ema_spans = {f"ema_{span}": span for span in spans}
    seeded = price_changes.select(
        *BAR_KEY,
        "close",
        (F.col("_row") == 1).alias("starts"),
        *[
            _seed_with_mean("close", span).alias(name)
            for name, span in ema_spans.items()
        ],
        *[_seed_with_mean(name, period + 1).alias(name) for name in ("gain", "loss")],
    )
    alphas = {name: 2 / (span + 1) for name, span in ema_spans.items()}
    alphas |= {"gain": 1 / period, "loss": 1 / period}
    smoothed = (
        seeded.repartition("ticker")
        .sortWithinPartitions(*BAR_KEY)
        .mapInArrow(
            partial(smooth_columns, rates=alphas, starts="starts"), seeded.schema
        )
    )
    gain, loss = F.col("gain"), F.col("loss")
    rsi = F.when(loss > 0, F.try_divide(100 * gain, gain + loss))
    return smoothed.select(
        *BAR_KEY, "close", *ema_spans, rsi.alias(f"smoothed_rsi_{period}")
    )


def _seed_with_mean(column: str, seed_row: int) -> Column:
    """Return null before `seed_row`, the cumulative mean at it, and the raw value after it."""
    row_num = F.col("_row")
    cumulative_mean = F.avg(column).over(cumulative_window())
    return F.when(row_num == seed_row, cumulative_mean).when(
        row_num > seed_row, F.col(column)
    )
