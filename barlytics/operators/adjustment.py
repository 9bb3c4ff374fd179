"""Merge archived history with the vendor's latest extract without artificial discontinuities.

The vendor readjusts every extract for splits and dividends, while archived bars stay adjusted as of
their fetch date. Overlapping dates are used to estimate the adjustment factor between the two.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators.ingest import (
    QUOTE_VERSION,
    clean_dated_quotes,
    get_latest_extracts,
)
from barlytics.operators.series import (
    BAR_VERSION,
    drop_superseded,
    keep_latest_per_key,
    deduplicate_skewed_tickers,
)

ARCHIVE, VENDOR = "archive", "vendor"

# Within a date, the vendor bar sorts immediately after the latest archived bar.
_VERSION_COLUMNS = ("source", *BAR_VERSION)
_COLUMNS = (*schemas.BAR_KEY, *schemas.PRICE_COLUMNS, "volume", *BAR_VERSION)


def readjust_history(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one bar per ticker and date, preferring the latest extract to the rescaled archive.

    `price_factor` and `volume_factor` are each ticker's median vendor-to-archive ratios over dates
    where both values are positive. The median makes them robust to bad prints. If there is no such
    date, the factor is null and is not applied. A volume that overflows its type becomes null.

    The archive is shuffled and sorted once; matching it to vendor bars requires no join.
    """
    archived_bars = deduplicate_skewed_tickers(bars.select(*_COLUMNS))
    vendor_bars = keep_latest_per_key(
        clean_dated_quotes(get_latest_extracts(quotes)), schemas.BAR_KEY, QUOTE_VERSION
    )
    combined = archived_bars.withColumn("source", F.lit(ARCHIVE)).unionByName(
        vendor_bars.select(*_COLUMNS).withColumn("source", F.lit(VENDOR))
    )
    with_ratios = combined.withColumns(
        {
            "price_ratio": _adjustment_ratio("close"),
            "volume_ratio": _adjustment_ratio("volume"),
        }
    )
    history = drop_superseded(with_ratios, _VERSION_COLUMNS).withColumns(
        {
            "price_factor": _lower_median("price_ratio"),
            "volume_factor": _lower_median("volume_ratio"),
        }
    )
    rescaled_prices = {
        name: _rescale(name, "price_factor") for name in schemas.PRICE_COLUMNS
    }
    rescaled = history.withColumns(
        {**rescaled_prices, "volume": _rescale("volume", "volume_factor")}
    )
    return rescaled.select(*schemas.READJUSTED_HISTORY.names)


def _adjustment_ratio(value_col: str) -> Column:
    """Return the same-date vendor-to-archive ratio on vendor rows, if both values are positive."""
    ticker_window = Window.partitionBy("ticker").orderBy("date", *_VERSION_COLUMNS)
    current = F.col(value_col)
    previous = F.lag(value_col).over(ticker_window)
    overlaps = (F.col("source") == VENDOR) & (
        F.lag("date").over(ticker_window) == F.col("date")
    )
    return F.when(
        overlaps & (current > 0) & (previous > 0), F.try_divide(current, previous)
    )


def _lower_median(value_col: str) -> Column:
    """Return the median per ticker, using the lower middle value when the count is even."""
    return F.expr(
        f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value_col}) OVER (PARTITION BY ticker)"
    )


def _rescale(value_col: str, factor_col: str) -> Column:
    should_rescale = (F.col("source") == ARCHIVE) & F.col(factor_col).isNotNull()
    scaled = (F.col(value_col) * F.col(factor_col)).try_cast(
        schemas.BARS[value_col].dataType
    )
    return F.when(should_rescale, scaled).otherwise(F.col(value_col))
