"""Monthly and yearly aggregations of a price series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.dates import month_label, month_start
from barlytics.functions.rounding import exact_sum, round_even
from barlytics.functions.windows import full_series_window


def aggregate_monthly_bars(series: DataFrame) -> DataFrame:
    """Resample to one bar per ticker and month for multi-year charts, ignoring null prices."""
    monthly_bars = series.groupBy("ticker", month_start("date").alias("month")).agg(
        F.min_by("open", _date_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", _date_if_not_null("close")).alias("close"),
        F.try_sum("volume").alias("volume"),
        F.count("*").alias("trading_days"),
    )
    return monthly_bars.withColumn("month", month_label("month"))


def compute_dividend_yield(series: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Compute trailing dividends and dividend yield as of each ticker's last positive close."""
    last_close_date = F.max(F.when(F.col("close") > 0, F.col("date"))).over(
        full_series_window()
    )
    with_offset = series.withColumn("_age", F.datediff(last_close_date, "date"))
    trailing_dividends = (
        with_offset.filter(F.col("_age").between(0, lookback_days - 1))
        .withColumn("dividends", F.greatest("dividends", F.lit(0.0)))
        .groupBy("ticker")
        .agg(
            F.max("date").alias("date"),
            F.max_by("close", "date").alias("close"),
            F.count_if(F.col("dividends") > 0).alias("payments"),
            round_even(exact_sum("dividends"), 6).alias("dividends"),
        )
    )
    return trailing_dividends.withColumn(
        "yield_pct", round_even(F.try_divide("dividends", "close") * 100, 4)
    )


def _date_if_not_null(column: str) -> Column:
    return F.when(F.col(column).isNotNull(), F.col("date"))
