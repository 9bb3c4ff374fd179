"""Datasets for the dashboard's KPIs and charts.

See `barlytics.operators.reports` for the `prices` and `profiles` inputs.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.formulas import BUY
from barlytics.functions.rounding import mean_half_up, round_down
from barlytics.operators.lookups import filter_prices
from barlytics.operators.reports import get_latest_with_profile
from barlytics.operators.series import get_latest_per_ticker
from barlytics.schemas import BAR_KEY

CHARTED_COLUMNS = ("close", "ma_7", "ma_21", "ma_50", "rsi_14", "volatility_21")
LEADER_METRICS = ("cumulative_return_pct", "volatility_21")


def portfolio_kpis(prices: DataFrame) -> DataFrame:
    """Return one row with the ticker count, current Buy signal count and mean latest volatility."""
    return get_latest_per_ticker(prices).agg(
        F.count("*").alias("n_tickers"),
        F.count_if(F.col("signal") == BUY).alias("current_buy_signals"),
        mean_half_up("volatility_21", 4).alias("avg_volatility"),
    )


def ticker_kpis(prices: DataFrame, tickers: Collection[str] | None = None) -> DataFrame:
    """Return each ticker's latest metrics and its mean daily return over the full history."""
    return (
        filter_prices(prices, tickers=tickers)
        .groupBy("ticker")
        .agg(
            F.max_by("close", "date").alias("latest_close"),
            F.max_by("cumulative_return_pct", "date").alias("cumulative_return_pct"),
            mean_half_up("daily_return_pct", 4).alias("avg_daily_return"),
            F.max_by("volatility_21", "date").alias("latest_volatility"),
            F.max_by("signal", "date").alias("signal"),
        )
    )


def indicator_series(
    prices: DataFrame, tickers: Collection[str] | None = None
) -> DataFrame:
    """Unpivot the charted columns to one row per ticker, date and indicator, dropping nulls."""
    filtered = filter_prices(prices, tickers=tickers)
    return filtered.unpivot(BAR_KEY, CHARTED_COLUMNS, "indicator", "value").dropna(
        subset="value"
    )


def return_histogram(prices: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Build a histogram of daily returns per ticker. Bins include their lower bound."""
    bin_start = round_down(F.col("daily_return_pct") / bin_width) * bin_width
    return (
        prices.dropna(subset="daily_return_pct")
        .groupBy("ticker", bin_start.alias("bin_start"))
        .agg(F.count("*").alias("days"))
    )


def market_leaders(
    prices: DataFrame, profiles: DataFrame, by: str = "country"
) -> DataFrame:
    """Return the best-performing and the most volatile ticker, per group and overall."""
    metrics = (
        get_latest_with_profile(prices, profiles)
        .unpivot([by, "ticker"], LEADER_METRICS, "metric", "value")
        .dropna(subset="value")
    )
    leaders = metrics.groupingSets([[by, "metric"], ["metric"]], by, "metric").agg(
        (F.grouping(by) == 1).alias("overall"),
        F.min_by("ticker", F.struct(-F.col("value"), "ticker")).alias("ticker"),
        F.max("value").alias("value"),
    )
    return leaders.select(
        F.when(F.col("overall"), "overall").otherwise(by).alias("scope"),
        F.when(F.col("overall"), "All").otherwise(F.col(by)).alias(by),
        "metric",
        "ticker",
        "value",
    )
