"""Signal, market, risk and model queries over the full archive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators import (
    markets,
    models,
    periods,
    risk,
    signals,
    similarity,
    smoothing,
)
from barlytics.operators.ingest import LOOKBACK_DAYS
from barlytics.queries.common import (
    AS_OF,
    build_facts,
    build_returns,
    read_series,
    universe,
)

LAST_YEAR = similarity.SimilarityConfig(
    AS_OF - timedelta(days=LOOKBACK_DAYS), AS_OF - timedelta(days=1)
)

# Train/test split: models train on data known before this date and score from this date onward.
MODEL_CUTOFF = date(2024, 6, 1)


def crossover_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every golden cross and death cross with its 7-day and 21-day forward returns."""
    return signals.compute_crossover_outcomes(read_series(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the Buy signal against buy-and-hold for each ticker."""
    return signals.signal_backtest(read_series(spark, data_dir))


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each ticker stayed overbought or oversold."""
    return signals.find_rsi_episodes(read_series(spark, data_dir))


def volume_spike_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per market, whether a 2x volume spike is followed by a larger price move."""
    return signals.volume_spike_moves(
        read_series(spark, data_dir), universe(spark, data_dir)
    )


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and smoothed RSI, as shown in charting tools."""
    return smoothing.compute_smoothed_indicators(read_series(spark, data_dir))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's daily bars into monthly OHLCV bars."""
    return periods.aggregate_monthly_bars(read_series(spark, data_dir))


def dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's trailing one-year dividends as a percentage of its latest close."""
    return periods.compute_dividend_yield(read_series(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickers advancing, declining, above their moving average or on Buy per market and day."""
    return markets.compute_market_breadth(
        build_facts(spark, data_dir), universe(spark, data_dir)
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted daily index for each market."""
    return markets.market_index(read_series(spark, data_dir), universe(spark, data_dir))


def cross_market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between markets over their common trading days."""
    return markets.cross_market_correlation(
        read_series(spark, data_dir), universe(spark, data_dir)
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta and alpha relative to its own market."""
    return markets.compute_market_beta(
        read_series(spark, data_dir), universe(spark, data_dir)
    )


def month_end_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten performers per market and month."""
    return markets.rank_monthly_performers(
        read_series(spark, data_dir), universe(spark, data_dir)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per market and month."""
    return markets.estimate_return_quantiles(
        build_returns(spark, data_dir), universe(spark, data_dir)
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and whether it recovered."""
    return risk.compute_max_drawdown(read_series(spark, data_dir))


def outlier_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bad prints and extreme daily returns using iterative outlier removal per ticker."""
    return risk.find_outlier_returns(build_returns(spark, data_dir))


def similar_ticker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs across all markets with highly similar returns over the last year."""
    return similarity.find_similar_ticker_pairs(read_series(spark, data_dir), LAST_YEAR)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-moving tickers within each exchange and sector to identify concentration risk."""
    universe_df = universe(spark, data_dir)
    return similarity.find_comovement_groups(
        read_series(spark, data_dir), universe_df, LAST_YEAR
    )


def risk_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into four profiles by average return and risk."""
    return models.cluster_by_risk_return(read_series(spark, data_dir))


def next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a ticker closes higher the next day, for the holdout period."""
    return models.predict_next_day_direction(read_series(spark, data_dir), MODEL_CUTOFF)


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-month volatility from current volatility and price range, on the holdout set."""
    return models.forecast_volatility(read_series(spark, data_dir), MODEL_CUTOFF)
