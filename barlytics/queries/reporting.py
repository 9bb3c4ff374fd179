"""Queries that compute the standard reports and dashboard tables directly from the archive."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators import dashboard, reports
from barlytics.plans import publish
from barlytics.queries.common import (
    build_facts,
    build_latest_facts,
    create_loaded_warehouse,
    build_returns,
    universe,
)
from barlytics.session import new_scratch_path


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, publish the 13 standard reports, and return their row counts."""
    snapshot = create_loaded_warehouse(spark, data_dir).register_views()
    return publish.publish_reports(snapshot, new_scratch_path(spark, "reports"))


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, publish the tables for all three dashboard pages, and return row counts."""
    snapshot = create_loaded_warehouse(spark, data_dir).published()
    return publish.Dashboard(spark, new_scratch_path(spark, "dashboard")).publish(
        snapshot
    )


def latest_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fact row per ticker, with its exchange, country and sector."""
    return reports.get_latest_with_profile(
        build_latest_facts(spark, data_dir), universe(spark, data_dir)
    )


def portfolio_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ticker's latest price, return, volatility, RSI and signal, highest return first."""
    return reports.portfolio_snapshot(
        build_latest_facts(spark, data_dir), universe(spark, data_dir)
    )


def best_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by latest cumulative return, highest first."""
    return reports.best_performers(
        build_latest_facts(spark, data_dir), universe(spark, data_dir)
    )


def worst_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by latest cumulative return, lowest first."""
    return reports.worst_performers(
        build_latest_facts(spark, data_dir), universe(spark, data_dir)
    )


def current_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest RSI, RSI zone and signal, highest RSI first."""
    return reports.current_rsi(
        build_latest_facts(spark, data_dir), universe(spark, data_dir)
    )


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by latest volatility, highest first, and include their sector."""
    return reports.volatility_ranking(
        build_latest_facts(spark, data_dir), universe(spark, data_dir)
    )


def country_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum of the tickers' latest returns by country."""
    return reports.country_returns(
        build_latest_facts(spark, data_dir), universe(spark, data_dir)
    )


def country_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum of the tickers' latest volatility by country."""
    return reports.country_volatility(
        build_latest_facts(spark, data_dir), universe(spark, data_dir)
    )


def sector_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest returns, volatility and buy signals by country and sector."""
    return reports.sector_insights(
        build_latest_facts(spark, data_dir), universe(spark, data_dir)
    )


def price_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's latest close with its historical average."""
    return reports.price_vs_history(
        build_returns(spark, data_dir), universe(spark, data_dir)
    )


def rsi_zone_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticker-days by country and RSI zone."""
    return reports.rsi_zone_by_country(
        build_facts(spark, data_dir), universe(spark, data_dir)
    )


def monthly_return_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average daily return by country and month."""
    return reports.monthly_return_trend(
        build_returns(spark, data_dir), universe(spark, data_dir)
    )


def signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buy-signal and sell-signal days per ticker."""
    return reports.signal_counts(
        build_facts(spark, data_dir), universe(spark, data_dir)
    )


def top_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's three largest daily moves, with the volatility on those days."""
    return reports.top_moves(build_facts(spark, data_dir))


def signal_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's signal changes and its latest trading day, most recent first."""
    return reports.signal_change_log(build_facts(spark, data_dir))


def current_signal_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive trading days each ticker has had its current signal."""
    return reports.current_signal_streak(build_facts(spark, data_dir))


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per signal."""
    return reports.signal_distribution(build_facts(spark, data_dir))


def rsi_zone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per RSI zone."""
    return reports.rsi_zone_distribution(build_facts(spark, data_dir))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview page KPIs: ticker count, current buy signals and mean volatility."""
    return dashboard.portfolio_kpis(build_latest_facts(spark, data_dir))


def ticker_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the single-stock page KPIs for each ticker."""
    return dashboard.ticker_kpis(build_facts(spark, data_dir))


def indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, moving average, RSI and volatility time series in long format for charts."""
    return dashboard.indicator_series(build_facts(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each ticker's daily returns, with bins 0.5 percentage points wide."""
    return dashboard.return_histogram(build_returns(spark, data_dir))


def market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-performing and the most volatile ticker, per market and overall."""
    return dashboard.market_leaders(
        build_latest_facts(spark, data_dir), universe(spark, data_dir)
    )
