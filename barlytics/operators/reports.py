"""Standard reports on loaded prices.

`prices` holds fact rows with their indicators, either stored or freshly computed. `profiles` is the
metadata table or the ticker universe. "Latest" always means a ticker's own most recent row,
regardless of age, so reports on latest values also accept input prefiltered to those rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions.dates import month_label, month_start
from barlytics.functions.formulas import BUY, SELL
from barlytics.functions.rounding import (
    mean_half_up,
    mean_half_even,
    round_away,
    round_even,
    to_fixed_point,
    unscale_half_up,
)
from barlytics.functions.windows import ticker_date_window, lag_value, lead_value
from barlytics.operators.dimensions import attach_profile
from barlytics.operators.scaling import sort_report, add_global_rank
from barlytics.operators.series import get_latest_per_ticker

PREVIEW_COLUMNS = (
    "ticker",
    "date",
    "close",
    "daily_return_pct",
    "ma_7",
    "ma_21",
    "rsi_14",
    "volatility_21",
    "signal",
    "rsi_zone",
)


def get_latest_with_profile(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each ticker's latest row with its exchange, country and sector."""
    return attach_profile(get_latest_per_ticker(prices), profiles)


def portfolio_snapshot(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each ticker's latest close and indicators, highest cumulative return first."""
    metric_cols = (
        "close",
        "cumulative_return_pct",
        "volatility_21",
        "rsi_14",
        "signal",
    )
    snapshot = get_latest_with_profile(prices, profiles).select(
        "ticker", "company_name", "exchange", "country", *metric_cols
    )
    return sort_report(snapshot, F.desc("cumulative_return_pct"), "ticker")


def best_performers(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank all tickers by latest cumulative return, descending with nulls last."""
    return _rank_tickers(
        prices, profiles, "exchange", "cumulative_return_pct", descending=True
    )


def worst_performers(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank all tickers by latest cumulative return, ascending with nulls first."""
    return _rank_tickers(
        prices, profiles, "exchange", "cumulative_return_pct", descending=False
    )


def volatility_ranking(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank all tickers by latest volatility, descending, and include their sector."""
    return _rank_tickers(prices, profiles, "sector", "volatility_21", descending=True)


def current_rsi(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each ticker's latest RSI, RSI zone and signal, highest RSI first."""
    latest = get_latest_with_profile(prices, profiles).select(
        "ticker", "company_name", "exchange", "country", "rsi_14", "rsi_zone", "signal"
    )
    return sort_report(latest, F.desc("rsi_14"), "ticker")


def country_returns(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the mean, min and max of the tickers' latest cumulative returns per country."""
    return _aggregate_by_country(
        prices, profiles, "cumulative_return_pct", "return_pct", places=2
    )


def country_volatility(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the mean, min and max of the tickers' latest volatilities per country."""
    return _aggregate_by_country(
        prices, profiles, "volatility_21", "volatility", places=4
    )


def sector_insights(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate latest rows by country and sector: ticker and Buy counts, mean return and risk."""
    return (
        get_latest_with_profile(prices, profiles)
        .groupBy("country", "sector")
        .agg(
            F.count("*").alias("n_tickers"),
            F.count_if(F.col("signal") == BUY).alias("buy_tickers"),
            mean_half_up("cumulative_return_pct", 2).alias("avg_return_pct"),
            mean_half_up("volatility_21", 4).alias("avg_volatility"),
        )
    )


def price_vs_history(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare each ticker's latest close to its rounded mean close, in percent, highest first."""
    history = prices.groupBy("ticker").agg(
        F.max_by("company_name", "date").alias("company_name"),
        F.max_by("close", "date").alias("latest_close"),
        mean_half_even("close", 4).alias("historical_avg_close"),
        F.count("*").alias("trading_days"),
    )
    latest = to_fixed_point(F.col("latest_close"))
    mean = to_fixed_point(F.col("historical_avg_close"))
    basis_points = F.try_divide((latest - mean) * 10_000, mean)
    report = attach_profile(history, profiles).select(
        "ticker",
        "company_name",
        "country",
        "latest_close",
        "historical_avg_close",
        unscale_half_up(basis_points, 2).alias("pct_vs_avg"),
        "trading_days",
    )
    return sort_report(report, F.desc("pct_vs_avg"), "ticker")


def rsi_zone_by_country(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count ticker-days per country and RSI zone."""
    enriched = attach_profile(prices.dropna(subset="rsi_zone"), profiles)
    counts = enriched.groupBy("country", "rsi_zone").agg(
        F.count("*").alias("day_count")
    )
    return counts.orderBy("country", F.desc("day_count"), "rsi_zone")


def monthly_return_trend(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the mean daily return per country and month, weighting ticker-days equally."""
    monthly_means = (
        attach_profile(prices, profiles)
        .groupBy("country", month_start("date").alias("month"))
        .agg(mean_half_up("daily_return_pct", 4).alias("avg_daily_return"))
    )
    return monthly_means.withColumn("month", month_label("month")).orderBy(
        "country", "month"
    )


def signal_counts(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count Buy and Sell days, with one row per ticker and signal. Zero counts are omitted."""
    wide_counts = prices.groupBy("ticker").agg(
        F.max_by("company_name", "date").alias("company_name"),
        *[
            F.count_if(F.col("signal") == signal).alias(signal)
            for signal in (BUY, SELL)
        ],
    )
    counts = attach_profile(wide_counts, profiles).unpivot(
        ["ticker", "company_name", "country", "exchange"],
        [BUY, SELL],
        "signal",
        "signal_count",
    )
    return sort_report(counts.filter(F.col("signal_count") > 0), "ticker", "signal")


def top_moves(prices: DataFrame, k: int = 3) -> DataFrame:
    """Return each ticker's top `k` days by absolute daily return, including ties."""
    abs_return_desc = F.abs("daily_return_pct").desc()
    moves = prices.select("ticker", "date", "daily_return_pct", "volatility_21")
    ranked = moves.dropna(subset="daily_return_pct").withColumn(
        "_rank", F.rank().over(Window.partitionBy("ticker").orderBy(abs_return_desc))
    )
    top_k = ranked.filter(F.col("_rank") <= k).drop("_rank")
    return sort_report(top_k, "ticker", abs_return_desc, "date")


def signal_change_log(prices: DataFrame) -> DataFrame:
    """Return each ticker's signal changes and its latest row, newest first.

    `days_in_current_signal` is a row number here. For a duration, see `current_signal_streak`.
    """
    is_change_or_latest = (F.col("signal") != lag_value("signal")) | lead_value(
        "date"
    ).isNull()
    changes = prices.withColumn("_notable", is_change_or_latest).filter("_notable")
    row_num = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("date")))
    change_log = changes.select(
        "ticker",
        "signal",
        "date",
        row_num.cast(schemas.COUNT).alias("days_in_current_signal"),
    )
    return sort_report(change_log, "ticker", F.desc("date"))


def current_signal_streak(prices: DataFrame) -> DataFrame:
    """Return each ticker's current signal with its start date and duration in trading days."""
    starts_streak = ~F.col("signal").eqNullSafe(lag_value("signal"))
    flagged = prices.withColumn(
        "_start_row", F.when(starts_streak, F.row_number().over(ticker_date_window()))
    )
    return flagged.groupBy("ticker").agg(
        F.max_by("signal", "_start_row").alias("signal"),
        F.max_by("date", "_start_row").alias("since_date"),
        (F.count("*") - F.max("_start_row") + 1).alias("days_in_current_signal"),
    )


def signal_distribution(prices: DataFrame) -> DataFrame:
    """Count rows per signal, most frequent first."""
    return _count_by_label(prices, "signal")


def rsi_zone_distribution(prices: DataFrame) -> DataFrame:
    """Count rows per RSI zone, most frequent first."""
    return _count_by_label(prices.dropna(subset="rsi_zone"), "rsi_zone")


def feature_summary(features: DataFrame) -> DataFrame:
    """Summarize each ticker: indicator means, last non-null cumulative return and signal counts."""
    total_return = F.col("cumulative_return_pct")
    last_non_null = F.max_by(
        total_return, F.when(total_return.isNotNull(), F.col("date"))
    )
    return features.groupBy("ticker").agg(
        F.count("*").alias("trading_days"),
        mean_half_even("daily_return_pct", 2).alias("avg_daily_return"),
        mean_half_even("volatility_21", 2).alias("avg_volatility"),
        mean_half_even("rsi_14", 2).alias("avg_rsi"),
        round_even(last_non_null, 2).alias("cumulative_return"),
        F.count_if(F.col("signal") == BUY).alias("buy_signals"),
        F.count_if(F.col("signal") == SELL).alias("sell_signals"),
    )


def preview_rows(
    df: DataFrame, columns: Sequence[str] = PREVIEW_COLUMNS, n: int = 5
) -> DataFrame:
    """Return the first `n` rows, ordered by ticker and date."""
    return df.orderBy(*schemas.BAR_KEY).select(*columns).limit(n)


def _rank_tickers(
    prices: DataFrame,
    profiles: DataFrame,
    profile_col: str,
    metric_col: str,
    descending: bool,
) -> DataFrame:
    latest = get_latest_with_profile(prices, profiles).select(
        "ticker", "company_name", "country", profile_col, metric_col
    )
    return add_global_rank(latest, metric_col, descending).orderBy("place", "ticker")


def _aggregate_by_country(
    prices: DataFrame, profiles: DataFrame, metric_col: str, suffix: str, places: int
) -> DataFrame:
    return (
        get_latest_with_profile(prices, profiles)
        .groupBy("country")
        .agg(
            mean_half_up(metric_col, places).alias(f"avg_{suffix}"),
            round_away(F.min(metric_col), places).alias(f"min_{suffix}"),
            round_away(F.max(metric_col), places).alias(f"max_{suffix}"),
        )
    )


def _count_by_label(prices: DataFrame, label: str) -> DataFrame:
    return (
        prices.groupBy(label)
        .agg(F.count("*").alias("n_rows"))
        .orderBy(F.desc("n_rows"), label)
    )
