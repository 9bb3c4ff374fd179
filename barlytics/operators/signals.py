"""Event studies and backtests of indicator signals. Every function takes a daily series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.formulas import (
    BUY,
    INSUFFICIENT_DATA,
    OVERBOUGHT,
    OVERSOLD,
    SELL,
    percent_change,
)
from barlytics.functions.windows import lag_value, lead_value, cumulative_window
from barlytics.operators import indicators
from barlytics.operators.dimensions import attach_profile
from barlytics.operators.series import add_valid_return


def compute_crossover_outcomes(
    series: DataFrame, horizons: Sequence[int] = (7, 21)
) -> DataFrame:
    """Find every golden cross and death cross, with the forward return over each horizon.

    Days without a Buy or Sell signal are skipped, so a ticker's crosses alternate.
    """
    forward_returns = {
        f"return_{horizon}_pct": percent_change(
            lead_value("close", horizon), F.col("close")
        )
        for horizon in horizons
    }
    signals = indicators.add_trend_signal(
        indicators.add_moving_averages(series.withColumns(forward_returns))
    )
    buy_sell = signals.filter(F.col("signal").isin(BUY, SELL))
    crosses = buy_sell.withColumn(
        "_cross", F.col("signal") != lag_value("signal")
    ).filter("_cross")
    cross_type = F.when(F.col("signal") == BUY, "Golden Cross").otherwise("Death Cross")
    return crosses.select(
        "ticker", "date", cross_type.alias("kind"), "close", *forward_returns
    )


def signal_backtest(series: DataFrame) -> DataFrame:
    """Compare each ticker's return from holding only after a Buy signal with buy-and-hold.

    A signal is known at the close, so it earns the next day's return. Both strategies cover the
    same days (valid return, enough data for the previous day's signal) and exclude trading costs.
    """
    signals = indicators.add_trend_signal(
        indicators.add_moving_averages(add_valid_return(series))
    )
    returns = signals.withColumn("_standing", lag_value("signal")).dropna(
        subset="return_pct"
    )
    invested = F.col("_standing") == BUY
    growth = 1 + F.col("return_pct") / 100
    return (
        returns.filter(F.col("_standing") != INSUFFICIENT_DATA)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(invested).alias("days_invested"),
            (100 * F.product(F.when(invested, growth).otherwise(1)) - 100).alias(
                "on_signal_pct"
            ),
            (100 * F.product(growth) - 100).alias("buy_and_hold_pct"),
        )
    )


def find_rsi_episodes(series: DataFrame) -> DataFrame:
    """Find each ticker's runs of consecutive overbought or oversold days."""
    zone = F.col("rsi_zone")
    flagged = indicators.rsi_zone(indicators.add_rsi(series)).withColumns(
        {
            "_starts": ~zone.eqNullSafe(lag_value("rsi_zone")),
            "_last": lead_value("date").isNull(),
        }
    )
    start_date = F.max(F.when(F.col("_starts"), F.col("date"))).over(
        cumulative_window()
    )
    in_episode = flagged.filter(zone.isin(OVERSOLD, OVERBOUGHT)).withColumn(
        "start_date", start_date
    )
    episodes = in_episode.groupBy("ticker", "start_date", "rsi_zone").agg(
        F.max("date").alias("end_date"),
        F.count("*").alias("days"),
        F.when(zone == OVERSOLD, F.min("rsi_14"))
        .otherwise(F.max("rsi_14"))
        .alias("extreme_rsi"),
        F.bool_or("_last").alias("ongoing"),
    )
    return episodes.select(
        "ticker", "start_date", "end_date", "rsi_zone", "days", "extreme_rsi", "ongoing"
    )


def volume_spike_moves(
    series: DataFrame, profiles: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Compare next-day returns after a `factor`-fold volume spike and other days, per country."""
    daily = add_valid_return(series).withColumns(
        {
            "_volume_before": lag_value("volume"),
            "_next_return": lead_value("return_pct"),
        }
    )
    eligible = daily.filter(
        (F.col("_volume_before") > 0) & F.col("_next_return").isNotNull()
    )
    is_spike = F.col("volume") >= F.col("_volume_before") * float(factor)
    return (
        attach_profile(eligible, profiles)
        .groupBy("country", is_spike.alias("spike"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(F.abs("_next_return")).alias("avg_abs_next_return"),
            (F.count_if(F.col("_next_return") > 0) / F.count("*")).alias("up_share"),
        )
    )
