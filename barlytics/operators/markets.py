"""Analytics that compare markets (countries) with each other and over time.

The data can be heavily skewed by country, so rows are grouped by country only with partial
aggregation before the shuffle. The aggregated size is bounded by countries times calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions.dates import month_label, month_start
from barlytics.functions.formulas import BUY, SELL, percent_change
from barlytics.functions.rounding import round_even
from barlytics.functions.windows import lag_value, lead_value
from barlytics.operators.dimensions import attach_profile
from barlytics.operators.scaling import broadcast_if_small
from barlytics.operators.series import MIN_RETURNS, get_valid_returns
from barlytics.session import materialize_as_parquet

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_market_breadth(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count advancers, decliners, tickers above `ma_50` and Buy/Sell signals per market and day."""
    return (
        attach_profile(prices, profiles)
        .groupBy("country", "date")
        .agg(
            F.count("*").alias("n_tickers"),
            F.count_if(F.col("daily_return_pct") > 0).alias("advancers"),
            F.count_if(F.col("daily_return_pct") < 0).alias("decliners"),
            F.count_if(F.col("above_ma50") == 1).alias("n_above_ma50"),
            F.count_if(F.col("signal") == BUY).alias("n_buy"),
            F.count_if(F.col("signal") == SELL).alias("n_sell"),
        )
    )


def market_index(series: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute an equal-weighted daily index per market, compounded from a base of 100."""
    cumulative_window = (
        Window.partitionBy("country")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    growth_factor = F.product(1 + F.col("market_return_pct") / 100).over(
        cumulative_window
    )
    market_returns = _aggregate_market_returns(
        _get_returns_with_country(series, profiles)
    )
    return market_returns.withColumn("index_level", growth_factor * 100)


def cross_market_correlation(series: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the pairwise correlation of market returns over common trading days."""
    market_returns = _aggregate_market_returns(
        _get_returns_with_country(series, profiles)
    )
    returns_a, returns_b = (
        market_returns.select("date", "country", "market_return_pct").toDF(
            "date", f"country_{side}", side
        )
        for side in ("a", "b")
    )
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    return (
        returns_a.join(returns_b, "date")
        .filter(F.col("country_a") < F.col("country_b"))
        .groupBy("country_a", "country_b")
        .agg(
            F.count("*").alias("common_days"),
            F.when(_has_variance("a") & _has_variance("b"), correlation).alias(
                "correlation"
            ),
        )
    )


def compute_market_beta(
    series: DataFrame, profiles: DataFrame, min_days: int = MIN_RETURNS
) -> DataFrame:
    """Compute each ticker's beta and alpha by regressing its daily returns on its market's."""
    returns = materialize_as_parquet(
        _get_returns_with_country(series, profiles), "returns"
    )
    joined = returns.join(
        broadcast_if_small(_aggregate_market_returns(returns)), ["country", "date"]
    )

    def round_if_defined(estimate: Column) -> Column:
        return F.when(_has_variance("market_return_pct"), round_even(estimate, 6))

    regressions = joined.groupBy("ticker", "country").agg(
        F.count("*").alias("n_days"),
        round_if_defined(F.regr_slope("return_pct", "market_return_pct")).alias("beta"),
        round_if_defined(F.regr_intercept("return_pct", "market_return_pct")).alias(
            "alpha_pct"
        ),
    )
    return regressions.filter(F.col("n_days") >= min_days)


def rank_monthly_performers(
    series: DataFrame, profiles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` tickers per market and month by change in month-end close, with ties."""
    valid_bars = series.filter(F.col("close") > 0).withColumn(
        "month", month_start("date")
    )
    month_ends = valid_bars.withColumn(
        "_ends", ~F.col("month").eqNullSafe(lead_value("month"))
    ).filter("_ends")
    is_consecutive_month = F.add_months(lag_value("month"), 1) == F.col("month")
    monthly_return = round_even(percent_change(F.col("close"), lag_value("close")), 4)
    with_returns = month_ends.withColumn(
        "return_pct", F.when(is_consecutive_month, monthly_return)
    )
    returns = attach_profile(with_returns.dropna(subset="return_pct"), profiles)
    # Spark also applies the limit on `place` before the shuffle, so no task gets a whole market.
    rank = F.rank().over(
        Window.partitionBy("country", "month").orderBy(F.desc("return_pct"))
    )
    ranked = returns.withColumn("place", rank)
    return ranked.filter(F.col("place") <= top_n).select(
        "country",
        month_label("month").alias("month"),
        F.col("place").cast(schemas.COUNT),
        "ticker",
        F.col("close").alias("month_close"),
        "return_pct",
    )


def estimate_return_quantiles(
    prices: DataFrame,
    profiles: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
) -> DataFrame:
    """Estimate daily return percentiles per market and month using a bounded-size sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        attach_profile(prices.dropna(subset="daily_return_pct"), profiles)
        .groupBy("country", month_start("date").alias("month"))
        .agg(
            F.count("*").alias("n_returns"),
            F.percentile_approx(
                "daily_return_pct", probabilities, QUANTILE_ACCURACY
            ).alias("found"),
        )
    )
    return quantiles.select(
        "country",
        month_label("month").alias("month"),
        "n_returns",
        *[
            F.col("found")[i].alias(f"p{percentile:02d}")
            for i, percentile in enumerate(percentiles)
        ],
    )


def _get_returns_with_country(series: DataFrame, profiles: DataFrame) -> DataFrame:
    returns = attach_profile(get_valid_returns(series), profiles)
    return returns.select("ticker", "country", "date", "return_pct")


def _aggregate_market_returns(returns: DataFrame) -> DataFrame:
    return returns.groupBy("country", "date").agg(
        F.count("*").alias("n_tickers"), F.avg("return_pct").alias("market_return_pct")
    )


def _has_variance(column: str) -> Column:
    # Compare min and max, since floating-point error can give a constant a nonzero variance.
    return F.min(column) < F.max(column)
