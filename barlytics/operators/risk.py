"""Per-ticker drawdowns and outlier returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.formulas import percent_change
from barlytics.functions.kernels import clip_outliers
from barlytics.functions.rounding import to_fixed_point
from barlytics.functions.windows import cumulative_window, full_series_window


def compute_max_drawdown(series: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    close, day = F.col("close"), F.col("date")
    with_peak = series.filter(close > 0).withColumn(
        "peak", F.max(close).over(cumulative_window())
    )
    drawdown = F.struct(
        percent_change(close, F.col("peak")).alias("depth"), "date", "peak"
    )
    with_max_drawdown = with_peak.withColumn(
        "worst", F.min(drawdown).over(full_series_window())
    )
    trough_date = F.when(F.col("worst.depth") < 0, F.col("worst.date"))
    at_or_above_peak = close >= F.col("worst.peak")
    return with_max_drawdown.groupBy("ticker").agg(
        F.min("worst.depth").alias("max_drawdown_pct"),
        F.max(F.when(at_or_above_peak & (day < trough_date), day)).alias("peak_date"),
        F.min(trough_date).alias("trough_date"),
        F.min(F.when(at_or_above_peak & (day > trough_date), day)).alias(
            "recovery_date"
        ),
    )


def find_outlier_returns(prices: DataFrame, n_sigma: int = 4) -> DataFrame:
    """Find daily returns more than `n_sigma` standard deviations from their ticker's mean.

    Uses iterative sigma clipping: each pass excludes earlier outliers, so a large error cannot mask
    a smaller one. A ticker's returns (at most one per calendar day) are collected into one array
    and all passes run in memory; a Spark job per pass would rescan every ticker until the slowest
    converged. Only tickers whose most extreme return nears or exceeds the threshold leave the JVM.
    """

    @F.arrow_udf("array<int>")
    def sigma_clip(scaled: pa.Array) -> pa.Array:
        lengths = scaled.value_lengths().to_numpy()
        group_ids = np.repeat(np.arange(len(lengths)), lengths)
        pass_numbers = clip_outliers(scaled.flatten().to_numpy(), group_ids, n_sigma)
        return pa.ListArray.from_arrays(
            np.r_[0, lengths.cumsum()].astype(np.int32), pass_numbers
        )

    scaled = to_fixed_point(F.col("daily_return_pct"))
    daily_record = F.struct("date", "daily_return_pct", scaled.alias("units"))
    max_deviation = F.greatest(
        F.max(scaled) - F.avg(scaled), F.avg(scaled) - F.min(scaled)
    )
    threshold = F.stddev_samp(scaled) * n_sigma
    within_threshold = (max_deviation <= threshold * 0.999) & (threshold < float("inf"))
    candidates = (
        prices.dropna(subset="daily_return_pct")
        .groupBy("ticker")
        .agg(F.collect_list(daily_record).alias("days"), within_threshold.alias("calm"))
        .filter(~F.col("calm"))
    )
    flagged = candidates.withColumn(
        "pass_no", sigma_clip.asNondeterministic()("days.units")
    )
    exploded = flagged.select("ticker", F.inline(F.arrays_zip("days", "pass_no")))
    return exploded.filter(F.col("pass_no") > 0).select(
        "ticker", "days.date", "days.daily_return_pct", "pass_no"
    )
