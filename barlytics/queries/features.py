"""Queries that compute indicators on the archive, individually or through the transform jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions.dates import timestamp_ntz_literal
from barlytics.operators import dimensions, indicators, reports
from barlytics.plans.findings import read_warnings
from barlytics.plans.merge import FeatureStore
from barlytics.plans.transform import run_file_transform, run_transform
from barlytics.queries.common import (
    RUN_TS,
    build_facts,
    build_returns,
    read_series,
    universe,
)
from barlytics.schemas import BAR_KEY
from barlytics.session import new_scratch_path
from barlytics.sources.inputs import InputTables

# `incremental_features` treats bars extracted at or after this time as late-arriving data.
LATE_BARS_FROM = datetime(2024, 9, 8)


def transform_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job on the archive and read back its feature CSV."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "processed")
    return run_transform(
        inputs.bars_as_stored(), inputs.universe(), output_path, RUN_TS
    ).features


def transform_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job on the latest landed CSV files and read back its feature CSV."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "processed")
    return run_file_transform(
        inputs.bar_files(), inputs.universe(), output_path, RUN_TS
    ).features


def transform_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both transform jobs and return their warnings: invalid closes, nulls and short series."""
    inputs = InputTables(spark, data_dir)
    archive_output, files_output = (
        new_scratch_path(spark, "processed") for _ in range(2)
    )
    run_transform(inputs.bars_as_stored(), inputs.universe(), archive_output, RUN_TS)
    run_file_transform(inputs.bar_files(), inputs.universe(), files_output, RUN_TS)

    def read_job_warnings(job_name: str, output_path: str) -> DataFrame:
        return read_warnings(spark, output_path).select(
            F.lit(job_name).alias("job"), "*"
        )

    return read_job_warnings("transform_bars", archive_output).unionByName(
        read_job_warnings("transform_bar_files", files_output)
    )


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from on-time bars, apply late bars, and return the changed rows."""
    bars = InputTables(spark, data_dir).bars()
    is_late = F.col("extracted_at") >= timestamp_ntz_literal(LATE_BARS_FROM)
    store = FeatureStore(spark, new_scratch_path(spark, "features"))
    store.rebuild(bars.filter(~is_late))
    return store.apply(bars.filter(is_late))


def enrich_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar with all 13 indicators, including warm-up rows with no daily return."""
    return indicators.enrich_bars(read_series(spark, data_dir))


def drop_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows, dropping bars that have no daily return."""
    return build_returns(spark, data_dir)


def attach_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add country and exchange to the deduplicated bars. Both are null for untracked tickers."""
    return dimensions.attach_market(
        read_series(spark, data_dir), universe(spark, data_dir)
    )


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percentage change in close from the ticker's previous trading day."""
    returns = indicators.add_daily_return(read_series(spark, data_dir))
    return returns.select(*BAR_KEY, "close", "daily_return_pct")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7, 21 and 50-day simple moving averages and flag closes above the 50-day average."""
    averages = indicators.add_above_ma_flag(
        indicators.add_moving_averages(read_series(spark, data_dir))
    )
    return averages.select(*BAR_KEY, "close", "ma_7", "ma_21", "ma_50", "above_ma50")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 21-day rolling standard deviation of daily returns."""
    volatility = indicators.add_rolling_volatility(
        indicators.add_daily_return(read_series(spark, data_dir))
    )
    return volatility.select(*BAR_KEY, "daily_return_pct", "volatility_21")


def rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI) and its zone."""
    rsi = indicators.rsi_zone(indicators.add_rsi(read_series(spark, data_dir)))
    return rsi.select(*BAR_KEY, "rsi_14", "rsi_zone")


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's high-low range, both absolute and as a percentage of its close."""
    ranges = indicators.price_range(read_series(spark, data_dir))
    return ranges.select(*BAR_KEY, "price_range", "price_range_pct")


def volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percentage change in volume from the previous trading day."""
    changes = indicators.add_volume_change(read_series(spark, data_dir))
    return changes.select(*BAR_KEY, "volume", "volume_change_pct")


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's cumulative return since the ticker's first trading day."""
    returns = indicators.cumulative_return(read_series(spark, data_dir))
    return returns.select(*BAR_KEY, "close", "cumulative_return_pct")


def trend_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each bar's Buy, Sell or Hold signal from its 7 and 21-day moving averages."""
    signals = indicators.add_trend_signal(
        indicators.add_moving_averages(read_series(spark, data_dir))
    )
    return signals.select(*BAR_KEY, "ma_7", "ma_21", "signal")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticker: mean return, volatility and RSI, total return and days per signal."""
    return reports.feature_summary(build_facts(spark, data_dir))


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ten main columns of the first five feature rows, ordered by ticker and date."""
    return reports.preview_rows(build_facts(spark, data_dir))
