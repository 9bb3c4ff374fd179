"""Data quality queries for the raw bars, the vendor feed and the load history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators import audit, feed, quality
from barlytics.plans import load
from barlytics.queries.common import build_facts, build_returns, read_series
from barlytics.session import new_scratch_path
from barlytics.sources.inputs import InputTables


def validate_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pre-transform validation on the archive and report fatal errors and warnings."""
    findings = quality.validate_bars(InputTables(spark, data_dir).bars_as_stored())
    return findings.withColumn("passed", F.col("violations") == 0)


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pre-load validation on the features and report errors, warnings and null counts."""
    return quality.validate_features(build_facts(spark, data_dir))


def nonpositive_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers with zero or negative closes and the number of affected bars for each."""
    return quality.nonpositive_close(InputTables(spark, data_dir).bars())


def inconsistent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current bars with inconsistent values, such as a close outside the high-low range."""
    return quality.find_inconsistent_bars(read_series(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each archive column, flagging rates above 5%."""
    return quality.profile_nulls(InputTables(spark, data_dir).bars())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (ticker, date) keys, whether exact duplicates or corrections."""
    return quality.duplicate_keys(InputTables(spark, data_dir).bars())


def thin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers whose history is too short for the longest moving average."""
    return quality.thin_series(build_returns(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the table constraint violations that loading the archive as is would cause."""
    return quality.find_constraint_violations(InputTables(spark, data_dir).bars())


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the archive and a fact table loaded from it."""
    return load.reconcile_counts(
        InputTables(spark, data_dir).bars(), new_scratch_path(spark, "facts")
    )


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar count and date range for each ticker."""
    return quality.compute_ticker_coverage(InputTables(spark, data_dir).bars())


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the archive's size, date range and tickers in a single row."""
    return quality.summarize_dataset(InputTables(spark, data_dir).bars())


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trading days missing from each tracked ticker's history."""
    inputs = InputTables(spark, data_dir)
    return feed.missing_sessions(inputs.bars(), inputs.universe())


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked tickers whose latest bar lags their exchange, with the lag in sessions."""
    inputs = InputTables(spark, data_dir)
    return feed.stale_tickers(inputs.bars(), inputs.universe())


def restated_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vendor's restatements of closing prices between consecutive extracts."""
    return feed.restated_closes(InputTables(spark, data_dir).quotes())


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers and bars fetched per day and overall."""
    return feed.approx_feed_coverage(InputTables(spark, data_dir).quotes())


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked ticker's last successful load time and the number of failures since."""
    inputs = InputTables(spark, data_dir)
    return audit.load_freshness(inputs.audit_log(), inputs.universe())


def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages (consecutive failed loads) and when each ended."""
    return audit.load_outages(InputTables(spark, data_dir).audit_log())
