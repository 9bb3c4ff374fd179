"""Queries that backfill the streaming jobs from the input tables, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.session import new_scratch_path
from barlytics.sources.inputs import InputTables
from barlytics.streaming.landing import backfill
from barlytics.streaming.quotes import (
    FeedHealthJob,
    LatestSignalsJob,
    UpsertBarsJob,
    LatestExtractsJob,
)
from barlytics.streaming.uploads import LatestValidFilesJob


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes and return the cleaned bars from each tracked ticker's latest extract."""
    inputs = InputTables(spark, data_dir)
    return backfill(
        LatestExtractsJob(spark, *_new_stream_paths(spark), inputs.universe()),
        inputs.quotes(),
    )


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed quotes, keeping each bar's latest version despite late, out-of-order data."""
    return backfill(
        UpsertBarsJob(spark, *_new_stream_paths(spark)),
        InputTables(spark, data_dir).quotes(),
    )


def stream_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ticker's latest close, moving averages and signal as extracts arrive."""
    return backfill(
        LatestSignalsJob(spark, *_new_stream_paths(spark)),
        InputTables(spark, data_dir).quotes(),
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming quotes and their data quality issues per exchange and hour."""
    inputs = InputTables(spark, data_dir)
    return backfill(
        FeedHealthJob(spark, *_new_stream_paths(spark), inputs.universe()),
        inputs.quotes(),
    )


def stream_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CSV files as they land and keep the latest valid version per file name."""
    return backfill(
        LatestValidFilesJob(spark, *_new_stream_paths(spark)),
        InputTables(spark, data_dir).bar_files(),
    )


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    root = new_scratch_path(spark, "stream")
    return f"{root}/landing", f"{root}/state"
