"""Extraction job that reads landed quotes and writes a year of cleaned bars as CSV."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators.ingest import (
    LOOKBACK_DAYS,
    extract_bars,
    build_extraction_status,
    add_run_timestamp,
)
from barlytics.operators.quality import (
    FATAL,
    WARNING,
    Check,
    enforce_checks,
    run_checks,
)
from barlytics.plans.findings import STATUS
from barlytics.session import cached, checkpoint_to_shared_folder
from barlytics.sources.csv_files import (
    BY_TICKER,
    partition_into_sorted_shards,
    scan_csv,
    write_csv,
    write_shards,
)
from barlytics.sources.files import VersionedOutput

log = logging.getLogger(__name__)

COMBINED = "combined"


@dataclass(frozen=True)
class ExtractResult:
    """Bars read back from the combined CSV, and the extraction status of each tracked ticker."""

    bars: DataFrame
    status: DataFrame


def run_extract(
    quotes: DataFrame,
    universe: DataFrame,
    output_path: str,
    as_of: date,
    run_ts: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> ExtractResult:
    """Write the tracked tickers' bars, per ticker and combined, and a status row for each ticker.

    Tickers without data are reported and skipped. Raises `DataQualityError` if no ticker has data.
    The three outputs atomically replace those of the previous run, only if all writes succeed.
    """
    spark = quotes.sparkSession
    extracted = extract_bars(quotes, universe, as_of, run_ts, lookback_days)
    shards = partition_into_sorted_shards(extracted.drop("extracted_at"), universe)
    with VersionedOutput(spark, output_path).publishing() as folder, cached(shards):
        # Add the run timestamp after caching so it stays a literal and is formatted only once.
        bars = add_run_timestamp(shards, "extracted_at", run_ts)
        status = checkpoint_to_shared_folder(build_extraction_status(universe, bars))
        validate_extraction(status, folder)
        write_shards(bars, f"{folder}/{BY_TICKER}")
        write_csv(bars.select(*schemas.BARS.names), f"{folder}/{COMBINED}")
    return ExtractResult(scan_csv(spark, f"{folder}/{COMBINED}", schemas.BARS), status)


def validate_extraction(status: DataFrame, folder: str) -> None:
    """Save every tracked ticker's status; raise `DataQualityError` if no ticker has data."""
    write_csv(status, f"{folder}/{STATUS}")
    log.info("Every ticker's outcome is listed in %s/%s", folder, STATUS)
    has_data = F.col("status") == schemas.SUCCESS
    checks = [
        Check("no_ticker_has_data", FATAL, F.count_if(has_data) == 0),
        Check("tickers_without_data", WARNING, F.count_if(~has_data)),
        Check(
            "tickers_with_bad_closes",
            WARNING,
            F.count_if(F.col("nonpositive_closes") > 0),
        ),
    ]
    enforce_checks(run_checks(status, checks))
