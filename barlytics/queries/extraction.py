"""Queries that extract bars from vendor quotes and landed CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators import ingest
from barlytics.plans.extract import run_extract
from barlytics.plans.merge import BarHistory, replace_tickers
from barlytics.plans.readjust import run_readjust
from barlytics.plans.transform import quarantine_malformed_lines
from barlytics.queries.common import (
    AS_OF,
    RUN_TS,
    extract_default_bars,
    read_series,
    universe,
)
from barlytics.session import materialize_as_parquet, new_scratch_path
from barlytics.sources import bar_files, csv_files
from barlytics.sources.inputs import InputTables


def extract_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job and return one year of cleaned bars for the tracked tickers."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "raw")
    return run_extract(
        inputs.quotes(), inputs.universe(), output_path, AS_OF, RUN_TS
    ).bars


def extraction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction status, row count and data quality issues per tracked ticker."""
    return ingest.build_extraction_status(
        universe(spark, data_dir), extract_default_bars(spark, data_dir)
    )


def extract_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw vendor values for the bars in the extraction window."""
    inputs = InputTables(spark, data_dir)
    return ingest.extract_window(inputs.quotes(), inputs.universe(), AS_OF, RUN_TS)


def tag_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked ticker's latest raw extract, joined with its company name."""
    inputs = InputTables(spark, data_dir)
    extracts = ingest.deduplicate_quotes(ingest.get_latest_extracts(inputs.quotes()))
    return ingest.join_company_names(extracts, inputs.universe())


def to_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's raw date string and its parsed, exchange-local trade date."""
    parsed_quotes = ingest.to_trade_date(InputTables(spark, data_dir).quotes())
    return parsed_quotes.select("ticker", "extracted_at", "date_text", "date")


def round_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quote prices as stored: rounded to four decimal places, with NaN set to null."""
    rounded = ingest.round_prices(InputTables(spark, data_dir).quotes())
    return rounded.select("ticker", "extracted_at", "date", *schemas.PRICE_COLUMNS)


def fill_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quote volumes as stored: integers, with missing values filled with 0."""
    filled = ingest.fill_volume(InputTables(spark, data_dir).quotes())
    return filled.select("ticker", "extracted_at", "date", "volume")


def read_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed CSV files into typed bars, quarantining malformed lines for repair."""
    lines = materialize_as_parquet(_parse_landed_files(spark, data_dir), "lines")
    quarantine_malformed_lines(lines, new_scratch_path(spark, "landed"))
    return bar_files.select_bars(lines).select(
        "file_id", "line_no", *schemas.BARS.names
    )


def validate_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed CSV file and report its missing columns and malformed line count."""
    return bar_files.validate_files(_parse_landed_files(spark, data_dir)).drop(
        "landed_at", "reason"
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive with the landed CSV files, tagging each row with its source feed."""
    landed_bars = bar_files.select_bars(_parse_landed_files(spark, data_dir))
    feeds = {"archive": InputTables(spark, data_dir).bars(), "files": landed_bars}
    tagged_feeds = [
        bars.withColumn("feed", F.lit(name)) for name, bars in feeds.items()
    ]
    return ingest.union_bars(*tagged_feeds).select("feed", *schemas.BARS.names)


def write_sorted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deduplicated archive as CSV sorted by ticker and date, and read it back."""
    export_path = new_scratch_path(spark, "export")
    csv_files.write_sorted_csv(read_series(spark, data_dir), export_path)
    return csv_files.scan_csv(spark, export_path, schemas.BARS)


def replace_ticker_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as one CSV per ticker, overwrite extracted tickers, and summarize each."""
    store_path = new_scratch_path(spark, "by-ticker")
    csv_files.write_by_ticker(read_series(spark, data_dir), store_path)
    return replace_tickers(extract_default_bars(spark, data_dir), store_path)


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all quotes into the bar history, inserting new dates and applying corrections."""
    inputs = InputTables(spark, data_dir)
    history = BarHistory(spark, new_scratch_path(spark, "history"))
    history.rebuild(inputs.bars())
    history.upsert(inputs.quotes())
    return history.read()


def readjust_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive back-adjusted for splits and dividends through the latest extract."""
    inputs = InputTables(spark, data_dir)
    return run_readjust(
        inputs.bars(), inputs.quotes(), new_scratch_path(spark, "readjusted")
    )


def _parse_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_files.parse_lines(InputTables(spark, data_dir).bar_files())
