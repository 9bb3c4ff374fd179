"""Transform jobs that build the feature CSV from raw bars.

Each run publishes its features and data quality findings together as a single output version.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators import quality
from barlytics.operators.dimensions import attach_market
from barlytics.operators.indicators import drop_warmup, enrich_bars, has_return
from barlytics.operators.ingest import add_missing_columns, add_run_timestamp
from barlytics.operators.quality import FATAL, Check
from barlytics.operators.scaling import broadcast_if_small, repartition_by_bounded_range
from barlytics.operators.series import (
    BAR_VERSION,
    drop_superseded,
    deduplicate_skewed_tickers,
)
from barlytics.plans import findings
from barlytics.plans.findings import save_findings
from barlytics.session import cached, checkpoint_to_shared_folder
from barlytics.sources import bar_files
from barlytics.sources.csv_files import damaged_lines_are_faults, scan_csv, write_csv
from barlytics.sources.files import VersionedOutput

log = logging.getLogger(__name__)

FEATURES = "features"


@dataclass(frozen=True)
class RowCounts:
    """Transform row counts. Duplicates, older versions and null-key rows count as superseded."""

    read: int
    superseded: int
    dropped: int
    written: int


@dataclass(frozen=True)
class TransformResult:
    """The features read back from the CSV, the output path and the row counts."""

    features: DataFrame
    path: str
    rows: RowCounts


def build_features(series: DataFrame, run_ts: datetime) -> DataFrame:
    """Build the fact rows for a series, with all indicators and the run timestamp."""
    return add_run_timestamp(drop_warmup(enrich_bars(series)), "transformed_at", run_ts)


def enforce_bar_quality(
    bars: DataFrame, folder: str, *checks: Check
) -> tuple[int, DataFrame]:
    """Validate the bars in a single scan and raise `DataQualityError` if a fatal check fails.

    Saves findings for non-positive closes and high-null columns to `folder`. Returns the row count
    and per-ticker statistics.
    """
    quality.require_columns(bars, schemas.REQUIRED_BAR_COLUMNS)
    with damaged_lines_are_faults():
        stats = checkpoint_to_shared_folder(quality.compute_ticker_stats(bars, checks))
    flagged_tickers = (
        stats.filter(F.col("bad_rows") > 0).select("ticker", "bad_rows").dropna()
    )
    save_findings(flagged_tickers, folder, findings.NONPOSITIVE_CLOSES)
    save_findings(quality.high_null_columns(stats), folder, findings.HIGH_NULL_COLUMNS)
    return (
        quality.enforce_checks(quality.validate_ticker_stats(stats, checks))["rows"],
        stats,
    )


def run_transform(
    bars: DataFrame,
    universe: DataFrame,
    output: str,
    run_ts: datetime,
    compress: bool = False,
) -> TransformResult:
    """Validate the bars, compute the indicators and publish the feature CSV to `output`.

    Set `compress` to gzip the part files, which is useful when only the load job reads the CSV.
    """
    with VersionedOutput(bars.sparkSession, output).publishing() as folder:
        return _transform(bars, universe, folder, run_ts, BAR_VERSION, compress)


def run_file_transform(
    files: DataFrame, universe: DataFrame, output: str, run_ts: datetime
) -> TransformResult:
    """Transform the latest landed file per name, quarantining rejected files and malformed lines.

    Deduplication keeps the last line of the latest file. Rows missing a ticker or date are counted
    in the findings but produce no features.
    """
    latest_file_ids = broadcast_if_small(bar_files.get_latest_file_ids(files))
    latest_files = files.join(latest_file_ids, "file_id", "left_semi")
    with (
        VersionedOutput(files.sparkSession, output).publishing() as folder,
        cached(
            bar_files.parse_lines(
                latest_files, bar_files.estimate_parse_tasks(latest_files)
            )
        ) as lines,
    ):
        enforce_file_quality(lines, folder)
        bars = bar_files.select_accepted_bars(lines)
        return _transform(
            bars, universe, folder, run_ts, (*bar_files.FILE_VERSION, "line_no")
        )


def enforce_file_quality(lines: DataFrame, folder: str) -> None:
    """Record rejected files and malformed lines; raise `DataQualityError` if no file is usable."""
    file_results = checkpoint_to_shared_folder(bar_files.validate_files(lines))
    accepted = F.col("accepted")
    save_findings(
        file_results.filter(~accepted).drop("accepted"), folder, findings.REJECTED_FILES
    )
    quarantine_malformed_lines(lines, folder)
    usable_file_check = Check("no_usable_file", FATAL, F.count_if(accepted) == 0)
    quality.enforce_checks(quality.run_checks(file_results, [usable_file_check]))


def quarantine_malformed_lines(lines: DataFrame, folder: str) -> None:
    """Save unparseable lines with their source file and line number so they can be fixed."""
    save_findings(bar_files.malformed_lines(lines), folder, findings.MALFORMED_LINES)


def _transform(
    bars: DataFrame,
    universe: DataFrame,
    folder: str,
    run_ts: datetime,
    version_cols: Sequence[str],
    compress: bool = False,
) -> TransformResult:
    """Build and write the features, keeping the latest row per ticker and date by `version_cols`."""
    rows_read, stats = enforce_bar_quality(bars, folder)
    pre_deduped = deduplicate_skewed_tickers(
        add_missing_columns(bars, schemas.BARS), version_cols, stats
    )
    # Join the market first so the windows and the sorted write reuse the ticker range partitioning.
    partitioned = repartition_by_bounded_range(
        attach_market(pre_deduped, universe), "ticker", rows_read
    )
    observation = Observation()
    enriched = enrich_bars(drop_superseded(partitioned, version_cols)).observe(
        observation,
        F.count_if(has_return()).alias("written"),
        F.count_if(~has_return()).alias("dropped"),
    )
    features = add_run_timestamp(drop_warmup(enriched), "transformed_at", run_ts)
    path = f"{folder}/{FEATURES}"
    write_csv(
        features.select(*schemas.FEATURES.names).orderBy(*schemas.BAR_KEY),
        path,
        compress,
    )

    written_df = scan_csv(bars.sparkSession, path, schemas.FEATURES)
    save_findings(quality.thin_series(written_df), folder, findings.SHORT_SERIES)
    counts = RowCounts(
        read=rows_read,
        superseded=rows_read - sum(observation.get.values()),
        **observation.get,
    )
    log.info("Transformed: %s", counts)
    return TransformResult(written_df, path, counts)
