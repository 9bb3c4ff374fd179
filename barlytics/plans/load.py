"""Load job: atomically replace the price and metadata tables.

A load follows the write-audit-publish pattern: it stages both tables, validates the staged data,
and only then publishes it. Validating the written Parquet means the input is computed or parsed
only once. For a large CSV, a sample of the dates is read beforehand.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions.formulas import RSI_ZONES, SIGNALS
from barlytics.operators import quality
from barlytics.operators.dimensions import build_metadata, conform_fact
from barlytics.operators.indicators import add_daily_return, drop_warmup, has_return
from barlytics.operators.ingest import find_unknown_columns
from barlytics.operators.quality import FATAL, Check
from barlytics.operators.run_reports import load_report
from barlytics.operators.series import build_daily_series
from barlytics.plans.findings import SHORT_SERIES, save_findings
from barlytics.plans.runs import LOAD, Run, audited_run
from barlytics.sources.csv_files import (
    damaged_lines_are_faults,
    scan_fields,
    cast_fields,
)
from barlytics.sources.files import Folder, published
from barlytics.sources.versioned import VersionedTable
from barlytics.sources.warehouse import (
    LOAD_REPORT,
    METADATA,
    PRICES,
    Warehouse,
    find_large_months,
)

log = logging.getLogger(__name__)

# A CSV is fully shuffled if it is small, or if its bytes per task are too many to sort in memory.
LARGE_CSV_BYTES = 64 * 1024 * 1024
MAX_TASK_BYTES = 256 * 1024 * 1024

# Approximate number of files sampled to estimate each month's size. Affects only the table layout.
SAMPLED_FILES = 16


def run_load(
    warehouse: Warehouse,
    features: DataFrame | str,
    universe: DataFrame,
    run_ts: datetime,
    allow_renames: bool = True,
    multiline: bool = True,
) -> Run:
    """Load features from a DataFrame or a CSV path and record the run in the audit log.

    If a ticker has multiple company names, the metadata stores the latest, or the load fails if
    `allow_renames` is False. Any failure raises and leaves the tables unchanged. If `multiline` is
    False, quoted fields cannot contain line breaks, and a large file is read in parallel.

    The run's `report` holds the dropped columns and row counts by signal and RSI zone. A successful
    load appends these, along with per-ticker coverage, to the warehouse's load reports.
    """
    with audited_run(warehouse, run_ts, LOAD) as run, damaged_lines_are_faults():
        from_file = isinstance(features, str)
        raw_df = (
            scan_fields(warehouse.spark, features, multiline) if from_file else features
        )
        run.report["dropped_columns"] = dropped = find_unknown_columns(
            raw_df, schemas.PRICES.names
        )
        if dropped:
            log.warning(
                "The price table has no place for these columns: %s", ", ".join(dropped)
            )
        typed_df = cast_fields(raw_df, schemas.PRICES) if from_file else raw_df
        in_place = _estimate_full_months_from_csv(raw_df, features) if from_file else []
        stage_load(run, typed_df, universe, allow_renames, in_place)
        prices, metadata = (
            warehouse.read(run.run_id, table) for table in (PRICES, METADATA)
        )
        report = load_report(prices, metadata, dropped)
        warehouse.save_report(LOAD_REPORT, run.run_id, schemas.SUCCESS, report)
    return run


def stage_load(
    run: Run,
    features: DataFrame,
    universe: DataFrame,
    allow_renames: bool = True,
    in_place: Sequence[str] = (),
) -> None:
    """Stage and validate the price and metadata tables. They are published when the run succeeds.

    Months listed in `in_place` are written without a shuffle.
    """
    prices, row_count = _stage_prices(run, features, in_place)
    if not allow_renames:
        quality.enforce_checks(quality.check_company_name_consistency(prices))
    ticker_count = _stage_metadata(
        run, build_metadata(prices, universe, run.run_ts), row_count
    )
    run.rows_loaded, run.notes = (
        row_count,
        f"Replaced both tables with {ticker_count} tickers.",
    )


def reload_table(
    rows: DataFrame, table: VersionedTable, constraints: Sequence[Check]
) -> None:
    """Create or overwrite a single table, unless a constraint is violated."""

    def validate(staged_df: DataFrame) -> None:
        quality.enforce_checks(quality.run_checks(staged_df, constraints))

    table.replace(rows, approve=validate)


def reconcile_counts(bars: DataFrame, location: str) -> DataFrame:
    """Write the fact rows for `bars` and return a single-row reconciliation of the row counts.

    The input, the write and the stored table are counted independently, so the totals cross-check.
    """
    rows_in, superseded = bars.agg(
        F.count("*"), quality.count_duplicates(schemas.BAR_KEY)
    ).first()
    observation = Observation()
    series = add_daily_return(build_daily_series(bars)).observe(
        observation,
        F.count_if(~has_return()).alias("rows_dropped"),
        F.count_if(has_return()).alias("rows_inserted"),
    )
    table = VersionedTable(bars.sparkSession, location, series.schema)
    table.replace(drop_warmup(series))
    counts = {"rows_in": rows_in, "rows_superseded": superseded, **observation.get}
    counts_match = rows_in == superseded + sum(observation.get.values())
    return table.read().agg(
        *[
            F.lit(count).cast(schemas.COUNT).alias(name)
            for name, count in counts.items()
        ],
        F.count("*").alias("rows_verified"),
        ((F.count("*") == counts["rows_inserted"]) & F.lit(counts_match)).alias(
            "matches"
        ),
    )


def _estimate_full_months_from_csv(raw_df: DataFrame, path: str) -> list[str]:
    spark = raw_df.sparkSession
    size_bytes = Folder(spark, published(spark, path)).size()
    if size_bytes < LARGE_CSV_BYTES:
        return []
    num_tasks = raw_df.rdd.getNumPartitions()
    if size_bytes > num_tasks * MAX_TASK_BYTES:
        return []
    num_buckets = max(1, len(raw_df.inputFiles()) // SAMPLED_FILES)
    is_sampled = (
        F.pmod(
            F.hash(raw_df.metadataColumn("_metadata")["file_path"]), F.lit(num_buckets)
        )
        == 0
    )
    sample = cast_fields(raw_df.filter(is_sampled), schemas.PRICES)
    return (
        find_large_months(sample, num_tasks, 1 / num_buckets)
        if "date" in sample.columns
        else []
    )


def _stage_prices(
    run: Run, features: DataFrame, in_place: Sequence[str]
) -> tuple[DataFrame, int]:
    quality.require_columns(features, schemas.REQUIRED_FEATURE_COLUMNS)
    rows_written = run.warehouse.write(
        run.run_id, PRICES, conform_fact(features, run.run_ts), in_place
    )
    prices = run.warehouse.read(run.run_id, PRICES)
    run.tickers = prices.select("ticker").distinct()
    duplicate_count = quality.count_duplicate_bars(prices)
    checks = [
        *quality.price_constraints(duplicate_count),
        _row_count_check(rows_written),
        *quality.label_count_metrics("signal", SIGNALS),
        *quality.label_count_metrics("rsi_zone", RSI_ZONES),
    ]
    findings = quality.validate_features(prices, *checks, repeats=duplicate_count)
    run.report["counts"] = quality.enforce_checks(findings)
    return prices, rows_written


def _stage_metadata(run: Run, metadata: DataFrame, price_count: int) -> int:
    rows_written = run.warehouse.write(run.run_id, METADATA, metadata)
    staged_df = run.warehouse.read(run.run_id, METADATA)
    checks = [
        quality.unique_tickers_check(),
        _row_count_check(rows_written),
        Check(
            "prices_missing_from_metadata",
            FATAL,
            F.abs(price_count - F.sum("total_records")),
        ),
    ]
    quality.enforce_checks(quality.run_checks(staged_df, checks))
    run.tickers = staged_df.select("ticker")

    coverage = Observation()
    date_range = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    row_counts = staged_df.observe(coverage, *date_range).select(
        "ticker", F.col("total_records").alias("n_rows")
    )
    short_series = row_counts.filter(F.col("n_rows") < quality.MIN_SERIES_ROWS)
    run.report[SHORT_SERIES] = save_findings(short_series, run.findings, SHORT_SERIES)
    run.report |= {
        "tickers": rows_written,
        **{name: str(day) for name, day in coverage.get.items()},
    }
    return rows_written


def _row_count_check(rows_written: int) -> Check:
    return Check("rows_not_read_back", FATAL, F.abs(rows_written - F.count("*")))
