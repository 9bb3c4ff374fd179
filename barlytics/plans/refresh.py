"""Daily refresh job: extract, transform and load in a single audited run.

The vendor restates history, and the one-year window rolls forward daily, shifting the baseline of
every cumulative return. A refresh therefore recomputes the full window instead of appending a day.
"""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.errors import DataQualityError
from barlytics.operators.ingest import (
    LOOKBACK_DAYS,
    extract_bars,
    build_extraction_status,
)
from barlytics.operators.quality import unique_bars_check
from barlytics.operators.run_reports import build_refresh_report
from barlytics.plans.extract import validate_extraction
from barlytics.plans.load import stage_load
from barlytics.plans.runs import EXTRACT, LOAD, TRANSFORM, Run, audited_run
from barlytics.plans.transform import build_features, enforce_bar_quality
from barlytics.session import cached, checkpoint_to_shared_folder, shuffle_partitions
from barlytics.sources.warehouse import (
    METADATA,
    REFRESH_REPORT,
    Warehouse,
    find_large_months,
)

log = logging.getLogger(__name__)

DAILY_RUN_TIME = time(6, 0)


def refresh_tables(
    warehouse: Warehouse,
    quotes: DataFrame,
    universe: DataFrame,
    as_of: date,
    run_ts: datetime | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> Run:
    """Reload the tables with the year before `as_of`, using quotes fetched by `run_ts`.

    `run_ts` defaults to 06:00 on `as_of`. The first fatal finding aborts the run, is recorded in
    the audit log with its phase, and raises `DataQualityError`. To recover from a failed or killed
    run, call this again. Per-ticker extraction statuses, and all tickers with non-positive closes
    or short series, are saved in the run's `findings` folder. Each tracked ticker's outcome is
    appended to the warehouse's refresh reports even on failure, unless the input could not be read.
    """
    run_ts = run_ts or datetime.combine(as_of, DAILY_RUN_TIME)
    with audited_run(warehouse, run_ts, EXTRACT) as run:
        extracted = extract_bars(quotes, universe, as_of, run_ts, lookback_days)
        # Repartition by ticker once for both the quality checks and the window functions.
        with cached(extracted.repartition("ticker")) as bars:
            duplicate_count = unique_bars_check().violations
            status = checkpoint_to_shared_folder(
                build_extraction_status(universe, bars, duplicate_bars=duplicate_count)
            )
            with _save_report_on_exit(run, as_of, status):
                validate_extraction(status, run.findings)

                run.phase = TRANSFORM
                enforce_bar_quality(bars, run.findings, unique_bars_check())
                features = build_features(bars, run_ts)

                run.phase = LOAD
                in_place = find_large_months(bars, shuffle_partitions(warehouse.spark))
                stage_load(run, features, universe, in_place=in_place)
    return run


def try_refresh(
    warehouse: Warehouse, quotes: DataFrame, universe: DataFrame, as_of: date
) -> None:
    """Run one daily refresh. Data quality errors are audited and logged, but not raised."""
    try:
        refresh_tables(warehouse, quotes, universe, as_of)
    except DataQualityError as error:
        log.error("The refresh for %s failed. %s", as_of, error)


def refresh_days(
    warehouse: Warehouse, quotes: DataFrame, universe: DataFrame, days: Iterable[date]
) -> DataFrame:
    """Backfill several days in order, each using only the quotes fetched by its run time.

    A data quality failure does not block later days. Returns each run with its post-run table stats.
    """
    run_stats = []
    for as_of in sorted(days):
        try_refresh(warehouse, quotes, universe, as_of)
        table_stats = warehouse.published().prices.agg(
            F.lit(warehouse.status.last()["run_id"])
            .cast(schemas.COUNT)
            .alias("run_id"),
            F.count("*").alias("fact_rows"),
            F.count_distinct("ticker").alias("n_tickers"),
            F.max("date").alias("last_date"),
        )
        run_stats.append(table_stats)
    if not run_stats:
        raise ValueError("There is no day to refresh.")
    runs = warehouse.audit_log().select(
        "run_id", "run_timestamp", "status", "rows_loaded"
    )
    return runs.join(reduce(DataFrame.unionByName, run_stats), "run_id").orderBy(
        "run_id"
    )


@contextmanager
def _save_report_on_exit(run: Run, as_of: date, status: DataFrame) -> Iterator[None]:
    """Save the refresh report when the block exits, on success or failure."""

    def save(outcome: str, metadata: DataFrame | None = None) -> None:
        report = build_refresh_report(as_of, status, metadata)
        run.warehouse.save_report(REFRESH_REPORT, run.run_id, outcome, report)

    try:
        yield
        save(schemas.SUCCESS, run.warehouse.read(run.run_id, METADATA))
    except Exception:
        save(schemas.FAILED)
        raise
