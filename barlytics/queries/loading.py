"""Queries that load, refresh and look up rows in the price and metadata tables."""

from contextlib import suppress
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.errors import DataQualityError
from barlytics.functions.formulas import BUY, OVERBOUGHT
from barlytics.operators import dimensions, lookups, quality
from barlytics.plans.drill import run_recovery_drill
from barlytics.plans.load import reload_table, run_load
from barlytics.plans.refresh import refresh_days, try_refresh
from barlytics.plans.transform import run_transform
from barlytics.queries.common import (
    AS_OF,
    RUN_TS,
    build_features_for_load,
    create_loaded_warehouse,
    create_warehouse,
    build_returns,
    universe,
)
from barlytics.session import new_scratch_path
from barlytics.sources.inputs import InputTables
from barlytics.sources.versioned import VersionedTable
from barlytics.sources.warehouse import LOAD_REPORT, METADATA, PRICES, REFRESH_REPORT

# Example filters for each common lookup pattern.
LOOKUPS = {
    "ticker": {"tickers": ["ZORVAQ"]},
    "date": {"start": date(2024, 8, 15), "end": date(2024, 8, 15)},
    "period": {
        "tickers": ["ZORVAQ"],
        "start": date(2024, 3, 1),
        "end": date(2024, 5, 31),
    },
    "screen": {"signal": BUY, "zone": OVERBOUGHT, "country": "Valdoria"},
}

# Run dates backfilled by `scheduled_refreshes`.
REFRESH_DAYS = (date(2024, 9, 25), date(2024, 9, 26), date(2024, 9, 27))

# Run dates included in `refresh_report`.
REPORTED_DAYS = (date(2024, 9, 26), AS_OF)


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature CSV twice, with run timestamps an hour apart, and return the price table."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "processed")
    feature_csv = run_transform(
        inputs.bars(), inputs.universe(), output_path, RUN_TS, compress=True
    )
    warehouse = create_warehouse(spark, inputs.audit_log())
    for run_ts in (RUN_TS, RUN_TS + timedelta(hours=1)):
        run_load(warehouse, feature_csv.path, inputs.universe(), run_ts)
    return warehouse.published().prices.drop("month")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature CSV and return the load report, which is empty if a quality check fails."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "processed")
    feature_csv_path = run_transform(
        inputs.bars(), inputs.universe(), output_path, RUN_TS
    ).path
    warehouse = create_warehouse(spark, inputs.audit_log())
    with suppress(DataQualityError):
        run_load(warehouse, feature_csv_path, inputs.universe(), RUN_TS)
    return warehouse.reports(LOAD_REPORT).drop("run_status")


def load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ticker dimension from the archive's fact rows, write it and read it back."""
    table = VersionedTable(spark, new_scratch_path(spark, METADATA), schemas.METADATA)
    metadata = dimensions.build_metadata(
        build_returns(spark, data_dir), universe(spark, data_dir), RUN_TS
    )
    reload_table(metadata, table, [quality.unique_tickers_check()])
    return table.read()


def conform_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the archive's features to the price table schema, as a dry run of the load."""
    return dimensions.conform_fact(build_features_for_load(spark, data_dir), RUN_TS)


def metadata_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive and list the tickers in the metadata table as a post-load check."""
    return dimensions.metadata_listing(
        create_loaded_warehouse(spark, data_dir).published().metadata
    )


def join_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive and join prices with ticker metadata into one denormalized table."""
    snapshot = create_loaded_warehouse(spark, data_dir).published()
    return dimensions.join_metadata(snapshot.prices.drop("month"), snapshot.metadata)


def append_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive and return the full audit log with this run appended."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(spark, inputs.audit_log())
    run_load(
        warehouse, build_features_for_load(spark, data_dir), inputs.universe(), RUN_TS
    )
    return warehouse.audit_log()


def slice_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price table once, as a load would, and union the results of all `LOOKUPS`."""
    warehouse, run_id = create_warehouse(spark), 1
    warehouse.write(run_id, PRICES, conform_fact(spark, data_dir))
    prices = warehouse.read(run_id, PRICES)
    profiles = universe(spark, data_dir)
    results = [
        lookups.filter_prices(prices, profiles, **filters).withColumn(
            "lookup", F.lit(name)
        )
        for name, filters in LOOKUPS.items()
    ]
    value_columns = (
        "close",
        "daily_return_pct",
        "ma_50",
        "rsi_14",
        "rsi_zone",
        "signal",
    )
    return reduce(DataFrame.unionByName, results).select(
        "lookup", *schemas.BAR_KEY, *value_columns
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return the price table, which is empty if the run fails."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(spark, inputs.audit_log())
    try_refresh(warehouse, inputs.quotes(), inputs.universe(), AS_OF)
    return warehouse.published().prices.drop("month")


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh for two dates and return each tracked ticker's status per run."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(spark)
    for as_of in REPORTED_DAYS:
        try_refresh(warehouse, inputs.quotes(), inputs.universe(), as_of)
    key_columns = ("as_of", "ticker")
    value_columns = [
        name for name in schemas.REFRESH_REPORT.names if name not in key_columns
    ]
    return warehouse.reports(REFRESH_REPORT).select(
        *key_columns, "run_status", *value_columns
    )


def scheduled_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh for three dates in order and return the history of those runs."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(spark, inputs.audit_log())
    return refresh_days(warehouse, inputs.quotes(), inputs.universe(), REFRESH_DAYS)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published state before and after a refresh crashes mid-load, and after restart."""
    inputs = InputTables(spark, data_dir)
    warehouse_path = new_scratch_path(spark, "warehouse")
    return run_recovery_drill(inputs.quotes(), inputs.universe(), warehouse_path, AS_OF)
