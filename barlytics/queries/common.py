"""Default run parameters and helpers shared by the query modules."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators import indicators, ingest
from barlytics.operators.series import build_daily_series
from barlytics.plans.load import run_load
from barlytics.plans.transform import build_features
from barlytics.session import new_scratch_path
from barlytics.sources.inputs import InputTables
from barlytics.sources.warehouse import Warehouse

AS_OF = date(2024, 10, 1)
RUN_TS = datetime(2024, 10, 1, 6)


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the universe of tracked tickers."""
    return InputTables(spark, data_dir).universe()


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive, deduplicated to the latest row per ticker and date."""
    return build_daily_series(InputTables(spark, data_dir).bars())


def build_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows with daily returns from the archive."""
    return indicators.drop_warmup(
        indicators.add_daily_return(read_series(spark, data_dir))
    )


def build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows with all indicators from the archive."""
    return indicators.drop_warmup(indicators.enrich_bars(read_series(spark, data_dir)))


def build_latest_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest fact row per ticker, with all indicators, from the archive."""
    return indicators.compute_latest_features(read_series(spark, data_dir))


def build_features_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build load-ready fact rows from the archive, with all indicators and the run timestamp."""
    return build_features(read_series(spark, data_dir), RUN_TS)


def extract_default_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bars from the vendor quotes using the default run parameters."""
    inputs = InputTables(spark, data_dir)
    return ingest.extract_bars(inputs.quotes(), inputs.universe(), AS_OF, RUN_TS)


def create_warehouse(
    spark: SparkSession, audit_history: DataFrame | None = None
) -> Warehouse:
    """Create empty price and metadata tables and an audit log seeded from `audit_history`."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create_tables(audit_history)
    return warehouse


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and load the archive's features into it."""
    warehouse = create_warehouse(spark)
    run_load(
        warehouse,
        build_features_for_load(spark, data_dir),
        universe(spark, data_dir),
        RUN_TS,
    )
    return warehouse
