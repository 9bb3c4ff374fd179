"""Post-load jobs that publish the standard reports and the dashboard data model.

Each job reads a single `Snapshot`, so its tables stay consistent even during a concurrent load.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators import dashboard, reports
from barlytics.operators.series import get_latest_per_ticker
from barlytics.session import checkpoint_to_shared_folder
from barlytics.sources.files import VersionedOutput
from barlytics.sources.warehouse import Snapshot

# Most tables are too small to saturate the cluster, so several are written concurrently.
PARALLEL_WRITES = 6

DatasetBuilders = Mapping[str, Callable[[], DataFrame]]


def standard_reports(snapshot: Snapshot) -> DatasetBuilders:
    """Return the 13 standard report builders by name. Seven share one scan for the latest rows."""
    prices = snapshot.prices
    metadata = snapshot.metadata
    latest = checkpoint_to_shared_folder(get_latest_per_ticker(prices))
    return {
        "portfolio_snapshot": lambda: reports.portfolio_snapshot(latest, metadata),
        "best_performers": lambda: reports.best_performers(latest, metadata),
        "worst_performers": lambda: reports.worst_performers(latest, metadata),
        "current_rsi": lambda: reports.current_rsi(latest, metadata),
        "volatility_ranking": lambda: reports.volatility_ranking(latest, metadata),
        "country_returns": lambda: reports.country_returns(latest, metadata),
        "country_volatility": lambda: reports.country_volatility(latest, metadata),
        "rsi_zone_by_country": lambda: reports.rsi_zone_by_country(prices, metadata),
        "monthly_return_trend": lambda: reports.monthly_return_trend(prices, metadata),
        "signal_counts": lambda: reports.signal_counts(prices, metadata),
        "price_vs_history": lambda: reports.price_vs_history(prices, metadata),
        "top_moves": lambda: reports.top_moves(prices),
        "signal_change_log": lambda: reports.signal_change_log(prices),
    }


def dashboard_datasets(snapshot: Snapshot) -> DatasetBuilders:
    """Return the dataset builders for the three dashboard pages, keyed by `<page>/<dataset>`."""
    prices = snapshot.prices
    metadata = snapshot.metadata
    latest = checkpoint_to_shared_folder(get_latest_per_ticker(prices))
    return {
        "overview/portfolio_kpis": lambda: dashboard.portfolio_kpis(latest),
        "overview/portfolio_snapshot": lambda: reports.portfolio_snapshot(
            latest, metadata
        ),
        "overview/current_rsi": lambda: reports.current_rsi(latest, metadata),
        "overview/feature_summary": lambda: reports.feature_summary(prices),
        "overview/signal_distribution": lambda: reports.signal_distribution(prices),
        "single_stock/tickers": lambda: metadata,
        "single_stock/ticker_kpis": lambda: dashboard.ticker_kpis(prices),
        "single_stock/indicator_series": lambda: dashboard.indicator_series(prices),
        "single_stock/return_histogram": lambda: dashboard.return_histogram(prices),
        "single_stock/current_signal_streak": lambda: reports.current_signal_streak(
            prices
        ),
        "markets/country_returns": lambda: reports.country_returns(latest, metadata),
        "markets/country_volatility": lambda: reports.country_volatility(
            latest, metadata
        ),
        "markets/market_leaders": lambda: dashboard.market_leaders(latest, metadata),
        "markets/sector_insights": lambda: reports.sector_insights(latest, metadata),
        "markets/monthly_return_trend": lambda: reports.monthly_return_trend(
            prices, metadata
        ),
        "markets/rsi_zone_by_country": lambda: reports.rsi_zone_by_country(
            prices, metadata
        ),
        "markets/price_vs_history": lambda: reports.price_vs_history(prices, metadata),
    }


def publish_reports(snapshot: Snapshot, output: str) -> DataFrame:
    """Atomically replace all reports at `output`; return each `report` and its `n_rows`."""
    row_counts = _publish_datasets(
        snapshot.prices.sparkSession, standard_reports(snapshot), output
    )
    return row_counts.withColumnRenamed("name", "report")


def read_published(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a table from the latest complete version at `output`."""
    version_dirs = VersionedOutput(spark, output).folders()
    if not version_dirs:
        raise FileNotFoundError(f"Nothing has been published at {output}")
    return spark.read.parquet(f"{version_dirs[-1]}/{name}")


class Dashboard:
    """The dashboard data model stored under `location`. Its tables are published atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def publish(self, snapshot: Snapshot) -> DataFrame:
        """Publish a new version; return each `page` and `dataset` with its `n_rows`."""
        row_counts = _publish_datasets(
            self.spark, dashboard_datasets(snapshot), self.location
        )
        parts = F.split("name", "/")
        return row_counts.select(
            parts[0].alias("page"), parts[1].alias("dataset"), "n_rows"
        )

    def read(self, page: str, dataset: str) -> DataFrame:
        """Read a table from the latest complete version."""
        return read_published(self.spark, self.location, f"{page}/{dataset}")


def _publish_datasets(
    spark: SparkSession, builders: DatasetBuilders, output: str
) -> DataFrame:
    """Publish the named datasets as Parquet in one version and return the read-back row counts."""

    def write_dataset(name: str, folder: str) -> DataFrame:
        df, path = builders[name](), f"{folder}/{name}"
        df.write.parquet(path)
        written_df = spark.read.schema(df.schema).parquet(path)
        return written_df.agg(F.lit(name).alias("name"), F.count("*").alias("n_rows"))

    thread_wrapper = inheritable_thread_target(spark)
    with (
        VersionedOutput(spark, output).publishing() as version_dir,
        ThreadPoolExecutor(PARALLEL_WRITES) as pool,
    ):
        futures = [
            pool.submit(thread_wrapper(write_dataset), name, version_dir)
            for name in builders
        ]
        return reduce(DataFrame.unionByName, [future.result() for future in futures])
