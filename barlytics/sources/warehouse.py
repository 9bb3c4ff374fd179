"""The published price and metadata tables, their audit log and the last run's status.

    <location>/loads/<run_id>/stock_prices      partitioned by month; immutable
    <location>/loads/<run_id>/stock_metadata
    <location>/loads/<run_id>/findings          tickers flagged by the run's quality checks
    <location>/loads/<run_id>/thin_months       staged rows for a large load's small partitions
    <location>/reports/<kind>/run_id=<run_id>   per-run reports; retained after the load expires
    <location>/etl_audit_log                    one row appended per run
    <location>/status                           one record appended per state change

The published load is the latest one with a SUCCESS row in the audit log. Appending that row
switches both tables atomically, so output from a failed or killed run is never visible.
Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions.dates import month_label, timestamp_ntz_literal
from barlytics.sources.files import Folder, CommitLog

PRICES = "stock_prices"
METADATA = "stock_metadata"
AUDIT_LOG = "etl_audit_log"

_SCHEMAS = {
    PRICES: schemas.PRICES,
    METADATA: schemas.METADATA,
    AUDIT_LOG: schemas.AUDIT_LOG,
}
_STORAGE_SCHEMAS = {
    **_SCHEMAS,
    PRICES: schemas.schema(schemas.PRICES, month=schemas.TEXT),
}

REFRESH_REPORT, LOAD_REPORT = "refresh", "load"

REPORT_SCHEMAS = {
    REFRESH_REPORT: schemas.REFRESH_REPORT,
    LOAD_REPORT: schemas.LOAD_REPORT,
}
_REPORT_RUN_SCHEMA = schemas.schema(run_id=schemas.COUNT, run_status=schemas.TEXT)

# A ticker has about 20 rows per monthly file. Small pages let ticker lookups skip most other rows.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1024}

# Approximate rows per task that a month needs for each task to write its own file.
MIN_FILE_ROWS = 2_000

_SMALL_MONTHS = "thin_months"

# Placeholder load with two empty tables, published until the first successful run.
_EMPTY_LOAD = "empty"


@dataclass(frozen=True)
class Snapshot:
    """Both tables of one load, which remain readable and unchanged during later loads.

    The last column of `prices` is the partition column `month`, formatted as yyyy-MM.
    """

    run_id: int | None
    prices: DataFrame
    metadata: DataFrame


class Warehouse:
    """The tables under `location`. If `database` is set, its catalog tables are kept in sync."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.database = database
        self._root = Folder(spark, location)
        self._loads = self._root / "loads"
        self._audit = self._root / AUDIT_LOG
        self._reports = self._root / "reports"
        self.status = CommitLog(self._root / "status")

    def create_tables(self, history_df: DataFrame | None = None) -> None:
        """Create any missing tables. A new audit log is seeded from `history_df`."""
        if history_df is not None and not self._audit.names():
            history_df.to(schemas.AUDIT_LOG).write.parquet(
                self._audit.path, mode="append"
            )
        placeholder_folders = [
            self._folder(None, table) for table in (PRICES, METADATA)
        ]
        for folder in (self._audit, *placeholder_folders):
            folder.create()
        self.update_catalog()

    def audit_log(self) -> DataFrame:
        """Read the audit log of all runs."""
        return self.spark.read.schema(schemas.AUDIT_LOG).parquet(self._audit.path)

    def published(self) -> Snapshot:
        """Return a snapshot of the latest successful load."""
        run_id = self._published_run_id()
        return Snapshot(run_id, self.read(run_id, PRICES), self.read(run_id, METADATA))

    def register_views(self) -> Snapshot:
        """Register the published tables and the audit log as temporary views."""
        snapshot = self.published()
        snapshot.prices.createOrReplaceTempView(PRICES)
        snapshot.metadata.createOrReplaceTempView(METADATA)
        self.audit_log().createOrReplaceTempView(AUDIT_LOG)
        return snapshot

    def next_run_id(self) -> int:
        """Return the next run ID, accounting for killed runs that left files but no audit row."""
        max_audited_id = self.audit_log().agg(F.max("run_id")).first()[0]
        return max([max_audited_id or 0, *self._written_run_ids()]) + 1

    def write(
        self, run_id: int, table: str, df: DataFrame, large_months: Sequence[str] = ()
    ) -> int:
        """Write one table for a run without publishing it, and return the row count.

        Prices are partitioned by month for date lookups; large months are split across tasks.
        Files are sorted by ticker, so ticker lookups can skip data using Parquet statistics.

        Months in `large_months` (see `find_large_months`) are written without a shuffle.
        The remaining months are rebalanced to avoid producing many small files.
        """
        folder = self._folder(run_id, table)
        if table != PRICES:
            return _write_sorted(df, folder, ["ticker"])
        if not large_months:
            return _write_repartitioned_by_month(df, folder)
        month = month_label("date")
        partition = F.when(month.isin(list(large_months)), month).otherwise(
            _SMALL_MONTHS
        )
        count = _write_sorted(
            df.withColumn("month", partition), folder, schemas.BAR_KEY, ["month"]
        )
        small_months = folder / f"month={_SMALL_MONTHS}"
        staging = self._folder(run_id, _SMALL_MONTHS)
        if small_months.exists():
            small_months.move_to(staging)
            _write_repartitioned_by_month(
                self.spark.read.parquet(staging.path), folder, "append"
            )
        return count

    def read(self, run_id: int | None, table: str) -> DataFrame:
        """Read one table of a run, whether or not it is published."""
        return self.spark.read.schema(_STORAGE_SCHEMAS[table]).parquet(
            self._folder(run_id, table).path
        )

    def findings_folder(self, run_id: int) -> str:
        """Return the path where a run stores its flagged tickers, whether or not it succeeds."""
        return self._folder(run_id, "findings").path

    def save_report(
        self, kind: str, run_id: int, status: str, report_df: DataFrame
    ) -> None:
        """Save a run's report. It becomes visible once the audit log has the run with `status`."""
        folder = self._reports / f"{kind}/run_id={run_id}/run_status={status}"
        report_df.to(REPORT_SCHEMAS[kind]).write.parquet(folder.path)

    def reports(self, kind: str) -> DataFrame:
        """Read all reports of one kind, with `run_id` and `run_status` as the first columns.

        Killed runs are excluded. Filtering on `run_id` prunes the other runs' partitions.
        """
        folder = self._reports / kind
        schema = schemas.schema(_REPORT_RUN_SCHEMA, REPORT_SCHEMAS[kind])
        if not folder.exists():
            return self.spark.createDataFrame([], schema)
        reports_df = self.spark.read.schema(schema).parquet(folder.path)
        runs_df = self.audit_log().select("run_id", F.col("status").alias("run_status"))
        return reports_df.join(runs_df, _REPORT_RUN_SCHEMA.names, "left_semi").select(
            *schema.names
        )

    def append_audit(
        self,
        run_id: int,
        phase: str,
        run_ts: datetime,
        status: str,
        notes: str,
        rows_loaded: int = 0,
        tickers_df: DataFrame | None = None,
    ) -> None:
        """Append a run to the audit log. `tickers_df` has a row per loaded or attempted ticker."""
        if tickers_df is None:
            tickers_df = self.spark.range(0, numPartitions=1).select(
                F.lit("").alias("ticker")
            )
        audit_df = tickers_df.agg(
            F.lit(run_id).alias("run_id"),
            F.lit(phase).alias("phase"),
            timestamp_ntz_literal(run_ts).alias("run_timestamp"),
            F.lit(rows_loaded).alias("rows_loaded"),
            F.to_json(F.sort_array(F.collect_list("ticker"))).alias("tickers"),
            F.lit(status).alias("status"),
            F.lit(notes).alias("notes"),
        )
        audit_df.to(schemas.AUDIT_LOG).write.parquet(self._audit.path, mode="append")

    def update_catalog(self) -> None:
        """Point the catalog tables at the published load, creating them if needed.

        Tables are updated one at a time. Use `published` for a consistent snapshot when joining.
        """
        if self.database is None:
            return
        run_id = self._published_run_id()
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.database}
        )
        for table, schema in _SCHEMAS.items():
            name = f"{self.database}.{table}"
            folder = self._audit if table == AUDIT_LOG else self._folder(run_id, table)
            if not self.spark.catalog.tableExists(name):
                # Register it as unpartitioned, so a single statement can point it at a new load.
                options = {"recursiveFileLookup": "true"}
                self.spark.catalog.createTable(
                    name, folder.uri, "parquet", schema, **options
                )
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
                {"name": name, "path": folder.uri},
            )

    def superseded_folders(self) -> list[str]:
        """Return the folders of loads older than the published one, for retention cleanup."""
        published_run_id = self._published_run_id()
        return [
            f"{self._loads.path}/{run_id}"
            for run_id in self._written_run_ids()
            if published_run_id is not None and run_id < published_run_id
        ]

    def _folder(self, run_id: int | None, table: str) -> Folder:
        return self._loads / f"{_EMPTY_LOAD if run_id is None else run_id}/{table}"

    def _written_run_ids(self) -> list[int]:
        return sorted(int(name) for name in self._loads.names() if name != _EMPTY_LOAD)

    def _published_run_id(self) -> int | None:
        run_ids = self._written_run_ids()
        if not run_ids:
            return None
        is_successful = F.col("run_id").isin(run_ids) & (
            F.col("status") == schemas.SUCCESS
        )
        return self.audit_log().filter(is_successful).agg(F.max("run_id")).first()[0]


def find_large_months(
    df: DataFrame, num_tasks: int, sample_fraction: float = 1.0
) -> list[str]:
    """Return months large enough for one file per task. `df` is `sample_fraction` of the data."""
    counts_df = df.groupBy(month_label("date").alias("month")).count().dropna()
    large_months_df = counts_df.filter(
        F.col("count") >= MIN_FILE_ROWS * num_tasks * sample_fraction
    )
    return sorted(row.month for row in large_months_df.collect())


def _write_repartitioned_by_month(
    prices: DataFrame, folder: Folder, mode: str = "error"
) -> int:
    rebalanced_df = prices.withColumn("month", month_label("date")).hint(
        "rebalance", "month"
    )
    return _write_sorted(rebalanced_df, folder, schemas.BAR_KEY, ["month"], mode)


def _write_sorted(
    df: DataFrame,
    folder: Folder,
    sort_columns: Sequence[str],
    partition_columns: Sequence[str] = (),
    mode: str = "error",
) -> int:
    metrics = Observation()
    sorted_df = df.sortWithinPartitions(*partition_columns, *sort_columns)
    writer = sorted_df.observe(metrics, F.count("*").alias("rows")).write.options(
        **_PARQUET_PAGE_OPTIONS
    )
    writer.partitionBy(*partition_columns).parquet(
        folder.path, mode, compression="zstd"
    )
    return metrics.get["rows"]
