"""Readers for the five Parquet input tables, stored in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlytics import schemas


@dataclass(frozen=True)
class InputTables:
    """Input tables, each stored under `folder` as a `<table>.parquet` file or folder."""

    spark: SparkSession
    folder: str

    def universe(self) -> DataFrame:
        """Read the tracked tickers, one row per ticker."""
        return self._read("ticker_universe", schemas.UNIVERSE)

    def quotes(self) -> DataFrame:
        """Read the raw vendor quotes."""
        return self._read("vendor_quotes", schemas.QUOTES)

    def bars(self) -> DataFrame:
        """Read the bar archive, including duplicates and superseded versions."""
        return self._read("daily_bars", schemas.BARS)

    def bars_as_stored(self) -> DataFrame:
        """Read only the bar columns present in the files, so validation can detect missing ones."""
        stored_columns = self.spark.read.parquet(self._path("daily_bars")).columns
        return self._read(
            "daily_bars", schemas.select_fields(schemas.BARS, stored_columns)
        )

    def bar_files(self) -> DataFrame:
        """Read the landed CSV files, one row per file."""
        return self._read("bar_files", schemas.BAR_FILES)

    def audit_log(self) -> DataFrame:
        """Read the audit log of previous loads."""
        return self._read("etl_audit_log", schemas.AUDIT_LOG)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
