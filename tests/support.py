"""Test data builders and result comparison helpers. All tickers and prices are synthetic."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlytics import schemas
from barlytics.sources.csv_files import scan_fields

TABLE_SCHEMAS = {
    "ticker_universe": schemas.UNIVERSE,
    "vendor_quotes": schemas.QUOTES,
    "daily_bars": schemas.BARS,
    "bar_files": schemas.BAR_FILES,
    "etl_audit_log": schemas.AUDIT_LOG,
}

START_DATE = date(2024, 1, 1)
AS_OF = date(2024, 10, 1)
RUN_TS = datetime(2024, 10, 1, 6)
FETCHED_AT = datetime(2024, 9, 1, 5)
CSV_HEADER = "ticker,company_name,date,open,high,low,close,volume"


def day(number: int) -> date:
    return START_DATE + timedelta(days=number)


def hours_after_fetch(hours: float) -> datetime:
    return FETCHED_AT + timedelta(hours=hours)


def make_bar(ticker: str | None, number: int, close: float | None, **values) -> dict:
    defaults = {
        "company_name": f"{ticker} Ltd",
        "volume": 100,
        "extracted_at": FETCHED_AT,
    }
    prices = dict.fromkeys(schemas.PRICE_COLUMNS, close)
    return {"ticker": ticker, "date": day(number), **defaults, **prices, **values}


def make_bars_from_closes(
    ticker: str, values: Iterable[float | None], **overrides
) -> list[dict]:
    return [
        make_bar(ticker, number, close, **overrides)
        for number, close in enumerate(values)
    ]


def make_quote(ticker: str, number: int, close: float | None, **values) -> dict:
    return make_bar(
        ticker, number, close, **{"date": f"{day(number)} 00:00:00+05:30", **values}
    )


def make_listing(ticker: str, **values) -> dict:
    defaults = {"exchange": "NORTHX", "country": "Northland", "sector": "Lending"}
    return {"ticker": ticker, "company_name": f"{ticker} Ltd", **defaults, **values}


def make_upload(
    file_id: int, content: str | None, name: str = "A_raw.csv", hour: int = 0
) -> dict:
    landed_at = hours_after_fetch(hour)
    return {
        "file_id": file_id,
        "file_name": name,
        "landed_at": landed_at,
        "content": content,
    }


def make_audit_row(
    run_id: int, status: str, tickers: str | None = None, **values
) -> dict:
    defaults = {"phase": "load", "run_timestamp": hours_after_fetch(run_id)}
    return {
        "run_id": run_id,
        "status": status,
        "tickers": tickers,
        **defaults,
        **values,
    }


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_bars_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.BARS, rows)


def make_quotes_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.QUOTES, rows)


def make_bar_files_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.BAR_FILES, rows)


def make_universe_df(spark: SparkSession, *entries: str | Mapping) -> DataFrame:
    rows = [
        make_listing(entry) if isinstance(entry, str) else entry for entry in entries
    ]
    return make_df(spark, schemas.UNIVERSE, rows)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ticker and date."""
    return [row[column] for row in df.orderBy(*schemas.BAR_KEY).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    return in_order(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows, key=lambda row: [(v is not None, v != v, v if v == v else 0) for v in row]
    )


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance: float = 0
) -> None:
    """Assert that rows match in order. Floats must match exactly unless a tolerance is given."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(sql))


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def read_findings(spark: SparkSession, folder: object, name: str) -> DataFrame:
    """Read findings as strings from a job output or run directory."""
    return scan_fields(spark, f"{folder}/{name}")


def count_stored_rows(folder: Path) -> int:
    """Count rows in all Parquet part files under `folder`, including non-current versions."""
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
