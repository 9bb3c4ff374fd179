"""Run summaries for the refresh and load jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators.quality import MIN_SERIES_ROWS
from barlytics.sources.warehouse import METADATA, PRICES

# Price table columns by which the load report groups its row counts.
_SECTIONS = ("ticker", "signal", "rsi_zone")


def build_refresh_report(
    as_of: date, status: DataFrame, metadata: DataFrame | None = None
) -> DataFrame:
    """Report each tracked ticker's outcome from its extraction `status` with `duplicate_bars`.

    `metadata` is the table written by the run, or None if the run failed and loaded no rows.
    """
    if metadata is None:
        outcomes = status.withColumn("total_records", F.lit(0))
    else:
        outcomes = status.join(
            metadata.select("ticker", "total_records"), "ticker", "left"
        )
    rows_loaded = F.coalesce("total_records", F.lit(0)).cast(schemas.COUNT)
    return outcomes.select(
        F.lit(as_of).alias("as_of"),
        "ticker",
        F.col("status").alias("extract_status"),
        F.col("n_rows").alias("n_bars"),
        "nonpositive_closes",
        "duplicate_bars",
        rows_loaded.alias("rows_loaded"),
        rows_loaded.between(1, MIN_SERIES_ROWS - 1).alias("thin"),
    )


def load_report(
    prices: DataFrame, metadata: DataFrame, dropped_cols: Sequence[str]
) -> DataFrame:
    """The `dropped` input columns, both tables' sizes, and the rows per ticker, signal and zone.

    Tickers also get their first and last date. The prices are read once, and every task counts its
    own rows first, so a signal that most rows share weighs one row per task.
    """
    items = {"table": F.lit(PRICES), **{name: F.col(name) for name in _SECTIONS}}
    pairs = [
        F.struct(F.lit(key).alias("section"), items[key].alias("item")) for key in items
    ]
    ticker_date = F.when(F.col("section") == "ticker", F.col("date"))
    price_counts = (
        prices.select(F.inline(F.array(*pairs)), "date")
        .filter(F.col("item").isNotNull())
        .groupBy("section", "item")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(ticker_date).alias("first_date"),
            F.max(ticker_date).alias("last_date"),
        )
    )
    metadata_count = metadata.agg(
        F.lit("table").alias("section"),
        F.lit(METADATA).alias("item"),
        F.count("*").alias("n_rows"),
    )
    dropped_names = F.array_distinct(F.lit(list(dropped_cols)).cast("array<string>"))
    dropped_section = prices.sparkSession.range(1, numPartitions=1).select(
        F.lit("dropped_column").alias("section"), F.explode(dropped_names).alias("item")
    )
    return price_counts.unionByName(
        metadata_count, allowMissingColumns=True
    ).unionByName(dropped_section, allowMissingColumns=True)
