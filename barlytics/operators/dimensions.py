"""Join ticker attributes and conform data to the price and metadata table schemas.

The ticker universe and metadata grow with the number of tickers, so these joins use no broadcast
hints. Spark broadcasts them automatically while their files are small, and otherwise reuses the
existing partitioning by ticker.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions.parsing import parse_count
from barlytics.functions.rounding import mean_half_even, round_even
from barlytics.operators.ingest import add_missing_columns, add_run_timestamp

UNKNOWN = "Unknown"


def attach_market(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Add `country` and `exchange`, which are null for tickers not in `universe`."""
    return df.join(universe.select("ticker", "country", "exchange"), "ticker", "left")


def attach_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `exchange`, `country` and `sector`, defaulting to 'Unknown' if null or unmatched.

    `profiles` must have one row per ticker: either the ticker universe or the metadata table.
    """
    joined = df.join(
        profiles.select("ticker", *schemas.PROFILE_COLUMNS), "ticker", "left"
    )
    return joined.fillna(UNKNOWN, list(schemas.PROFILE_COLUMNS))


def join_metadata(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join prices to ticker metadata, taking the current company name from the metadata."""
    return prices.drop("company_name", "loaded_at").join(metadata, "ticker")


def conform_fact(features: DataFrame, run_ts: datetime) -> DataFrame:
    """Conform features to the price schema: drop extra columns and add missing ones as null."""
    fact = add_run_timestamp(
        add_missing_columns(features, schemas.PRICES), "loaded_at", run_ts
    )
    if fact.schema["above_ma50"].dataType == schemas.TEXT:
        # Tools without a nullable integer type write the flag as '1.0'.
        fact = fact.withColumn("above_ma50", parse_count(F.col("above_ma50")))
    return fact.select(
        [F.col(field.name).try_cast(field.dataType) for field in schemas.PRICES]
    )


def build_metadata(
    prices: DataFrame, universe: DataFrame, run_ts: datetime
) -> DataFrame:
    """Build one row per ticker with its latest name, profile, date range and summary statistics."""
    summary = prices.groupBy("ticker").agg(
        F.max_by("company_name", "date").alias("company_name"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("close").alias("total_records"),
        mean_half_even("close", 4).alias("avg_close"),
        round_even(F.avg("volume"), 0).alias("avg_volume"),
    )
    with_profile = attach_profile(summary, universe)
    return add_run_timestamp(with_profile, "loaded_at", run_ts).select(
        *schemas.METADATA.names
    )


def metadata_listing(metadata: DataFrame) -> DataFrame:
    """Select each ticker's profile and record count from the metadata table."""
    return metadata.select("ticker", *schemas.PROFILE_COLUMNS, "total_records")
