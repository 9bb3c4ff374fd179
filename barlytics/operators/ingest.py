"""Transform raw vendor quotes into clean bars.

An *extract* is a single vendor response: the quotes that share a ticker and an `extracted_at`.
Each is readjusted for dividends and splits, so prices from different extracts must not be mixed.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlytics import schemas
from barlytics.functions.dates import timestamp_ntz_literal
from barlytics.functions.parsing import nan_to_null, parse_date
from barlytics.functions.rounding import round_even
from barlytics.operators.scaling import broadcast_if_small

LOOKBACK_DAYS = 365

# Version ordering for cleaned quotes with the same ticker and date: the highest is the latest.
QUOTE_VERSION = ("extracted_at", "date_text")

_CORPORATE_ACTIONS = ("dividends", "stock_splits")
_NULLABLE_VALUES = (*schemas.PRICE_COLUMNS, *_CORPORATE_ACTIONS)


def normalize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lowercase column names, replace spaces with `_`, and select the `columns` that exist.

    If several columns normalize to the same name, the first is used.
    """
    names = [_normalize_name(name) for name in df.columns]
    by_position = df.toDF(*[f"_{position}" for position in range(len(names))])
    return by_position.select(
        *[
            F.col(f"_{names.index(name)}").alias(name)
            for name in columns
            if name in names
        ]
    )


def find_unknown_columns(df: DataFrame, known_columns: Sequence[str]) -> list[str]:
    """Return the columns whose normalized names are not in `known_columns`."""
    return [name for name in df.columns if _normalize_name(name) not in known_columns]


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a null column for each field of `schema` that is missing from `df`."""
    missing_fields = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def trade_date_text() -> Column:
    """Extract the exchange-local date prefix of a quote's date string, without validating it."""
    return F.substring("date", 1, len("yyyy-MM-dd"))


def to_trade_date(quotes: DataFrame) -> DataFrame:
    """Parse `date` as the exchange-local date (null if invalid); keep the original as `date_text`.

    The UTC offset is ignored on purpose: midnight at +05:30 is the previous day in a UTC session.
    """
    return quotes.withColumns(
        {"date": parse_date(trade_date_text()), "date_text": F.col("date")}
    )


def round_prices(df: DataFrame, decimals: int = 4) -> DataFrame:
    """Round open, high, low and close using half-even rounding. NaN becomes null."""
    return df.withColumns(
        {
            name: round_even(nan_to_null(F.col(name)), decimals)
            for name in schemas.PRICE_COLUMNS
        }
    )


def fill_volume(df: DataFrame) -> DataFrame:
    """Truncate `volume` to an integer and fill missing values with 0."""
    integer_volume = nan_to_null(F.col("volume")).try_cast(schemas.COUNT)
    return df.withColumn("volume", F.coalesce(integer_volume, F.lit(0)))


def clean_values(quotes: DataFrame) -> DataFrame:
    """Round prices, fill missing volume, and replace NaN with null in dividends and splits."""
    corporate_actions = {name: nan_to_null(F.col(name)) for name in _CORPORATE_ACTIONS}
    return fill_volume(round_prices(quotes)).withColumns(corporate_actions)


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Parse trade dates and clean values, keeping quotes with an invalid date."""
    return clean_values(to_trade_date(quotes))


def clean_dated_quotes(quotes: DataFrame) -> DataFrame:
    """Clean the quotes and drop those without a valid date."""
    return clean_quotes(quotes).filter(F.col("date").isNotNull())


def add_run_timestamp(df: DataFrame, column: str, run_ts: datetime) -> DataFrame:
    """Set `column` to the run timestamp, which is passed in to keep runs reproducible."""
    return df.withColumn(column, timestamp_ntz_literal(run_ts))


def join_company_names(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Join company names and drop untracked tickers. `ticker` and `company_name` come first."""
    other_columns = [
        name for name in df.columns if name not in ("ticker", "company_name")
    ]
    joined = df.drop("company_name").join(
        universe.select("ticker", "company_name"), "ticker"
    )
    return joined.select("ticker", "company_name", *other_columns)


def get_latest_extracts(
    quotes: DataFrame, universe: DataFrame | None = None
) -> DataFrame:
    """Return each ticker's latest extract, including duplicates, limited to `universe` if given.

    Uses an aggregate and a semi join to avoid skew: a window partitioned by ticker would put all
    extracts of a continuously polled ticker into one task.
    """
    latest_keys = quotes.groupBy("ticker").agg(
        F.max("extracted_at").alias("extracted_at")
    )
    if universe is not None:
        latest_keys = latest_keys.join(universe.select("ticker"), "ticker")
    return quotes.join(
        broadcast_if_small(latest_keys), ["ticker", "extracted_at"], "left_semi"
    )


def deduplicate_quotes(extracts: DataFrame) -> DataFrame:
    """Remove exact duplicate quotes. Expects one extract per ticker.

    `extracted_at` is excluded from the grouping key to force a new shuffle. Otherwise Spark would
    reuse the partitioning of `get_latest_extracts` and not split skewed partitions in that join.
    """
    group_columns = [name for name in extracts.columns if name != "extracted_at"]
    return extracts.groupBy(*group_columns).agg(
        F.max("extracted_at").alias("extracted_at")
    )


def extract_window(
    quotes: DataFrame,
    universe: DataFrame,
    as_of: date,
    run_ts: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each tracked ticker's latest extract at `run_ts`, for the lookback before `as_of`."""
    start_date = as_of - timedelta(days=lookback_days)
    # Valid date strings sort chronologically, and a string filter is pushed down to Parquet.
    in_window = (F.col("date") >= start_date.isoformat()) & (
        F.col("date") < as_of.isoformat()
    )
    fetched = quotes.filter(F.col("extracted_at") <= timestamp_ntz_literal(run_ts))
    parsed = to_trade_date(
        deduplicate_quotes(get_latest_extracts(fetched, universe).filter(in_window))
    )
    return parsed.filter(F.col("date").isNotNull()).select(*quotes.columns)


def extract_bars(
    quotes: DataFrame,
    universe: DataFrame,
    as_of: date,
    run_ts: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build clean bars from the quotes fetched at or before `run_ts`.

    Suspect rows, such as null closes or conflicting quotes for a date, are left to quality checks.
    """
    bars = clean_values(extract_window(quotes, universe, as_of, run_ts, lookback_days))
    return add_run_timestamp(
        join_company_names(bars, universe), "extracted_at", run_ts
    ).select(*schemas.BARS.names)


def build_extraction_status(
    universe: DataFrame, bars: DataFrame, **extra_counts: Column
) -> DataFrame:
    """Return the extraction status, row count, date range and defect counts per tracked ticker.

    `extra_counts` are additional per-ticker aggregates, set to 0 for tickers with no bars.
    """
    null_cells = sum(
        F.col(name).isNull().cast(schemas.COUNT) for name in _NULLABLE_VALUES
    )
    ticker_stats = bars.groupBy("ticker").agg(
        F.lit(schemas.SUCCESS).alias("status"),
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(null_cells).alias("null_cells"),
        F.count_if(F.col("close") <= 0).alias("nonpositive_closes"),
        *[count.alias(name) for name, count in extra_counts.items()],
    )
    zero_counts = dict.fromkeys(
        ("n_rows", "null_cells", "nonpositive_closes", *extra_counts), 0
    )
    defaults = {"status": schemas.FAILED, **zero_counts}
    return (
        universe.select("ticker").join(ticker_stats, "ticker", "left").fillna(defaults)
    )


def union_bars(*feeds: DataFrame) -> DataFrame:
    """Union the feeds by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )


def _normalize_name(name: str) -> str:
    return name.lower().replace(" ", "_")
