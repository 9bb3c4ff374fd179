"""Schema definitions for all input and output tables.

Timestamps use TIMESTAMP_NTZ (no time zone), so results do not depend on the session time zone.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
COUNT = LongType()
FLAG = IntegerType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(base_schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the fields in `names`, preserving the order of `base_schema`."""
    selected_names = set(names)
    return StructType([field for field in base_schema if field.name in selected_names])


BAR_KEY = ("ticker", "date")
PRICE_COLUMNS = ("open", "high", "low", "close")
PROFILE_COLUMNS = ("exchange", "country", "sector")

# Columns required in input files for the transform and load steps, respectively.
REQUIRED_BAR_COLUMNS = ("ticker", "company_name", "date", *PRICE_COLUMNS, "volume")
REQUIRED_FEATURE_COLUMNS = (
    *REQUIRED_BAR_COLUMNS,
    "daily_return_pct",
    "ma_7",
    "ma_21",
    "ma_50",
    "rsi_14",
    "signal",
)

UNIVERSE = schema(
    ticker=TEXT, company_name=TEXT, exchange=TEXT, country=TEXT, sector=TEXT
)

QUOTES = schema(
    ticker=TEXT,
    date=TEXT,
    open=NUMBER,
    high=NUMBER,
    low=NUMBER,
    close=NUMBER,
    volume=NUMBER,
    dividends=NUMBER,
    stock_splits=NUMBER,
    extracted_at=TIMESTAMP,
)

BAR_FILES = schema(file_id=COUNT, file_name=TEXT, landed_at=TIMESTAMP, content=TEXT)

BAR_IDENTITY = schema(ticker=TEXT, company_name=TEXT, date=DATE)

BAR_VALUES = schema(
    open=NUMBER,
    high=NUMBER,
    low=NUMBER,
    close=NUMBER,
    volume=COUNT,
    dividends=NUMBER,
    stock_splits=NUMBER,
)

BARS = schema(BAR_IDENTITY, BAR_VALUES, extracted_at=TIMESTAMP)

BAR_HISTORY = schema(select_fields(BARS, BAR_KEY), BAR_VALUES, extracted_at=TIMESTAMP)

READJUSTED_HISTORY = schema(
    schema(select_fields(BARS, BAR_KEY), source=TEXT),
    select_fields(BARS, (*PRICE_COLUMNS, "volume")),
    price_factor=NUMBER,
    volume_factor=NUMBER,
)

INDICATORS = schema(
    daily_return_pct=NUMBER,
    ma_7=NUMBER,
    ma_21=NUMBER,
    ma_50=NUMBER,
    volatility_21=NUMBER,
    rsi_14=NUMBER,
    price_range=NUMBER,
    price_range_pct=NUMBER,
    volume_change_pct=NUMBER,
    cumulative_return_pct=NUMBER,
    above_ma50=FLAG,
    rsi_zone=TEXT,
    signal=TEXT,
)

FEATURES = schema(
    BARS, INDICATORS, transformed_at=TIMESTAMP, country=TEXT, exchange=TEXT
)

PRICES = schema(
    BAR_IDENTITY, BAR_VALUES, INDICATORS, transformed_at=TIMESTAMP, loaded_at=TIMESTAMP
)

METADATA = schema(
    UNIVERSE,
    first_date=DATE,
    last_date=DATE,
    total_records=COUNT,
    avg_close=NUMBER,
    avg_volume=NUMBER,
    loaded_at=TIMESTAMP,
)

AUDIT_LOG = schema(
    run_id=COUNT,
    phase=TEXT,
    run_timestamp=TIMESTAMP,
    rows_loaded=COUNT,
    tickers=TEXT,
    status=TEXT,
    notes=TEXT,
)

REFRESH_REPORT = schema(
    as_of=DATE,
    ticker=TEXT,
    extract_status=TEXT,
    n_bars=COUNT,
    nonpositive_closes=COUNT,
    duplicate_bars=COUNT,
    rows_loaded=COUNT,
    thin=BOOLEAN,
)

LOAD_REPORT = schema(
    section=TEXT, item=TEXT, n_rows=COUNT, first_date=DATE, last_date=DATE
)

# Run status values recorded in the audit log.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
