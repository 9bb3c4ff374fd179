"""Streaming jobs for vendor quotes, handling late, duplicate, partial and out-of-order data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlytics import schemas
from barlytics.functions.dates import hour_start
from barlytics.functions.parsing import nan_to_null
from barlytics.functions.windows import lead_value
from barlytics.operators import indicators, ingest
from barlytics.operators.dimensions import attach_profile
from barlytics.operators.scaling import broadcast_if_small
from barlytics.operators.series import keep_latest_per_key
from barlytics.schemas import BAR_KEY, BOOLEAN, COUNT, DATE, NUMBER, TIMESTAMP, TEXT
from barlytics.session import checkpoint_to_shared_folder
from barlytics.sources.versioned import VersionedTable, partition_by_week
from barlytics.streaming.landing import LandingJob

_CLEAN_QUOTES_SCHEMA = schemas.schema(schemas.BAR_HISTORY, date_text=TEXT)


@dataclass(eq=False)
class LatestExtractsJob(LandingJob):
    """Maintains cleaned bars from each tracked ticker's latest extract, discarding older extracts.

    Quotes without a valid date are stored but filtered out on read: an extract containing only such
    quotes must still prevent an older, late-arriving extract from becoming current.
    """

    input_schema = schemas.QUOTES

    universe: DataFrame

    def __post_init__(self) -> None:
        self.bars = self._table("bars", _CLEAN_QUOTES_SCHEMA, self._newest)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.bars.merge(ingest.clean_quotes(batch), batch_id)

    def read(self) -> DataFrame:
        dated_bars = self.bars.read().dropna(subset="date")
        return ingest.join_company_names(dated_bars, self.universe).select(
            *schemas.BARS.names
        )

    def _newest(self, quotes: DataFrame) -> DataFrame:
        return ingest.deduplicate_quotes(
            ingest.get_latest_extracts(quotes, self.universe)
        )


@dataclass(eq=False)
class UpsertBarsJob(LandingJob):
    """Upserts the latest version of each bar and tracks its earliest extraction timestamp."""

    input_schema = schemas.QUOTES
    _SCHEMA = schemas.schema(_CLEAN_QUOTES_SCHEMA, first_extracted_at=TIMESTAMP)

    def __post_init__(self) -> None:
        self.bars = self._table("bars", self._SCHEMA, self._newest)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        quotes = ingest.clean_dated_quotes(batch).withColumn(
            "first_extracted_at", F.col("extracted_at")
        )
        self.bars.merge(quotes, batch_id)

    def read(self) -> DataFrame:
        return self.bars.read().drop("date_text")

    @staticmethod
    def _newest(quotes: DataFrame) -> DataFrame:
        merged = quotes.groupBy(*BAR_KEY).agg(
            F.max(F.struct(*ingest.QUOTE_VERSION, *schemas.BAR_VALUES.names)).alias(
                "newest"
            ),
            F.min("first_extracted_at").alias("first_extracted_at"),
        )
        return merged.select(*BAR_KEY, "newest.*", "first_extracted_at")


@dataclass(eq=False)
class LatestSignalsJob(LandingJob):
    """Maintains each ticker's current close, moving averages and trend signal.

    State is limited to the last 21 closes of the ticker's latest extract. Later batches from that
    extract can update or evict these closes, but never restore an evicted date.
    """

    input_schema = schemas.QUOTES
    _WINDOWS = (7, 21)
    _SIGNALS = schemas.schema(
        ticker=TEXT,
        extracted_at=TIMESTAMP,
        date=DATE,
        close=NUMBER,
        ma_7=NUMBER,
        ma_21=NUMBER,
        signal=TEXT,
    )
    _SCHEMA = schemas.schema(
        _SIGNALS, date_text=TEXT, is_latest=BOOLEAN, batch_id=COUNT
    )

    def __post_init__(self) -> None:
        self.signals = self._table("signals", self._SCHEMA, self._last_update)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        closes = ingest.clean_quotes(batch).select(
            *BAR_KEY, *ingest.QUOTE_VERSION, "close"
        )
        state = self.signals.read(broadcast_if_small(batch.select("ticker").distinct()))
        updated_state = self._advance(state, closes).withColumn(
            "batch_id", F.lit(batch_id)
        )
        self.signals.merge(updated_state, batch_id)

    def read(self) -> DataFrame:
        latest = self.signals.read().filter("is_latest").dropna(subset="date")
        return latest.select(*self._SIGNALS.names)

    @staticmethod
    def _last_update(df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy("ticker").orderBy(F.desc("batch_id"))
        )
        return df.withColumn("age", batch_rank).filter(F.col("age") == 1)

    def _advance(self, state: DataFrame, closes: DataFrame) -> DataFrame:
        extracts = ingest.get_latest_extracts(
            state.select(*closes.columns).unionByName(closes)
        )
        # Deduplicate undated quotes to one row with a null close, retaining the extract timestamp.
        daily_closes = keep_latest_per_key(extracts, BAR_KEY, ["date_text"]).withColumn(
            "close", F.when(F.col("date").isNotNull(), F.col("close"))
        )
        date_rank = F.row_number().over(
            Window.partitionBy("ticker").orderBy(F.desc("date"))
        )
        recent = daily_closes.withColumn("age", date_rank).filter(
            F.col("age") <= max(self._WINDOWS)
        )
        signals = indicators.add_trend_signal(
            indicators.add_moving_averages(recent, self._WINDOWS)
        )
        return signals.withColumn("is_latest", lead_value("date").isNull())


@dataclass(eq=False)
class FeedHealthJob(LandingJob):
    """Maintains quote, extract and defect counts per exchange and extraction hour.

    Counts are aggregated per extract first, so the extract count stays exact when an extract spans
    multiple batches. Each batch overwrites only the weekly partitions it has quotes for.
    """

    input_schema = schemas.QUOTES
    _DEFECTS = schemas.schema(
        missing_closes=COUNT, nonpositive_closes=COUNT, bad_dates=COUNT
    )
    _EXTRACT = schemas.schema(hour_start=TIMESTAMP, ticker=TEXT, extracted_at=TIMESTAMP)
    _COUNTS = schemas.schema(_DEFECTS, n_rows=COUNT)
    _VOLUMES = schemas.schema(
        hour_start=TIMESTAMP, exchange=TEXT, n_rows=COUNT, n_extracts=COUNT
    )

    universe: DataFrame

    def __post_init__(self) -> None:
        self.extracts = self._weekly(
            "extracts", schemas.schema(self._EXTRACT, self._COUNTS)
        )
        self.hours = self._weekly("hours", schemas.schema(self._VOLUMES, self._DEFECTS))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        close = nan_to_null(F.col("close"))
        counts = (
            ingest.to_trade_date(batch)
            .groupBy("ticker", "extracted_at")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(close.isNull()).alias("missing_closes"),
                F.count_if(close <= 0).alias("nonpositive_closes"),
                F.count_if(F.col("date").isNull()).alias("bad_dates"),
            )
        )
        counts = checkpoint_to_shared_folder(
            counts.withColumn("hour_start", hour_start("extracted_at"))
        )
        self.extracts.merge(counts, self._add_up, batch_id)
        # Recompute rather than increment, so a batch that fails between the writes is safe to retry.
        partitions = self.extracts.partitions_of(counts)
        self.hours.replace(self._by_hour(self.extracts.read(partitions)), partitions)

    def read(self) -> DataFrame:
        return self.hours.read()

    def _weekly(self, name: str, schema: StructType) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.location}/{name}",
            schema,
            partition_by_week("hour_start"),
        )

    def _add_up(self, existing_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in self._COUNTS.names]
        return (
            existing_counts.unionByName(new_counts)
            .groupBy(*self._EXTRACT.names)
            .agg(*sum_exprs)
        )

    def _by_hour(self, extracts: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in self._COUNTS.names]
        grouped = attach_profile(extracts, self.universe).groupBy(
            "hour_start", "exchange"
        )
        return grouped.agg(F.count("*").alias("n_extracts"), *sum_exprs)
