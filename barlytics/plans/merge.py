"""Incremental jobs that merge late-arriving and corrected data into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions.rounding import exact_sum
from barlytics.operators.indicators import drop_warmup, enrich_bars
from barlytics.operators.ingest import QUOTE_VERSION, clean_dated_quotes
from barlytics.operators.scaling import broadcast_if_small
from barlytics.operators.series import (
    BAR_VERSION,
    build_daily_series,
    drop_superseded,
    keep_latest_per_key,
    deduplicate_skewed_tickers,
)
from barlytics.schemas import BAR_KEY
from barlytics.session import materialize_as_parquet
from barlytics.sources.csv_files import file_key, read_by_ticker, write_by_ticker
from barlytics.sources.layered import LayeredTable
from barlytics.sources.versioned import VersionedTable, partition_by_year

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"

# Change detection columns: a stored row counts as updated if any of these differ.
WATCHED_FEATURES = (
    "close",
    "daily_return_pct",
    "ma_7",
    "ma_21",
    "cumulative_return_pct",
    "signal",
)


class BarHistory:
    """The latest version of each bar, partitioned by year so merges can skip old partitions."""

    _SCHEMA = schemas.schema(
        schemas.BAR_HISTORY, action=schemas.TEXT, merge_no=schemas.COUNT
    )

    def __init__(self, spark: SparkSession, location: str):
        self.table = VersionedTable(
            spark, location, self._SCHEMA, partition_by_year("date")
        )

    def rebuild(self, bars: DataFrame) -> None:
        """Rebuild the full history from raw bars."""
        latest = keep_latest_per_key(
            bars.select(*schemas.BAR_HISTORY.names), BAR_KEY, BAR_VERSION
        )
        self.table.replace(
            latest.withColumns({"action": F.lit(KEPT), "merge_no": F.lit(0)})
        )

    def upsert(self, quotes: DataFrame) -> None:
        """Insert new bars, and overwrite all values of existing bars that have a newer quote."""
        merge_no = self.table.version().number + 1
        self.table.merge(
            clean_dated_quotes(quotes),
            lambda target, source: _upsert_quotes(target, source).withColumn(
                "merge_no", F.lit(merge_no)
            ),
        )

    def read(self) -> DataFrame:
        """Return the bars, each with the `action` applied by the most recent merge."""
        in_last_merge = F.col("merge_no") == self.table.version().number
        action = F.when(in_last_merge, F.col("action")).otherwise(KEPT)
        return self.table.read().withColumn("action", action).drop("merge_no")


class FeatureStore:
    """Indicator table that handles late-arriving bars by recomputing only the affected tickers.

    The table also stores rows without a return. The window calculations and the cumulative return
    baseline need them, so keeping them lets an update run from just the table and the new bars. An
    update writes only the rows from each ticker's earliest incoming bar onward.
    """

    _SCHEMA = schemas.schema(schemas.BARS, schemas.INDICATORS, merge_no=schemas.COUNT)

    def __init__(self, spark: SparkSession, location: str):
        self.table = LayeredTable(
            spark,
            location,
            self._SCHEMA,
            lambda rows: drop_superseded(rows, ["merge_no"]),
        )

    def rebuild(self, bars: DataFrame) -> None:
        """Compute and store the features of all `bars`."""
        self.table.replace(
            enrich_bars(build_daily_series(bars)).withColumn("merge_no", F.lit(0))
        )

    def apply(self, bars: DataFrame) -> DataFrame:
        """Merge new, late-arriving or corrected bars and return the changed feature rows."""
        affected = broadcast_if_small(
            bars.groupBy("ticker").agg(F.min("date").alias("since"))
        )

        def filter_affected_rows(features: DataFrame) -> DataFrame:
            # A bar never affects earlier rows, so exclude them from both the write and the diff.
            return features.join(affected, "ticker").filter(
                F.col("date") >= F.col("since")
            )

        before = self.table.read(affected.select("ticker"))
        existing_bars = before.select(*schemas.BARS.names)
        features = enrich_bars(
            drop_superseded(existing_bars.unionByName(deduplicate_skewed_tickers(bars)))
        )
        merge_no = F.lit(self.table.version() + 1)
        self.table.merge(
            filter_affected_rows(features).withColumn("merge_no", merge_no)
        )
        after = self.table.read(affected.select("ticker"))
        return diff_features(
            *(filter_affected_rows(drop_warmup(df)) for df in (before, after))
        )

    def read(self) -> DataFrame:
        """Return the fact rows with all indicators."""
        return drop_warmup(self.table.read()).drop("merge_no")


def replace_tickers(bars: DataFrame, store_path: str) -> DataFrame:
    """Overwrite the files for the tickers in `bars` and return a summary of every stored ticker.

    All existing bars of a replaced ticker are removed, including dates missing from the new data.
    """
    new_bars = materialize_as_parquet(bars, "fresh-bars")
    write_by_ticker(new_bars, store_path)
    summary = (
        read_by_ticker(bars.sparkSession, store_path)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            exact_sum("close").alias("close_sum"),
        )
    )
    replaced = new_bars.select("ticker", F.lit(True).alias("replaced")).distinct()
    flagged = summary.join(replaced, "ticker", "left").fillna({"replaced": False})
    return flagged.select(
        "ticker", file_key().alias("file_key"), "replaced", *summary.columns[1:]
    )


def diff_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two feature sets and return inserted, updated and deleted rows with new values."""
    tracked_values = F.struct(*WATCHED_FEATURES)
    joined = old.select(*BAR_KEY, tracked_values.alias("old")).join(
        new.select(*BAR_KEY, tracked_values.alias("new")), list(BAR_KEY), "full"
    )
    change = (
        F.when(F.isnull("old"), INSERTED)
        .when(F.isnull("new"), DELETED)
        .otherwise(UPDATED)
    )
    changed = joined.filter(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(*BAR_KEY, change.alias("change"), "new.*")


def _upsert_quotes(target: DataFrame, quotes: DataFrame) -> DataFrame:
    values = F.struct(*schemas.BAR_VALUES.names, "extracted_at")
    latest_quotes = keep_latest_per_key(quotes, BAR_KEY, QUOTE_VERSION)
    joined = target.select(*BAR_KEY, values.alias("old")).join(
        latest_quotes.select(*BAR_KEY, values.alias("new")), list(BAR_KEY), "full"
    )
    is_newer = F.col("new.extracted_at") > F.col("old.extracted_at")
    action = F.when(F.isnull("old"), INSERTED).when(is_newer, UPDATED).otherwise(KEPT)
    merged_bar = F.when(action == KEPT, F.col("old")).otherwise(F.col("new"))
    return joined.withColumn("bar", merged_bar).select(
        *BAR_KEY, "bar.*", action.alias("action")
    )
