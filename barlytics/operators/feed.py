"""Completeness and stability checks for the price feed."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions.dates import hour_start
from barlytics.functions.windows import lag_value
from barlytics.operators.ingest import (
    QUOTE_VERSION,
    clean_dated_quotes,
    trade_date_text,
)
from barlytics.operators.scaling import broadcast_if_small, hot_key_filter
from barlytics.operators.series import (
    drop_superseded,
    keep_latest_per_key,
    deduplicate_skewed_tickers,
)

# 2**14 registers per HyperLogLog sketch give a standard error of about 0.8%.
SKETCH_PRECISION = 14


def exchange_sessions(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Build a numbered trading calendar per exchange from the dates its tickers have bars."""
    exchange_window = Window.partitionBy("exchange").orderBy("date")
    trading_days = _join_exchange(bars, universe).select("exchange", "date").distinct()
    return trading_days.withColumns(
        {
            "session": F.row_number().over(exchange_window).cast(schemas.COUNT),
            "session_before": F.lag("date").over(exchange_window),
            "session_after": F.lead("date").over(exchange_window),
        }
    )


def missing_sessions(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Find gaps in each ticker's trading sessions, which silently widen its indicator windows.

    Gaps are detected as jumps in the session number between consecutive rows, which avoids a
    ticker-by-date cross join.
    """
    bar_keys = deduplicate_skewed_tickers(bars.select(*schemas.BAR_KEY), version=())
    calendar = broadcast_if_small(exchange_sessions(bar_keys, universe))
    ticker_dates = _join_exchange(drop_superseded(bar_keys, version=()), universe)
    gaps = ticker_dates.join(calendar, ["exchange", "date"]).select(
        "ticker",
        "exchange",
        lag_value("session_after").alias("gap_start"),
        F.col("session_before").alias("gap_end"),
        (F.col("session") - lag_value("session") - 1).alias("sessions_missed"),
    )
    return gaps.filter(F.col("sessions_missed") > 0)


def stale_tickers(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Find tickers with stale "latest" values: their last bar predates the exchange's last one."""
    bar_keys = deduplicate_skewed_tickers(bars.select(*schemas.BAR_KEY), version=())
    sessions_behind = F.max("session").over(Window.partitionBy("exchange")) - F.col(
        "session"
    )
    session_lags = exchange_sessions(bar_keys, universe).select(
        "exchange",
        F.col("date").alias("last_date"),
        sessions_behind.alias("sessions_behind"),
    )
    last_dates = _join_exchange(
        bars.groupBy("ticker").agg(F.max("date").alias("last_date")), universe
    )
    stale = last_dates.join(
        session_lags.filter(F.col("sessions_behind") > 0), ["exchange", "last_date"]
    )
    return stale.select("ticker", "exchange", "last_date", "sessions_behind")


def restated_closes(quotes: DataFrame) -> DataFrame:
    """Return every version of a closing price that differs from the previous extract's version."""
    is_hot_key = hot_key_filter(quotes, "ticker", trade_date_text())
    if is_hot_key is None:
        with_previous = _with_previous_version(quotes)
    else:
        with_previous = _with_previous_version(quotes.filter(~is_hot_key)).union(
            _with_previous_version_skewed(quotes.filter(is_hot_key))
        )
    return with_previous.filter(_close_changed()).select(
        *schemas.BAR_KEY,
        "extracted_at",
        F.col("previous.extracted_at").alias("previous_extracted_at"),
        F.col("previous.close").alias("old_close"),
        F.col("close").alias("new_close"),
        F.try_divide("close", "previous.close").alias("ratio"),
    )


def approx_feed_coverage(quotes: DataFrame) -> DataFrame:
    """Count quotes and estimate distinct tickers and bars, per fetch day and overall ('All').

    Quotes are scanned once. The overall estimates come from the union of the daily sketches.
    """
    daily = quotes.groupBy(F.col("extracted_at").cast(schemas.DATE).alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("ticker"), SKETCH_PRECISION).alias("tickers"),
        F.hll_sketch_agg(
            F.xxhash64("ticker", trade_date_text()), SKETCH_PRECISION
        ).alias("bars"),
    )
    total = daily.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_union_agg("tickers", allowDifferentLgConfigK=True).alias("tickers"),
        F.hll_union_agg("bars", allowDifferentLgConfigK=True).alias("bars"),
    )
    return daily.unionByName(total, allowMissingColumns=True).select(
        F.coalesce(F.col("day").cast(schemas.TEXT), F.lit("All")).alias("fetch_day"),
        "n_rows",
        F.hll_sketch_estimate("tickers").alias("approx_tickers"),
        F.hll_sketch_estimate("bars").alias("approx_bars"),
    )


def _join_exchange(df: DataFrame, universe: DataFrame) -> DataFrame:
    return df.join(universe.select("ticker", "exchange").dropna(), "ticker")


def _with_previous_version(quotes: DataFrame) -> DataFrame:
    """Pair each extract's version of a bar with the `previous` version, in a single shuffle."""
    version_window = Window.partitionBy(*schemas.BAR_KEY).orderBy(*QUOTE_VERSION)
    versions = (
        clean_dated_quotes(quotes)
        .withColumn("_next", F.lead("extracted_at").over(version_window))
        .filter(~F.col("_next").eqNullSafe(F.col("extracted_at")))
    )
    return _select_with_previous(versions, _previous_version(version_window))


def _with_previous_version_skewed(quotes: DataFrame) -> DataFrame:
    """Add the `previous` version for bars with too many duplicates or versions for one task.

    Deduplicates first, then pairs versions within each hour and drops unchanged interior rows.
    Only the first and last version of each hour are combined into a single window partition.
    """
    previous = F.col("previous")
    hour_window = Window.partitionBy(*schemas.BAR_KEY, "_hour").orderBy("extracted_at")
    versions = keep_latest_per_key(
        clean_dated_quotes(quotes), [*schemas.BAR_KEY, "extracted_at"], ["date_text"]
    )
    with_previous = versions.withColumn(
        "_hour", hour_start("extracted_at")
    ).withColumns(
        {
            "previous": _previous_version(hour_window),
            "_next": F.lead("extracted_at").over(hour_window),
        }
    )
    is_interior = previous.isNotNull() & F.col("_next").isNotNull()
    # Move each hour's first and last rows to the null-hour partition. Interior rows keep theirs.
    regrouped = with_previous.filter(~is_interior | _close_changed()).withColumn(
        "_hour", F.when(is_interior, F.col("_hour"))
    )
    return _select_with_previous(
        regrouped, F.coalesce(previous, _previous_version(hour_window))
    )


def _previous_version(window: WindowSpec) -> Column:
    return F.lag(F.struct("extracted_at", "close")).over(window)


def _select_with_previous(versions: DataFrame, previous: Column) -> DataFrame:
    return versions.select(
        *schemas.BAR_KEY, "extracted_at", "close", previous.alias("previous")
    )


def _close_changed() -> Column:
    return F.col("previous").isNotNull() & ~F.col("close").eqNullSafe(
        F.col("previous.close")
    )
