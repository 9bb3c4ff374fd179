"""Deduplicate raw bars and their corrections into one clean series per ticker.

A *series* has at most one row per ticker and date. Its length is bounded by the calendar (about 250
rows a year), so per-ticker windows and collected lists are safe at any table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.formulas import percent_change
from barlytics.functions.windows import lag_value
from barlytics.operators.scaling import hot_key_filter
from barlytics.schemas import BAR_KEY

# Deduplication keeps the row with the highest values in these columns for each ticker and date.
BAR_VERSION = ("extracted_at",)

# A daily move of at least this percentage is treated as a bad price or an unadjusted split.
VALID_RETURN_LIMIT = 50

# Minimum number of valid returns required to estimate a per-ticker statistic.
MIN_RETURNS = 50


def keep_latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `version` per key, or an arbitrary row if `version` is empty.

    Each task shuffles only its top row per key, so a key can have any number of duplicates.
    """
    newest_first = Window.partitionBy(*key).orderBy(
        *[F.desc(name) for name in version or key]
    )
    ranked = df.withColumn("_age", F.row_number().over(newest_first))
    return ranked.filter(F.col("_age") == 1).drop("_age")


def build_daily_series(
    bars: DataFrame, version: Sequence[str] = BAR_VERSION
) -> DataFrame:
    """Return the latest version of each bar that has a ticker and date, partitioned by ticker."""
    return drop_superseded(deduplicate_skewed_tickers(bars, version), version)


def deduplicate_skewed_tickers(
    bars: DataFrame,
    version: Sequence[str] = BAR_VERSION,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate skewed tickers so that raw bars are safe to shuffle by ticker.

    Tickers with enough duplicates and versions to overload a task are deduplicated by ticker and
    date, which spreads the work across the cluster. Other tickers are unchanged. Detecting skew
    triggers a small job on the ticker column, or on `n_rows` in `row_counts` if provided.
    """
    skew_input, count_col = (
        (bars, None) if row_counts is None else (row_counts, "n_rows")
    )
    is_hot = hot_key_filter(skew_input, "ticker", rows=count_col)
    if is_hot is None:
        return bars
    return bars.filter(~is_hot).unionByName(
        keep_latest_per_key(bars.filter(is_hot), BAR_KEY, version)
    )


def drop_superseded(df: DataFrame, version: Sequence[str] = BAR_VERSION) -> DataFrame:
    """Deduplicate bars after skew handling, sharing the shuffle and sort the indicators need."""
    bars = df.filter(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    next_date = F.lead("date").over(
        Window.partitionBy("ticker").orderBy("date", *version)
    )
    flagged = bars.withColumn("_superseded", next_date.eqNullSafe(F.col("date")))
    return flagged.filter(~F.col("_superseded")).drop("_superseded")


def get_latest_per_ticker(series: DataFrame) -> DataFrame:
    """Return each ticker's most recent row, regardless of age."""
    return keep_latest_per_key(series, ["ticker"], ["date"])


def add_valid_return(series: DataFrame) -> DataFrame:
    """Add `return_pct`: the unrounded daily return, or null if it is outside the valid range."""
    returns = series.withColumn(
        "return_pct", percent_change(F.col("close"), lag_value("close"))
    )
    is_valid = F.abs("return_pct") < VALID_RETURN_LIMIT
    return returns.withColumn("return_pct", F.when(is_valid, F.col("return_pct")))


def get_valid_returns(series: DataFrame) -> DataFrame:
    """Return `ticker`, `date` and `return_pct` for rows with a valid daily return."""
    return (
        add_valid_return(series)
        .select(*BAR_KEY, "return_pct")
        .dropna(subset="return_pct")
    )
