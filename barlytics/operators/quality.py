"""Data quality checks and profiling. These report issues and never drop rows."""

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.errors import DataQualityError
from barlytics.functions.reuse import built_once
from barlytics.functions.rounding import unscale_half_even

log = logging.getLogger(__name__)

FATAL, WARNING, INFO = "fatal", "warning", "info"

NULL_PCT_LIMIT = 5
MIN_SERIES_ROWS = 50

# Columns whose null counts are reported before a load, and columns with a NOT NULL constraint.
KEY_FEATURES = ("close", "daily_return_pct", "ma_7", "rsi_14", "signal")
NOT_NULL_PRICE_COLUMNS = ("ticker", "company_name", "date", "close")


@dataclass(frozen=True)
class Check:
    """A named aggregate that counts the violations of one rule."""

    name: str
    severity: str
    violations: Column


def count_nulls(column: str) -> Column:
    """Return an aggregate that counts the nulls in `column`."""
    return F.count_if(F.col(column).isNull())


def count_duplicates(key: Sequence[str]) -> Column:
    """Return an aggregate that counts rows beyond the first per key, ignoring keys with a null."""
    return F.call_function("count", *key) - F.count_distinct(*key)


def count_duplicate_bars(bars: DataFrame) -> int:
    """Compute `count_duplicates` on ticker and date without shuffling every key.

    Each task encodes a ticker's dates as a bitmap and shuffles one 64-bit word per 64 days.
    """
    epoch_day = F.unix_date("date")
    day_mask = F.call_function(
        "shiftleft", F.lit(1).cast(schemas.COUNT), F.pmod(epoch_day, F.lit(64))
    )
    buckets = bars.dropna(subset=list(schemas.BAR_KEY)).groupBy(
        "ticker", F.shiftright(epoch_day, 6)
    )
    duplicate_counts = buckets.agg(
        (F.count("*") - F.bit_count(F.bit_or(day_mask))).alias("repeats")
    )
    return duplicate_counts.agg(F.sum("repeats")).first()[0] or 0


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run `checks` in one pass, returning `check_name`, `severity` and `violations` for each."""
    results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity).alias("severity"),
            check.violations.cast(schemas.COUNT).alias("violations"),
        )
        for check in checks
    ]
    return df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))


def validate(
    df: DataFrame, required: Sequence[str], checks: Sequence[Check] = ()
) -> DataFrame:
    """Run the fatal checks for missing columns and empty input, followed by `checks`."""
    missing = [name for name in required if name not in df.columns]
    base_checks = [
        Check("missing_columns", FATAL, F.lit(len(missing))),
        Check("empty_input", FATAL, F.count("*") == 0),
    ]
    return run_checks(
        df.withColumns(dict.fromkeys(missing, F.lit(None))), [*base_checks, *checks]
    )


def validate_bars(bars: DataFrame, *extra_checks: Check) -> DataFrame:
    """Validate raw bars before transformation and return the check results."""
    high_null_flags = [
        _exceeds_null_threshold(name, NULL_PCT_LIMIT).cast(schemas.COUNT)
        for name in bars.columns
    ]
    checks = [
        _nonpositive_close_check(),
        Check("high_null_columns", WARNING, sum(high_null_flags, F.lit(0))),
    ]
    return validate(bars, schemas.REQUIRED_BAR_COLUMNS, [*checks, *extra_checks])


def validate_features(
    features: DataFrame, *extra_checks: Check, repeats: int | None = None
) -> DataFrame:
    """Validate features before loading and return the check results."""
    checks = [
        Check("duplicate_keys", WARNING, unique_bars_check(repeats).violations),
        _nonpositive_close_check(),
        *[Check(f"null_{name}", INFO, count_nulls(name)) for name in KEY_FEATURES],
    ]
    return validate(
        features, schemas.REQUIRED_FEATURE_COLUMNS, [*checks, *extra_checks]
    )


def price_constraints(repeats: int | None = None) -> list[Check]:
    """Return the price table's constraints. Parquet enforces none, so every load checks them."""
    return [
        *[
            Check(f"{name}_not_null", FATAL, count_nulls(name))
            for name in NOT_NULL_PRICE_COLUMNS
        ],
        unique_bars_check(repeats),
    ]


def unique_bars_check(repeats: int | None = None) -> Check:
    """Build the (ticker, date) uniqueness check. Pass the duplicate count as `repeats` if known."""
    violations = (
        count_duplicates(schemas.BAR_KEY) if repeats is None else F.lit(repeats)
    )
    return Check("ticker_date_unique", FATAL, violations)


def unique_tickers_check() -> Check:
    """Build the ticker uniqueness check for the metadata table."""
    return Check("metadata_ticker_unique", FATAL, count_duplicates(["ticker"]))


def compute_ticker_stats(bars: DataFrame, checks: Sequence[Check] = ()) -> DataFrame:
    """Count rows, non-positive closes, nulls per column and violations of `checks` per ticker.

    Lets a job run its quality gate, report failing tickers and detect skew from a single pass.
    """
    return bars.groupBy("ticker").agg(
        F.count("*").alias("n_rows"),
        _nonpositive_close_check().violations.alias("bad_rows"),
        *[count_nulls(name).alias(f"null_{name}") for name in bars.columns],
        *[check.violations.alias(check.name) for check in checks],
    )


def validate_ticker_stats(
    ticker_stats: DataFrame, extra_checks: Sequence[Check] = ()
) -> DataFrame:
    """Return dataset-level check results from the output of `compute_ticker_stats`."""
    total_rows = F.coalesce(F.sum("n_rows"), F.lit(0))
    checks = [
        Check("empty_input", FATAL, total_rows == 0),
        Check("rows", INFO, total_rows),
        *[
            Check(check.name, check.severity, F.sum(check.name))
            for check in extra_checks
        ],
    ]
    for name, null_count in _excessive_nulls(ticker_stats).items():
        checks.append(Check(f"many_nulls_in_{name}", WARNING, null_count))
    return run_checks(ticker_stats, checks)


def high_null_columns(ticker_stats: DataFrame) -> DataFrame:
    """Return columns over the null limit and their `null_count`, from `compute_ticker_stats`."""
    checks = [
        Check(name, WARNING, null_count)
        for name, null_count in _excessive_nulls(ticker_stats).items()
    ]
    flagged = run_checks(ticker_stats, checks).filter(F.col("violations") > 0)
    return flagged.drop("severity").toDF("column_name", "null_count")


def label_count_metrics(column: str, labels: Sequence[str]) -> list[Check]:
    """Build informational checks that count each label in the same pass as validation."""
    return [
        Check(f"{column} {label}", INFO, F.count_if(F.col(column) == label))
        for label in labels
    ]


def check_company_name_consistency(bars: DataFrame) -> DataFrame:
    """Check for tickers that appear under more than one company name."""
    company_names = bars.select("ticker", "company_name").dropna().distinct()
    return run_checks(company_names, [unique_tickers_check()])


def find_constraint_violations(bars: DataFrame) -> DataFrame:
    """Count the price and metadata table constraint violations that loading `bars` would cause."""
    results = run_checks(bars, price_constraints()).unionByName(
        check_company_name_consistency(bars)
    )
    return results.select(F.col("check_name").alias("constraint_name"), "violations")


def enforce_checks(results: DataFrame) -> dict[str, int]:
    """Log violations, raise `DataQualityError` if any is fatal, and return the counts by check."""
    rows = results.collect()
    log_levels = {FATAL: logging.ERROR, WARNING: logging.WARNING, INFO: logging.INFO}
    violated = [row for row in rows if row.violations]
    for row in violated:
        log.log(log_levels[row.severity], "%s: %d", row.check_name, row.violations)
    fatal_errors = [
        f"{row.check_name} ({row.violations})"
        for row in violated
        if row.severity == FATAL
    ]
    if fatal_errors:
        raise DataQualityError(f"Failed checks: {', '.join(fatal_errors)}")
    return {row.check_name: row.violations for row in rows}


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise `DataQualityError` if a required column is missing. Inspects only the schema."""
    if missing := [name for name in required if name not in df.columns]:
        raise DataQualityError(f"The input lacks these columns: {', '.join(missing)}")


def nonpositive_close(bars: DataFrame) -> DataFrame:
    """Return the tickers with zero or negative closes and the number of such rows for each."""
    return (
        bars.filter(F.col("close") <= 0)
        .groupBy("ticker")
        .agg(F.count("*").alias("bad_rows"))
    )


def find_inconsistent_bars(bars: DataFrame) -> DataFrame:
    """Return bars with inconsistent OHLCV values, one row per bar and violated `rule`."""
    low, high = F.col("low"), F.col("high")
    rules = {
        "high_below_low": high < low,
        "open_outside_range": ~F.col("open").between(low, high),
        "close_outside_range": ~F.col("close").between(low, high),
        "negative_volume": F.col("volume") < 0,
        "range_without_volume": (F.col("volume") == 0) & (high > low),
    }
    violated_rules = F.array_compact(
        F.array(*[F.when(is_violated, rule) for rule, is_violated in rules.items()])
    )
    return bars.filter(reduce(operator.or_, rules.values())).select(
        *schemas.BAR_KEY,
        F.explode(violated_rules).alias("rule"),
        *schemas.PRICE_COLUMNS,
        "volume",
    )


def profile_nulls(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    threshold: float = NULL_PCT_LIMIT,
) -> DataFrame:
    """Profile nulls per column, overall or by group, flagging rates above `threshold` percent."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            count_nulls(name).alias("null_count"),
            _null_pct(name).alias("null_pct"),
            _exceeds_null_threshold(name, threshold).alias("flagged"),
        )
        for name in columns or df.columns
        if name not in by
    ]
    grouped = df.groupBy(*by).agg(F.array(*profiles).alias("profiles"))
    return grouped.select(*by, F.inline("profiles"))


def duplicate_keys(bars: DataFrame, key: Sequence[str] = schemas.BAR_KEY) -> DataFrame:
    """Return duplicate keys. One version indicates plain duplicates; more indicate corrections."""
    counts = bars.groupBy(*key).agg(
        (F.count("*") - 1).alias("extra_rows"),
        F.count_distinct("extracted_at").alias("versions"),
    )
    return counts.filter(F.col("extra_rows") > 0)


def thin_series(features: DataFrame, min_rows: int = MIN_SERIES_ROWS) -> DataFrame:
    """Return the tickers with too few rows for the longest moving average."""
    row_counts = features.groupBy("ticker").agg(F.count("*").alias("n_rows"))
    return row_counts.filter(F.col("n_rows") < min_rows)


def compute_ticker_coverage(bars: DataFrame) -> DataFrame:
    """Return each ticker's row count, distinct date count and date range, sorted by ticker."""
    coverage = bars.groupBy("ticker").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("date").alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return coverage.orderBy("ticker")


def summarize_dataset(bars: DataFrame) -> DataFrame:
    """Summarize size, date range and sorted tickers in one row, pre-aggregating by ticker."""
    per_ticker = bars.groupBy("ticker").agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    return per_ticker.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.count("ticker").alias("n_tickers"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.sort_array(F.collect_list("ticker")).alias("tickers"),
    )


def _nonpositive_close_check() -> Check:
    return Check("nonpositive_close", WARNING, F.count_if(F.col("close") <= 0))


def _excessive_nulls(ticker_stats: DataFrame) -> dict[str, Column]:
    """Map each profiled column to an aggregate: its null count if over the limit, else null."""
    null_counts = {
        name: F.sum(name) for name in ticker_stats.columns if name.startswith("null_")
    }
    total_rows = F.sum("n_rows")
    return {
        name.removeprefix("null_"): F.when(
            _percentage(null_count, total_rows) > NULL_PCT_LIMIT, null_count
        )
        for name, null_count in null_counts.items()
    }


def _null_pct(column: str) -> Column:
    return _percentage(count_nulls(column), F.count("*"))


def _percentage(numerator: Column, denominator: Column) -> Column:
    return unscale_half_even(F.try_divide(numerator * 10_000.0, denominator), 2)


@built_once
def _exceeds_null_threshold(column: str, threshold: float) -> Column:
    return F.coalesce(_null_pct(column) > threshold, F.lit(False))
