"""Load health metrics from the audit log. Any status other than SUCCESS counts as a failure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators.scaling import add_exclusive_prefix_sum

# A ticker can appear in every run, so the join key for failures is salted to avoid skew.
NUM_SALT_BUCKETS = 16

# Matches a JSON array of strings. `from_json` alone also accepts numbers, nulls and trailing text.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"\s*+'
_JSON_STRING_ARRAY_PATTERN = (
    rf"\A\s*+\[\s*+(?:{_JSON_STRING_PATTERN}(?:,\s*+{_JSON_STRING_PATTERN})*+)?\]\s*+\z"
)


def load_freshness(audit_log: DataFrame, universe: DataFrame) -> DataFrame:
    """Return each tracked ticker's success count, last successful load and failures since then."""
    successes = (
        _explode_run_tickers(audit_log.filter(_is_successful()))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("successes"),
            F.max("run_id").alias("last_success_run_id"),
            F.max_by("run_timestamp", "run_id").alias("last_success_at"),
        )
    )
    ticker_stats = (
        universe.select("ticker")
        .join(successes, "ticker", "left")
        .fillna({"successes": 0})
    )
    failures = _explode_run_tickers(audit_log.filter(~_is_successful())).withColumn(
        "_salt", F.pmod(F.hash("run_id"), F.lit(NUM_SALT_BUCKETS))
    )
    last_success = F.col("last_success_run_id")
    is_after_last_success = last_success.isNull() | (F.col("run_id") > last_success)
    return (
        ticker_stats.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
        )
        .join(failures, ["ticker", "_salt"], "left")
        .groupBy(*ticker_stats.columns)
        .agg(
            F.count(F.when(is_after_last_success, F.col("run_id"))).alias(
                "failures_since"
            )
        )
    )


def load_outages(audit_log: DataFrame) -> DataFrame:
    """Group consecutive failed runs into outages, each with its first error and recovery time.

    Uses gaps-and-islands grouping: an outage's failures and the success that ends it all have the
    same number of preceding successes.
    """
    is_failed = ~_is_successful()
    runs = audit_log.select(
        "run_id",
        "run_timestamp",
        "status",
        F.when(is_failed, F.col("notes")).alias("error"),
    )
    with_group_id = add_exclusive_prefix_sum(
        runs, "stretch", _is_successful().cast("int"), F.col("run_id")
    )
    run_groups = with_group_id.groupBy("stretch").agg(
        F.min("run_id").alias("first_run_id"),
        F.max(F.when(is_failed, F.col("run_id"))).alias("last_run_id"),
        F.count_if(is_failed).alias("failed_runs"),
        F.min_by("run_timestamp", "run_id").alias("started_at"),
        F.max(F.when(~is_failed, F.col("run_timestamp"))).alias("recovered_at"),
        F.min_by("error", "run_id").alias("first_error"),
    )
    return run_groups.filter(F.col("failed_runs") > 0).drop("stretch")


def _is_successful() -> Column:
    return F.col("status") == schemas.SUCCESS


def _explode_run_tickers(runs: DataFrame) -> DataFrame:
    """Explode the `tickers` JSON array into one row per run and distinct ticker."""
    tickers = F.array_distinct(F.from_json("tickers", "array<string>"))
    valid_runs = runs.filter(F.col("tickers").rlike(_JSON_STRING_ARRAY_PATTERN))
    return valid_runs.select(
        "run_id", "run_timestamp", F.explode(tickers).alias("ticker")
    )
