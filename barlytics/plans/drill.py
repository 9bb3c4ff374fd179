"""Recovery drill that verifies, on real storage, that a mid-load crash leaves the data intact."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.plans.refresh import try_refresh
from barlytics.sources.warehouse import METADATA, Snapshot, Warehouse


class SimulatedCrash(BaseException):
    """A simulated process kill. It bypasses `except Exception`, so the run records no outcome."""


class CrashingWarehouse(Warehouse):
    """A warehouse that crashes after writing prices and before writing metadata."""

    def write(
        self, run_id: int, table: str, df: DataFrame, in_place: Sequence[str] = ()
    ) -> int:
        if table == METADATA:
            raise SimulatedCrash
        return super().write(run_id, table, df, in_place)


def run_recovery_drill(
    quotes: DataFrame, universe: DataFrame, location: str, as_of: date
) -> DataFrame:
    """Refresh the day before `as_of`, crash the refresh for `as_of`, then rerun it.

    Returns a per-ticker summary of the published snapshot after each stage. Every stage reopens the
    warehouse at `location`, so it relies only on persisted state.
    """
    spark = quotes.sparkSession
    stages = (
        ("before", Warehouse, as_of - timedelta(days=1)),
        ("stopped", CrashingWarehouse, as_of),
        ("restarted", Warehouse, as_of),
    )
    summaries = []
    for stage, warehouse_cls, run_date in stages:
        with suppress(SimulatedCrash):
            try_refresh(warehouse_cls(spark, location), quotes, universe, run_date)
        summaries.append(
            _summarize_snapshot(stage, Warehouse(spark, location).published())
        )
    return reduce(DataFrame.unionByName, summaries)


def _summarize_snapshot(stage: str, snapshot: Snapshot) -> DataFrame:
    price_stats = snapshot.prices.groupBy("ticker").agg(
        F.count("*").alias("fact_rows"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
    )
    metadata = snapshot.metadata.select("ticker", "total_records", "loaded_at")
    return price_stats.join(metadata, "ticker", "left").select(
        F.lit(stage).alias("stage"), "*"
    )
