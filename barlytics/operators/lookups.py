"""Lookups on the stored price table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.dates import date_literal


def filter_prices(
    prices: DataFrame,
    profiles: DataFrame | None = None,
    *,
    tickers: Collection[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    signal: str | None = None,
    zone: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Return the rows that match all given filters. `start` and `end` are inclusive.

    Filters are pushed down to the Parquet scan and do not affect indicator values. On a table
    partitioned by `month`, as in the warehouse, date filters also prune partitions. `country` is
    looked up in `profiles`, which can be the metadata table or the ticker universe.
    """
    filtered = prices
    if tickers is not None:
        filtered = filtered.filter(F.col("ticker").isin(list(tickers)))
    if start is not None:
        filtered = filtered.filter(F.col("date") >= date_literal(start))
    if end is not None:
        filtered = filtered.filter(F.col("date") <= date_literal(end))
    if (start or end) and "month" in prices.columns:
        start_month, end_month = (
            day.isoformat()[:-3] for day in (start or date.min, end or date.max)
        )
        filtered = filtered.filter(F.col("month").between(start_month, end_month))
    if signal is not None:
        filtered = filtered.filter(F.col("signal") == signal)
    if zone is not None:
        filtered = filtered.filter(F.col("rsi_zone") == zone)
    if country is not None:
        if profiles is None:
            raise ValueError("A lookup by country needs the tickers' profiles.")
        filtered = filtered.join(
            profiles.filter(F.col("country") == country), "ticker", "left_semi"
        )
    return filtered
