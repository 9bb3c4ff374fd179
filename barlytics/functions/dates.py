"""Date and time expressions that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlytics import schemas


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast(schemas.TIMESTAMP)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC. A cast would use the session time zone."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return F.lit(day.isoformat()).cast(schemas.DATE)


def month_start(date_col: str) -> Column:
    """Truncate a date to the month, which is a cheaper grouping key than the month label."""
    return F.trunc(date_col, "month")


def month_label(date_col: str) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(F.col(date_col).cast(schemas.TEXT), 1, len("yyyy-MM"))


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would use the session time zone."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts_col), F.month(ts_col), F.day(ts_col), F.hour(ts_col), zero, zero
    )
