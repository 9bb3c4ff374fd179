"""Readjustment job: write the archive as a table, rescaled to the vendor's latest extracts."""

from pyspark.sql import DataFrame

from barlytics import schemas
from barlytics.operators.adjustment import readjust_history
from barlytics.sources.versioned import VersionedTable


def run_readjust(bars: DataFrame, quotes: DataFrame, location: str) -> DataFrame:
    """Atomically replace the table at `location` with the readjusted history and read it back.

    The job is idempotent: the archive is not modified, so a rerun does not apply the factors twice.
    """
    table = VersionedTable(bars.sparkSession, location, schemas.READJUSTED_HISTORY)
    table.replace(readjust_history(bars, quotes))
    return table.read()
