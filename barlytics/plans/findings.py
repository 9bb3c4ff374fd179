"""Write and read a job's full data quality findings. Only counts and paths are logged."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.sources.csv_files import scan_fields, write_csv

log = logging.getLogger(__name__)

# CSV folder name for each type of finding.
STATUS = "status"
NONPOSITIVE_CLOSES = "nonpositive_closes"
HIGH_NULL_COLUMNS = "high_null_columns"
SHORT_SERIES = "thin_series"
REJECTED_FILES = "rejected_files"
MALFORMED_LINES = "malformed_lines"

# Maps folder name to `finding` label, for findings with a row count per ticker or column.
_WARNINGS = {
    NONPOSITIVE_CLOSES: "nonpositive_close",
    HIGH_NULL_COLUMNS: "high_null_column",
    SHORT_SERIES: "thin_series",
}


def save_findings(findings: DataFrame, folder: str, name: str) -> int:
    """Write findings to `<folder>/<name>` on the executors, warn if any, and return the count."""
    observation = Observation()
    write_csv(
        findings.observe(observation, F.count("*").alias("rows")), f"{folder}/{name}"
    )
    if count := observation.get["rows"]:
        log.warning("%s: %d, listed in %s/%s", name, count, folder, name)
    return count


def read_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the warnings from a transform's output or a successful refresh's findings.

    Each row has `finding`, `subject` (the affected ticker or column) and `n_rows`.
    """
    warning_dfs = [
        scan_fields(spark, f"{folder}/{name}")
        .toDF("subject", "n_rows")
        .select(
            F.lit(finding).alias("finding"),
            "subject",
            F.col("n_rows").cast(schemas.COUNT),
        )
        for name, finding in _WARNINGS.items()
    ]
    return reduce(DataFrame.unionByName, warning_dfs)
