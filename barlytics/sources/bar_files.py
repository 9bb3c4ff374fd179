"""Parse and validate landed CSV bar files, which may have varying headers and malformed lines.

The input has one row per file (`schemas.BAR_FILES`). `parse_lines` scans the file contents once,
using only column expressions. Bars, malformed lines and per-file validation results are all derived
from its output, so a job that needs all three only has to parse once.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions.dates import to_utc_ntz
from barlytics.functions.parsing import parse_as, split_fields
from barlytics.functions.reuse import built_once
from barlytics.session import shuffle_partitions

# Sort key for files with the same name. The highest value is the latest version.
FILE_VERSION = ("landed_at", "file_id")

# Parse files in chunks to avoid skew, since a combined file can hold a large share of all lines.
LINES_PER_CHUNK = 2_000

# About 300,000 lines of bars.
TEXT_BYTES_PER_TASK = 32 * 1024 * 1024

# Line types stored in the `kind` column.
HEADER, DATA, EMPTY = "header", "data", "empty"
UNCLOSED_QUOTE = "unclosed quote"
WRONG_WIDTH = "wrong field count"

_FILE_COLUMNS = ("file_id", "file_name", "landed_at")


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `*.csv` file under `folder` as a row, with its modification time as `landed_at`."""
    reader = spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
    modified_at = F.col("_metadata.file_modification_time")
    return reader.text(folder, wholetext=True).select(
        F.xxhash64("_metadata.file_path", modified_at).alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        to_utc_ntz(modified_at).alias("landed_at"),
        F.col("value").alias("content"),
    )


def get_latest_file_ids(files: DataFrame) -> DataFrame:
    """Return the `file_id` of the latest version per file name, without reading file contents."""
    latest_file_id = F.max_by("file_id", F.struct(*FILE_VERSION)).alias("file_id")
    return files.groupBy("file_name").agg(latest_file_id).select("file_id")


def estimate_parse_tasks(files: DataFrame) -> int:
    """Estimate the task count needed to limit the bytes per task. This scans the file contents."""
    total_bytes = files.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    return max(
        shuffle_partitions(files.sparkSession),
        math.ceil(total_bytes / TEXT_BYTES_PER_TASK),
    )


def parse_lines(files: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Parse files into one row per line, with file metadata, `line_no` and `kind`.

    Even an empty file produces a header row. Data lines include the typed bar columns, and
    malformed lines keep their raw text in `line`. Lines are distributed over `num_partitions`
    partitions, which defaults to the number of shuffle partitions.
    """
    metadata_columns = [*_FILE_COLUMNS, *_layout()]
    # `posexplode_outer` avoids an inferred non-empty filter that would split each file twice.
    lines = _split_into_chunks(
        files, num_partitions or shuffle_partitions(files.sparkSession)
    ).select(
        *metadata_columns,
        "lines_before",
        F.posexplode_outer("lines").alias("index", "line"),
    )
    # Exploding a one-element array blocks predicate pushdown, which would split the line again.
    tokenized = lines.select(
        *metadata_columns,
        (F.col("lines_before") + F.col("index") + 1)
        .cast(schemas.COUNT)
        .alias("line_no"),
        "line",
        F.explode(F.array(split_fields(F.col("line")))).alias("fields"),
    )
    classified = tokenized.withColumn("kind", _classify_line()).withColumn(
        "fields", F.when(_is_data(), F.col("fields"))
    )
    malformed_line = F.when(_is_malformed(), F.col("line")).alias("line")
    return classified.select(
        *_FILE_COLUMNS,
        "missing_columns",
        "line_no",
        "kind",
        malformed_line,
        *_bar_values(),
    )


def select_bars(lines: DataFrame) -> DataFrame:
    """Return one bar per data line. Missing columns, empty fields and invalid values are null."""
    return lines.filter(_is_data()).select(
        *_FILE_COLUMNS, "line_no", *schemas.BARS.names
    )


def select_accepted_bars(lines: DataFrame) -> DataFrame:
    """Return the bars from files that `validate_files` accepts."""
    return select_bars(lines.filter(F.col("missing_columns") == ""))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their file, line number and failure reason."""
    return lines.filter(_is_malformed()).select(
        "file_id", "file_name", "line_no", F.col("kind").alias("reason"), "line"
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Validate each file, returning an `accepted` flag and the `reason` for any rejection.

    A file must have all required columns and at least one data row. Malformed lines and
    non-positive closes are only counted as warnings.
    """
    counts = lines.groupBy(*_FILE_COLUMNS, "missing_columns").agg(
        F.count_if(_is_data()).alias("data_rows"),
        F.count_if(_is_malformed()).alias("bad_lines"),
        F.count_if(F.col("close") <= 0).alias("nonpositive_closes"),
    )
    missing = F.col("missing_columns")
    reason = F.when(missing != "", F.concat(F.lit("missing columns: "), missing)).when(
        F.col("data_rows") == 0, "no data rows"
    )
    return counts.withColumns({"accepted": reason.isNull(), "reason": reason})


def _split_into_chunks(files: DataFrame, num_partitions: int) -> DataFrame:
    """Split files into chunks of lines and repartition them evenly. Most files fit in one chunk."""
    lines = F.split(F.replace(_content(), F.lit("\r\n"), F.lit("\n")), "\n")
    with_layout = files.withColumn("header", _normalized_header()).withColumns(
        {**_layout(), "text": lines}
    )
    chunk_array = F.transform(
        F.sequence(F.lit(0), F.size("text") - 1, F.lit(LINES_PER_CHUNK)),
        lambda offset: F.struct(offset, F.slice("text", offset + 1, LINES_PER_CHUNK)),
    )
    chunks = with_layout.select(
        *_FILE_COLUMNS, *_layout(), F.inline(chunk_array).alias("lines_before", "lines")
    )
    return chunks.repartition(num_partitions, "file_id", "lines_before")


def _content() -> Column:
    return F.coalesce("content", F.lit(""))


@built_once
def _normalized_header() -> Column:
    """Return the header's column names, lowercased and with spaces replaced by underscores."""
    header_line = F.regexp_replace(
        F.split(_content(), r"\r?\n", 2)[0], "\\A\N{BYTE ORDER MARK}", ""
    )
    names = split_fields(
        F.translate(header_line, f"{ascii_uppercase} ", f"{ascii_lowercase}_")
    )
    return F.coalesce(names, F.array())


@built_once
def _layout() -> dict[str, Column]:
    """Return per-file header expressions: field count, missing columns and bar column positions."""
    header = F.col("header")
    missing = F.array_except(F.lit(list(schemas.REQUIRED_BAR_COLUMNS)), header)
    positions = {
        f"{name}_at": F.array_position(header, name).cast("int") - 1
        for name in schemas.BARS.names
    }
    return {
        "width": F.size(header),
        "missing_columns": F.array_join(missing, ","),
        **positions,
    }


def _classify_line() -> Column:
    return (
        F.when(F.col("line_no") == 1, HEADER)
        .when(F.col("line") == "", EMPTY)
        .when(F.col("fields").isNull(), UNCLOSED_QUOTE)
        .when(F.size("fields") != F.col("width"), WRONG_WIDTH)
        .otherwise(DATA)
    )


def _is_data() -> Column:
    return F.col("kind") == DATA


def _is_malformed() -> Column:
    return F.col("kind").isin(UNCLOSED_QUOTE, WRONG_WIDTH)


@built_once
def _bar_values() -> list[Column]:
    return [
        parse_as(F.get("fields", f"{field.name}_at"), field.dataType).alias(field.name)
        for field in schemas.BARS
    ]
