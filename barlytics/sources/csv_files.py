"""CSV I/O with headers that round-trips commas, quotes, surrounding whitespace and newlines."""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from barlytics import schemas
from barlytics.errors import DataQualityError
from barlytics.functions.kernels import draft_shards, shard_records
from barlytics.functions.parsing import (
    parse_count,
    parse_date,
    parse_fine_timestamp,
    parse_number,
)
from barlytics.operators.ingest import (
    add_missing_columns,
    normalize_columns,
    find_unknown_columns,
)
from barlytics.operators.scaling import broadcast_if_small
from barlytics.session import shuffle_partitions
from barlytics.sources.files import VersionedOutput, Folder, published

log = logging.getLogger(__name__)

BY_TICKER = "by_ticker"

# Part files are not splittable, as quoted fields may contain newlines. About 50 MB of features.
MAX_PART_ROWS = 200_000

# Subfolder of an incremental write that lists the tickers it replaces.
_REWRITTEN = "rewritten"

# Above 32 folders, Spark runs one listing task per folder. Too few shards means one per ticker.
MIN_SHARDS = 48

# One year of data for this many tickers fits in a single CSV part file.
TICKERS_PER_SHARD = 700

# Spark's folder name for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_BAR_HEADER = ",".join(schemas.BARS.names)

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "recursiveFileLookup": True,
    # An empty field is always null. A custom nullValue preserves a quoted "" as an empty string.
    "nullValue": "\u0000",
    # Spark validates a record's field count only when it parses every column.
    "mode": "FAILFAST",
    "columnPruning": False,
}

_PARSERS = {
    schemas.DATE: parse_date,
    schemas.TIMESTAMP: parse_fine_timestamp,
    schemas.NUMBER: parse_number,
    schemas.COUNT: parse_count,
    schemas.FLAG: parse_count,
}


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, and cast to the schema's types.

    Columns are matched by name. Unknown columns are logged and dropped. Missing columns are not
    added, so the caller can detect them. For mixed headers, see `barlytics.sources.bar_files`.
    """
    raw_df = scan_fields(spark, path, multiline)
    if unknown_columns := find_unknown_columns(raw_df, schema.names):
        log.warning(
            "Dropping these columns of %s: %s", path, ", ".join(unknown_columns)
        )
    return cast_fields(raw_df, schema)


def scan_fields(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read all fields as strings. Actions fail if a record's field count differs from the header.

    With `multiline`, each file is read by a single task, which suits Spark's part files. For a very
    large file with no quoted newlines, disable `multiline` so that it can be read in splits.
    """
    resolved_path = published(spark, path)
    if not Folder(spark, resolved_path).names():
        raise DataQualityError(f"No CSV file at {path}")
    return spark.read.options(**_READ_OPTIONS).csv(resolved_path, multiLine=multiline)


def cast_fields(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the known columns. Values that fail strict parsing, like `inf`, are null."""
    df = normalize_columns(raw_df, schema.names)
    return df.withColumns(
        {name: _parse_text(F.col(name), schema[name].dataType) for name in df.columns}
    )


@contextmanager
def damaged_lines_are_faults() -> Iterator[None]:
    """Raise `DataFault` in place of Spark's error for a line with the wrong number of fields."""
    try:
        yield
    except Exception as error:
        _, marker, detail = str(error).partition("[MALFORMED_RECORD_IN_PARSING")
        if not marker:
            raise
        record = detail.partition(": ")[2].splitlines()[0]
        raise DataQualityError(
            f"A CSV line has the wrong number of fields: {record}"
        ) from error


def write_csv(df: DataFrame, folder: str, compress: bool = False) -> None:
    """Write CSV part files that preserve row order when sorted by name. `folder` must not exist."""
    writer = _cast_timestamps_to_string(df).write.options(
        **_DIALECT, maxRecordsPerFile=MAX_PART_ROWS
    )
    (writer.options(**_GZIP) if compress else writer).csv(folder)


def write_sorted_csv(bars: DataFrame, path: str) -> None:
    """Publish the bars, sorted by ticker and date, replacing the current version at `path`."""
    with VersionedOutput(bars.sparkSession, path).publishing() as folder:
        write_csv(bars.orderBy(*schemas.BAR_KEY), folder)


def write_ticker_files(bars: DataFrame, folder: str) -> None:
    """Write one CSV per ticker to `<folder>/shard=<n>/file_key=<key>`.

    Each shard is written by one task and committed with one rename, regardless of its ticker count.
    The task count is fixed because the cost is dominated by opening files, not by data volume.
    """
    num_shards = max(MIN_SHARDS, shuffle_partitions(bars.sparkSession))
    aligned_df = add_missing_columns(bars, schemas.BARS).select(*schemas.BARS.names)
    sorted_df = aligned_df.repartition(num_shards, "ticker").sortWithinPartitions(
        *schemas.BAR_KEY
    )
    write_shards(
        sorted_df.withColumn("shard", F.pmod(F.hash("ticker"), F.lit(num_shards))),
        folder,
    )


def partition_into_sorted_shards(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Range-partition tracked bars by ticker, one `shard` per partition, sorted by ticker and date.

    This layout suits both `write_shards` and `write_csv`. Range boundaries come from `universe`,
    because sampling the bars would compute them twice.
    """
    required_shards = math.ceil(universe.count() / TICKERS_PER_SHARD)
    num_shards = max(
        MIN_SHARDS, bars.sparkSession.sparkContext.defaultParallelism, required_shards
    )
    tickers_df = (
        universe.select("ticker").distinct().repartitionByRange(num_shards, "ticker")
    )
    shard_lookup_df = broadcast_if_small(
        tickers_df.withColumn("shard", F.spark_partition_id())
    )
    max_shard_id = shard_lookup_df.agg(F.max("shard")).first()[0] or 0
    sharded_df = bars.join(shard_lookup_df, "ticker").repartitionById(
        max_shard_id + 1, "shard"
    )
    return sharded_df.sortWithinPartitions(*schemas.BAR_KEY)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Like `write_ticker_files`, for bars partitioned by `shard` and sorted by ticker and date."""
    keyed_df = _cast_timestamps_to_string(sharded_df).withColumn(
        "file_key", _folder_name()
    )
    target = Folder(sharded_df.sparkSession, folder)
    if target.mounted_path:
        _write_to_mount(keyed_df, target)
    else:
        sorted_df = keyed_df.sortWithinPartitions("shard", "file_key", "date")
        sorted_df.write.options(**_DIALECT).partitionBy("shard", "file_key").csv(folder)


def write_by_ticker(bars: DataFrame, store: str, keep_others: bool = True) -> None:
    """Publish one CSV per ticker, replacing any existing files for those tickers.

    To compact incremental writes, write the result of `read_by_ticker` with `keep_others=False`.
    """
    output = VersionedOutput(bars.sparkSession, store)
    with output.publishing(amend=keep_others) as folder:
        write_ticker_files(bars, f"{folder}/{BY_TICKER}")
        if keep_others and output.folders():
            bars.select("ticker").distinct().write.parquet(f"{folder}/{_REWRITTEN}")


def read_by_ticker(spark: SparkSession, store: str) -> DataFrame:
    """Read each ticker's bars from the latest write containing it. Accepts extraction output."""
    folders = VersionedOutput(spark, store).folders()
    version_dfs = [
        _scan_ticker_files(Folder(spark, folder) / BY_TICKER).withColumn(
            "write_no", F.lit(index)
        )
        for index, folder in enumerate(folders)
    ]
    if not version_dfs:
        raise DataQualityError(f"No per-ticker files have been published at {store}")

    def read_tickers(index: int) -> DataFrame:
        manifest = Folder(spark, f"{folders[index]}/{_REWRITTEN}")
        df = (
            spark.read.parquet(manifest.path)
            if manifest.exists()
            else version_dfs[index]
        )
        return df.select("ticker", F.lit(index).alias("write_no"))

    bars = reduce(DataFrame.union, version_dfs)
    if update_dfs := [read_tickers(index) for index in range(1, len(version_dfs))]:
        by_ticker = reduce(DataFrame.union, update_dfs).groupBy(
            F.col("ticker").alias("rewritten")
        )
        latest_writes_df = broadcast_if_small(
            by_ticker.agg(F.max("write_no").alias("last_write"))
        )
        stale = (F.col("ticker") == F.col("rewritten")) & (
            F.col("write_no") < F.col("last_write")
        )
        bars = bars.join(latest_writes_df, stale, "left_anti")
    return bars.drop("write_no")


def file_key() -> Column:
    """Return the ticker as used in file names, with each `.` replaced by `_`."""
    return F.replace("ticker", F.lit("."), F.lit("_"))


def _write_to_mount(keyed_df: DataFrame, target: Folder) -> None:
    """Write partitioned CSV files using Spark's serialization but bypassing Hadoop's streams.

    Without its native library, Hadoop spawns a `chmod` process for every folder, file and checksum
    on a mounted disk, which takes far longer than writing a ticker's rows.
    """
    if target.exists():
        raise FileExistsError(target.path)
    target.create()
    line = F.to_csv(F.struct(*schemas.BARS.names), _DIALECT)
    stage_shards = partial(draft_shards, folder=target.mounted_path, header=_BAR_HEADER)
    lines_df = keyed_df.select("shard", "file_key", line.alias("line"))
    for shard, temp_name in lines_df.mapInArrow(
        stage_shards, "shard long, draft string"
    ).collect():
        (target / temp_name).move_to(target / f"shard={shard}")


def _scan_ticker_files(source: Folder) -> DataFrame:
    """Read per-ticker CSVs. On a mount, one task per shard lists the files, not the driver."""
    spark = source.spark
    mount_path = source.mounted_path
    shard_paths = (
        [f"{mount_path}/{name}" for name in source.names()] if mount_path else []
    )
    if not shard_paths:
        return spark.read.schema(schemas.BARS).options(**_READ_OPTIONS).csv(source.path)
    shard_ids_df = spark.range(len(shard_paths), numPartitions=len(shard_paths))
    lines_df = shard_ids_df.select(
        F.lit(shard_paths)[F.col("id")].alias("shard")
    ).mapInArrow(partial(shard_records, header=_BAR_HEADER), "line binary")
    bar = F.from_csv(
        F.col("line").cast(schemas.TEXT), schemas.BARS.simpleString(), _READ_OPTIONS
    )
    return lines_df.select(F.inline(F.array(bar)))


def _folder_name() -> Column:
    # A.B and A_B share a file key, so ambiguous tickers get a hex suffix to avoid collisions.
    is_ambiguous = F.col("ticker").rlike("[_~]")
    name = F.concat_ws("~", file_key(), F.when(is_ambiguous, F.hex("ticker")))
    return F.when(F.col("ticker") != "", name).otherwise(_NULL_PARTITION)


def _cast_timestamps_to_string(df: DataFrame) -> DataFrame:
    # Casting emits fractional seconds only when they are nonzero, which no format pattern can do.
    timestamp_columns = [
        field.name for field in df.schema if field.dataType == schemas.TIMESTAMP
    ]
    return df.withColumns(
        {name: F.col(name).cast(schemas.TEXT) for name in timestamp_columns}
    )


def _parse_text(text: Column, kind: DataType) -> Column:
    return text if kind == schemas.TEXT else _PARSERS[kind](text).try_cast(kind)
