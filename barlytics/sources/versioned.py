"""A copy-on-write Parquet table that supports merges with concurrent readers.

Spark's overwrite mode deletes before it writes, so a job that fails midway loses data. Here each
change is written to a new folder, then a small commit record maps each partition to its folder.
Readers see the previous version until the commit, and unaffected partitions are not rewritten.
This suits updates clustered in time; for scattered updates, see `barlytics.sources.layered`.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlytics.sources.files import Folder, CommitLog


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partitioning scheme.

    `partition` is a SQL expression with a bounded set of integer values. With `gather`, rows are
    rebalanced before writing, which limits the file count while still splitting large partitions.
    """

    partition: str = "0"
    gather: bool = False


UNPARTITIONED = PartitionSpec()


def partition_by_year(column: str) -> PartitionSpec:
    """Return a spec with one partition per calendar year."""
    return PartitionSpec(f"year({column})", gather=True)


def partition_by_week(column: str) -> PartitionSpec:
    """Return a spec with seven-day partitions of a date or timezone-naive timestamp column."""
    return PartitionSpec(f"unix_date(CAST({column} AS DATE)) DIV 7", gather=True)


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table version. `folders` maps each partition to its relative path."""

    layout: PartitionSpec
    number: int = 0
    batch_id: int | None = None
    folders: dict[str, str] = field(default_factory=dict)


class VersionedTable:
    """A table at `location`, empty until the first write, which fixes its partition spec."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        layout: PartitionSpec = UNPARTITIONED,
    ):
        self.spark = spark
        self.schema = schema
        self._root = Folder(spark, location)
        self._data = self._root / "data"
        self._journal = CommitLog(self._root / "versions")
        self._empty = TableVersion(layout)

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        record = self._journal.last()
        return (
            TableVersion(PartitionSpec(**record.pop("layout")), **record)
            if record
            else self._empty
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        folders = self.version().folders
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        return self._read([folders[partition] for partition in sorted(selected)])

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of `df`."""
        partitions_df = df.select(F.expr(self.version().layout.partition)).distinct()
        return {str(partition) for (partition,) in partitions_df.collect()}

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int | None = None,
        approve: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Atomically overwrite the table, or the given partitions, with `df`.

        `approve` is called to validate the written rows, and may raise to abort the commit.
        """
        current = self.version()
        staged = self._write(df, current)
        if approve is not None:
            approve(self._read(staged.values()))
        retained = {}
        if partitions is not None:
            if unexpected := staged.keys() - set(partitions):
                raise ValueError(
                    f"Rows lie outside the replaced partitions: {sorted(unexpected)}"
                )
            retained = {
                key: path
                for key, path in current.folders.items()
                if key not in partitions
            }
        next_version = TableVersion(
            current.layout, current.number + 1, batch_id, retained | staged
        )
        self._journal.add(asdict(next_version), next_version.number)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite partitions affected by `updates_df` with `merge_fn(existing_df, updates_df)`.

        Skips a `batch_id` that was just merged, as a stream replays its last batch after a crash.
        """
        current = self.version()
        if batch_id is not None and batch_id == current.batch_id:
            return
        partitions = self.partitions_of(updates_df) if current.folders else None
        self.replace(merge_fn(self.read(partitions), updates_df), partitions, batch_id)

    def superseded_folders(self) -> list[str]:
        """Return data folders not referenced by the current version, for retention cleanup."""
        current = self.version()
        referenced = {folder.partition("/")[0] for folder in current.folders.values()}
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in referenced and int(name.partition("-")[0]) <= current.number
        ]

    def _read(self, folders: Collection[str]) -> DataFrame:
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, current: TableVersion) -> dict[str, str]:
        name = f"{current.number + 1}-{uuid.uuid4().hex}"
        target = self._data / name
        df = df.to(self.schema)
        if current.layout == UNPARTITIONED:
            df.write.parquet(target.path)
            return {UNPARTITIONED.partition: name}
        partitioned_df = df.withColumn("part", F.expr(current.layout.partition))
        if current.layout.gather:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(target.path)
        return {part.removeprefix("part="): f"{name}/{part}" for part in target.names()}
