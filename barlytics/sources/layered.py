"""A merge-on-read Parquet table whose write cost scales with batch size, not table size.

Each batch is reduced, written as a new layer and then committed with a small log record. Readers
apply the same reduction across all layers. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlytics.sources.files import Folder, CommitLog

# Above this many layers, the newest layers are compacted into one.
MAX_LAYERS = 24

# Maximum number of keys to push down as a scan filter, which lets Parquet skip unrelated pages.
MAX_PUSHED_KEYS = 200


class LayeredTable:
    """A merge-on-read table at `location`, empty until the first write.

    `reduce_fn` deduplicates or aggregates rows of the schema, such as keeping the latest per key.
    Reducing subsets and then their union must give the same result as reducing all rows at once.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.schema = schema
        self._reduce = reduce_fn
        self._data = Folder(spark, location) / "data"
        self._journal = CommitLog(Folder(spark, location) / "versions")

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._state()["number"]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read an immutable snapshot, optionally filtered by the single column of `keys_df`."""
        layers = self._state()["layers"]
        df = self._read(layers)
        if keys_df is not None:
            df = _filter_by_keys(df, keys_df)
        return (self._reduce(df) if len(layers) > 1 else df).select(*self.schema.names)

    def merge(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge rows into the table atomically.

        Skips a `batch_id` that was just merged, as a stream replays its last batch after a crash.
        """
        state = self._state()
        if batch_id is not None and batch_id == state["batch_id"]:
            return
        self._publish({**state, "batch_id": batch_id}, state["layers"], updates_df)
        if len(state["layers"]) >= MAX_LAYERS:
            self.compact(keep=self._outweighing_layers())

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`."""
        self._publish(self._state(), [], df)

    def compact(self, keep: int = 0) -> None:
        """Compact all but the oldest `keep` layers into one. Single-layer reads avoid a shuffle."""
        state = self._state()
        if len(state["layers"]) > keep + 1:
            self._publish(
                state, state["layers"][:keep], self._read(state["layers"][keep:])
            )

    def superseded_folders(self) -> list[str]:
        """Return data folders not referenced by the current version, for retention cleanup."""
        state = self._state()
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in state["layers"]
            and int(name.partition("-")[0]) <= state["number"]
        ]

    def _outweighing_layers(self) -> int:
        """Count the oldest layers that are each larger than all newer layers combined.

        Excluding them from compaction means a row is rewritten only when its layer roughly doubles.
        """
        sizes = [(self._data / name).size() for name in self._state()["layers"]]
        compactable_indices = (
            i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
        )
        return next(compactable_indices, len(sizes) - 2)

    def _state(self) -> dict:
        return self._journal.last() or {"number": 0, "batch_id": None, "layers": []}

    def _read(self, layers: list[str]) -> DataFrame:
        paths = [f"{self._data.path}/{name}" for name in layers]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _publish(self, state: dict, retained_layers: list[str], df: DataFrame) -> None:
        version = state["number"] + 1
        name = f"{version}-{uuid.uuid4().hex}"
        self._reduce(df).to(self.schema).write.parquet(f"{self._data.path}/{name}")
        self._journal.add(
            {**state, "number": version, "layers": [*retained_layers, name]}, version
        )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    (key_column,) = keys_df.columns
    key_rows = keys_df.take(MAX_PUSHED_KEYS + 1)
    if len(key_rows) > MAX_PUSHED_KEYS:
        return df.join(keys_df, key_column, "left_semi")
    return df.filter(df[key_column].isin([key for (key,) in key_rows]))
