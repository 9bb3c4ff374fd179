"""Read the Parquet tables of a text corpus from a single folder."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def held_out() -> Column:
    """Return a predicate for the fold held out from training. Null for a null `doc_id`."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
        == HELD_OUT_FOLD
    )


@dataclass(frozen=True)
class Corpus:
    """A folder with one `<table>.parquet` file or directory per table."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: `doc_id`, `text`, `lang`, `source` and `n_chars`.

        The table is repartitioned if it has too few partitions to use all cores.
        """
        docs = self._read("documents")
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            docs.repartition(parallelism)
            if docs.rdd.getNumPartitions() < parallelism
            else docs
        )

    def labels(self) -> DataFrame:
        """Read the document labels: `doc_id` and `toxic` (0 or 1)."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training: `item_id` and `text`."""
        return self._read("benchmark")

    def conversations(self) -> DataFrame:
        """Read the conversations, one row per turn: `conv_id`, `turn`, `role` and `text`."""
        return self._read("conversations")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
