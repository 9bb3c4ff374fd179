"""Base class for streaming jobs with a landing folder, a checkpoint and a persisted result.

No job uses a watermark, because late quotes must never be dropped. State is therefore stored in
versioned tables rather than in Spark's state store, and merge results are independent of arrival
order and batch boundaries.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from barlytics.sources.files import Folder
from barlytics.sources.layered import LayeredTable


@dataclass(eq=False)
class LandingJob(ABC):
    """Ingests each Parquet file under `landing` once. Checkpoints and tables go to `location`."""

    input_schema: ClassVar[StructType]

    spark: SparkSession
    landing: str
    location: str

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the stored result. Replaying the last one must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process the files that have landed since the last run, then stop."""
        self._writer(files_per_batch).trigger(
            availableNow=True
        ).start().awaitTermination()

    def follow(
        self, interval: str, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Process new files every `interval`, such as '5 minutes', until stopped."""
        return self._writer(files_per_batch).trigger(processingTime=interval).start()

    def compact(self) -> None:
        """Compact each table into a single layer to speed up reads."""
        for table in vars(self).values():
            if isinstance(table, LayeredTable):
                table.compact()

    def _table(
        self, name: str, schema: StructType, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> LayeredTable:
        return LayeredTable(self.spark, f"{self.location}/{name}", schema, reduce_fn)

    def _writer(self, files_per_batch: int | None) -> DataStreamWriter:
        Folder(self.spark, self.landing).create()
        reader = self.spark.readStream.schema(self.input_schema).option(
            "recursiveFileLookup", True
        )
        # By default, Spark skips late files whose modification time is more than a week old.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(self.landing).writeStream.foreachBatch(self.process)
        return writer.option("checkpointLocation", f"{self.location}/progress")


def backfill(job: LandingJob, archive_df: DataFrame, num_chunks: int = 2) -> DataFrame:
    """Replay an entire archived table through a job and return the job's result.

    Rows land in `num_chunks` chunks, in no particular order, and the job resumes from its
    checkpoint for each chunk. This bounds the batch size, as files arriving over time would.
    """
    backfill_id = f"backfill-{uuid.uuid4().hex}"
    staging = Folder(job.spark, job.location) / backfill_id
    chunk_id = F.pmod(F.xxhash64(*archive_df.columns), F.lit(num_chunks))
    archive_df.withColumn("delivery", chunk_id).write.partitionBy("delivery").parquet(
        staging.path
    )
    landing = Folder(job.spark, job.landing) / backfill_id
    for name in staging.names():
        (staging / name).move_to(landing / name.replace("=", "-"))
        job.catch_up()
    return job.read()
