"""Split tokenised documents into pieces and pack them into fixed-size sequences."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
)
from barlytics.llm.best_fit import Placement, plan_placements
from barlytics.llm.encoding import Encoder, Vocabulary
from barlytics.llm.frames import iter_text_batches, sanitize_text
from barlytics.session import materialize_as_parquet, shuffle_partitions

SEQUENCE_CAPACITY = 1024
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class DocumentSplitter:
    """Encodes documents, appends `end_id` and splits only those longer than `capacity`.

    The first piece holds the remainder and all later pieces are full, so splitting never isolates
    the end token. A null or empty text produces a single piece containing only the end token.
    """

    vocabulary: Vocabulary
    end_id: int
    capacity: int = SEQUENCE_CAPACITY

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(self.vocabulary)
        for batch in iter_text_batches(batches):
            token_ids, bounds = encoder.ids(batch["text"])
            doc_lengths = np.diff(bounds) + 1
            piece_counts = -(-doc_lengths // self.capacity)
            rows = bounds_to_row_indices(sizes_to_bounds(piece_counts))
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[rows]
                - (piece_counts[rows] - 1 - piece_indices) * self.capacity
            )
            starts = np.maximum(ends - self.capacity, 0)
            terminated_ids = np.insert(token_ids, bounds[1:], self.end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": to_binary_array(
                        sizes_to_bounds(ends - starts), terminated_ids
                    ),
                }
            )


def split_documents(docs: DataFrame, splitter: DocumentSplitter) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece`, `start`, `length`, `ids` (little-endian uint32).

    Each input row is treated as a separate document, including duplicates and rows with a null id.
    Columns other than `doc_id` and `text` are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(lambda batches: splitter(batches), PIECES_SCHEMA)


def pack_best_fit(
    items: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add `sequence_id` and `offset` using global best-fit decreasing bin packing on `length`.

    The plan is built from a length histogram, so at most `capacity` counts are collected to the
    driver. Each item is then joined to its slot by its rank among items of the same length. The
    result is as dense as single-machine packing and independent of how `items` is partitioned,
    since ties are broken by a hash of `keys`.

    Rows with a null or non-positive length get a null `sequence_id` and `offset`. A length above
    `capacity` raises an error. Existing `sequence_id` and `offset` columns are overwritten.
    """
    spark = items.sparkSession
    shard = F.pmod(F.xxhash64(*keys), F.lit(shuffle_partitions(spark)))
    sharded = materialize_as_parquet(items, "pieces").select(
        F.struct("*").alias("item"), F.col("length").cast("long"), shard.alias("shard")
    )
    by_length = sharded.filter(F.col("length") > 0).groupBy(
        F.least("length", F.lit(capacity + 1))
    )
    placements = plan_placements(dict(by_length.count().collect()), capacity)
    plan_columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = spark.createDataFrame(pa.table(dict(zip(Placement._fields, plan_columns))))

    ranked = _rank_within_length(sharded, keys)
    relative_rank = F.col("rank") - F.col("first_rank")
    # Safe to broadcast: the plan's size is bounded by the capacity, regardless of the item count.
    assigned = ranked.join(
        F.broadcast(plan),
        (ranked["length"] == plan["length"])
        & (relative_rank >= 0)
        & (relative_rank < F.col("items")),
        "left",
    )
    passthrough_columns = [
        name for name in items.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return assigned.select(
        *(F.col("item")[name].alias(name) for name in passthrough_columns),
        (F.col("first_bin") + F.expr("(rank - first_rank) div per_bin")).alias(
            "sequence_id"
        ),
        (F.col("filled") + relative_rank % F.col("per_bin") * plan["length"]).alias(
            "offset"
        ),
    )


def _rank_within_length(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank items of each length from 0. Sharded to avoid skew, as half may be full-length."""
    shard_counts = items.groupBy("length", "shard").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_offsets = shard_counts.select(
        "length", "shard", (cumulative_count - F.col("count")).alias("ahead")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        *(F.col("item")[key] for key in keys)
    )
    return items.join(shard_offsets, ["length", "shard"], "left").select(
        "item",
        "length",
        (F.col("ahead") + F.row_number().over(shard_window) - 1).alias("rank"),
    )
