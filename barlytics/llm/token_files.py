"""Read and write packed token sequences for training with variable-length attention.

Sequences are stored as Parquet, one per row, so Spark commits them safely when tasks are retried.
`input_ids` and `position_ids` hold fixed-width little-endian integers, so each column's buffer can
be viewed as an id matrix without conversion.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    to_list_array,
    concat_ranges,
    get_byte_buffers,
)
from barlytics.llm.best_fit import assign_bins
from barlytics.llm.frames import sanitize_text
from barlytics.llm.packing import DocumentSplitter
from barlytics.sources.files import Folder

SEQUENCES_SCHEMA = (
    "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, starts array<long>"
)
LAYOUT_FILE = "_layout.json"

# Chunks are packed in pools of about 64 MB, which leaves one partially filled sequence in 16,000.
POOL_TOKENS = 1 << 24
TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenFileLayout:
    """Metadata needed to decode token files. Types are NumPy dtype strings, such as `<u2`."""

    capacity: int
    id_type: str
    position_type: str
    end_id: int
    pad_id: int


@dataclass(frozen=True)
class TrainingBatch:
    """A training batch. `cu_seqlens` holds the segment boundaries in the flattened matrix.

    Each row's padding forms a separate segment, where `mask` is false.
    """

    input_ids: np.ndarray
    position_ids: np.ndarray
    mask: np.ndarray
    cu_seqlens: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    splitter: DocumentSplitter,
    pad_id: int = 0,
    pool_tokens: int = POOL_TOKENS,
) -> None:
    """Tokenize, split and pack all documents, and write the sequences to a new directory.

    Each sequence has `sequence_id`, `n_tokens`, padded `input_ids`, `position_ids` that reset at
    each segment, cumulative segment lengths (`cu_seqlens`), and each segment's source document
    (`doc_ids`) and offset within it (`starts`). No token is dropped or duplicated.

    Each task packs its own chunks with best-fit decreasing, one pool at a time, so token ids are
    never shuffled. If the input is sorted by length, repartition it first. Use `pack_best_fit` to
    plan packing across the whole corpus.

    Every input row is treated as a document, including duplicates and rows with a null id. Null
    text is treated as empty and other columns are ignored. Empty input produces a directory with
    no sequences.
    """
    max_token_id = max(
        splitter.vocabulary.tokenizer().get_vocab_size() - 1, splitter.end_id, pad_id
    )
    layout = TokenFileLayout(
        splitter.capacity,
        _select_uint_dtype(max_token_id),
        _select_uint_dtype(splitter.capacity),
        splitter.end_id,
        pad_id,
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _iter_pools(splitter(batches), pool_tokens):
            yield from _pack_sequences(pool, layout)

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sequences = texts.mapInArrow(pack_partition, SEQUENCES_SCHEMA)
    sequences_with_id = sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )
    sequences_with_id.write.option("parquet.enable.dictionary", "false").parquet(path)
    Folder(docs.sparkSession, path).add_text(LAYOUT_FILE, json.dumps(asdict(layout)))


def read_token_files(
    spark: SparkSession, path: str
) -> tuple[DataFrame, TokenFileLayout]:
    """Read the sequences and their layout from a directory of token files."""
    layout = TokenFileLayout(**json.loads(Folder(spark, path).read_text(LAYOUT_FILE)))
    return (
        spark.read.schema(f"sequence_id long, {SEQUENCES_SCHEMA}").parquet(path),
        layout,
    )


def unpack_segments(sequences: DataFrame, layout: TokenFileLayout) -> DataFrame:
    """Explode sequences into one row per segment, with `doc_id`, `start` and binary `ids`."""
    bytes_per_id = np.dtype(layout.id_type).itemsize
    segments = sequences.select("*", F.posexplode("doc_ids").alias("segment", "doc_id"))
    begin, end = (F.col("cu_seqlens")[F.col("segment") + offset] for offset in (0, 1))
    return segments.select(
        "doc_id",
        F.col("starts")[F.col("segment")].alias("start"),
        F.substring(
            "input_ids", begin * bytes_per_id + 1, (end - begin) * bytes_per_id
        ).alias("ids"),
    )


def load_training_batch(
    batch: pa.RecordBatch, layout: TokenFileLayout
) -> TrainingBatch:
    """Expose a PyArrow batch of sequences as NumPy arrays for model input."""
    ids = get_byte_buffers(batch["input_ids"])[0].view(layout.id_type)
    positions = get_byte_buffers(batch["position_ids"])[0].view(layout.position_type)
    shape = (len(batch), layout.capacity)
    return TrainingBatch(
        ids.reshape(shape),
        positions.reshape(shape),
        np.arange(layout.capacity) < batch["n_tokens"].to_numpy()[:, None],
        np.r_[np.flatnonzero(positions == 0), positions.size].astype(np.int32),
    )


def _select_uint_dtype(max_value: int) -> str:
    return "<u2" if max_value < 1 << 16 else "<u4"


def _iter_pools(
    chunk_batches: Iterator[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_tokens = [], 0
    for batch in chunk_batches:
        buffer.append(batch)
        num_tokens += batch["length"].to_numpy().sum()
        if num_tokens >= pool_tokens:
            pool = pa.concat_batches(buffer)
            buffer = []
            num_tokens = 0
            yield pool
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_sequences(
    pool: pa.RecordBatch, layout: TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    bins, offsets = assign_bins(pool["length"].to_numpy(), layout.capacity)
    order = np.lexsort((offsets, bins))
    bounds = sizes_to_bounds(np.bincount(bins))
    batch_size = max(1, TOKENS_PER_BATCH // layout.capacity)
    for start in range(0, len(bounds) - 1, batch_size):
        batch_bounds = bounds[start : start + batch_size + 1]
        indices = order[batch_bounds[0] : batch_bounds[-1]]
        yield _build_sequence_batch(
            pool.take(indices), offsets[indices], batch_bounds - batch_bounds[0], layout
        )


def _build_sequence_batch(
    chunks: pa.RecordBatch,
    offsets: np.ndarray,
    bounds: np.ndarray,
    layout: TokenFileLayout,
) -> pa.RecordBatch:
    """Build a batch of padded sequences from chunks sorted by sequence and offset."""
    lengths = chunks["length"].to_numpy()
    ends = (offsets + lengths).astype(np.int32)
    token_counts = ends[bounds[1:] - 1]
    pad_offsets = np.arange(layout.capacity, dtype=np.int32) - token_counts[:, None]
    ids = np.full(pad_offsets.shape, layout.pad_id, layout.id_type)
    ids[pad_offsets < 0] = get_byte_buffers(chunks["ids"])[0].view("<u4")
    positions = pad_offsets.astype(layout.position_type)
    positions[pad_offsets < 0] = concat_ranges(np.zeros_like(lengths), lengths)
    row_bounds = np.arange(len(bounds)) * layout.capacity
    return pa.record_batch(
        {
            "n_tokens": token_counts,
            "input_ids": to_binary_array(row_bounds, ids.ravel()),
            "position_ids": to_binary_array(row_bounds, positions.ravel()),
            "cu_seqlens": to_list_array(
                bounds + np.arange(len(bounds)), np.insert(ends, bounds[:-1], 0)
            ),
            "doc_ids": to_list_array(bounds, chunks["doc_id"]),
            "starts": to_list_array(bounds, chunks["start"]),
        }
    )
