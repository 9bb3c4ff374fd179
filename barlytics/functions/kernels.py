"""Executor-side kernels that process Arrow batches where column expressions are insufficient.

This module imports nothing else from the package and is pickled by value with each task, so
executors need NumPy, pandas and PyArrow but do not need this library installed.
"""

import re
import sys
import uuid
from collections.abc import Iterator, Mapping
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Punctuation that Spark also leaves unescaped in partition directory names.
_SAFE_NAME_CHARS = " !$&()+,;<>@`|}"

# A line break ends a CSV record unless it is inside quotes.
_CSV_RECORD_PATTERN = re.compile(rb'(?:[^"\r\n]+|"[^"]*"?)+')
_RECORDS_PER_BATCH = 10_000


def draft_shards(
    batches: Iterator[pa.RecordBatch], folder: str, header: str
) -> Iterator[pa.RecordBatch]:
    """Append each `line` to a staged CSV file, with a header, for its `shard` and `file_key`.

    Input sorted by these keys performs best. Each task attempt writes to its own hidden staging
    directories and yields each `shard` with its staging directory name in `draft`.
    """
    attempt_id = uuid.uuid4().hex
    file_name = f"part-{TaskContext.get().partitionId():05d}-{attempt_id}.csv"
    staging_dirs = {}
    for batch in filter(len, batches):
        keys = batch.select(["shard", "file_key"])
        run_ends = np.union1d(
            *[pc.run_end_encode(values).run_ends for values in keys.columns]
        )
        bounds = pa.array([0, *run_ends], pa.int32())
        runs = pa.ListArray.from_arrays(bounds, batch["line"].cast(pa.binary()))
        run_keys = keys.take(bounds[:-1]).to_pydict().values()
        for shard, key, text in zip(
            *run_keys, pc.binary_join(runs, b"\n").to_pylist(), strict=True
        ):
            staging_dir = staging_dirs.setdefault(shard, f"_draft-{shard}-{attempt_id}")
            partition_dir = Path(
                folder, staging_dir, f"file_key={quote(key, _SAFE_NAME_CHARS)}"
            )
            partition_dir.mkdir(parents=True, exist_ok=True)
            with (partition_dir / file_name).open("ab") as file:
                if not file.tell():
                    file.write(f"{header}\n".encode())
                file.write(text + b"\n")
    if staging_dirs:
        yield pa.record_batch(
            {"shard": list(staging_dirs), "draft": list(staging_dirs.values())}
        )


def shard_records(
    batches: Iterator[pa.RecordBatch], header: str
) -> Iterator[pa.RecordBatch]:
    """Read the CSV files under each `shard` directory as raw `line` values, validating headers."""
    shards = (shard for batch in batches for shard in batch["shard"].to_pylist())
    partition_dirs = (
        path for shard in shards for path in Path(shard).iterdir() if path.is_dir()
    )
    files = (
        file
        for path in partition_dirs
        for file in path.iterdir()
        if file.name[0] not in "._"
    )
    lines = []
    for file in files:
        records = _CSV_RECORD_PATTERN.findall(file.read_bytes())
        if records and records[0].decode("utf-8-sig").lower() != header:
            raise ValueError(f"{file} does not start with the header {header}")
        lines += records[1:]
        if len(lines) >= _RECORDS_PER_BATCH:
            yield pa.record_batch({"line": lines})
            lines = []
    if lines:
        yield pa.record_batch({"line": lines})


def smooth_columns(
    batches: Iterator[pa.RecordBatch], rates: Mapping[str, float], starts: str
) -> Iterator[pa.RecordBatch]:
    """Apply exponential smoothing to each column in `rates`, resetting where `starts` is true.

    The last smoothed value of a batch is prepended to the next, so a series can span many batches.
    """
    last_values = dict.fromkeys(rates, np.nan)
    for batch in batches:
        reset_mask = np.r_[True, batch[starts].to_numpy(zero_copy_only=False)]
        for name, alpha in rates.items():
            values = np.r_[
                last_values[name], batch[name].to_numpy(zero_copy_only=False)
            ]
            smoothed = _compute_ewma(values, alpha, reset_mask)
            last_values[name] = smoothed[-1]
            column_index = batch.schema.get_field_index(name)
            batch = batch.set_column(
                column_index, name, pa.array(smoothed[1:], from_pandas=True)
            )
        yield batch


def _compute_ewma(
    values: np.ndarray, alpha: float, reset_mask: np.ndarray
) -> np.ndarray:
    """Compute the EWMA recurrence `y[t] = y[t-1] + alpha * (values[t] - y[t-1])`.

    Resets where `reset_mask` is true and after a NaN. A prefix scan doubles the number of
    preceding rows covered on each pass, which avoids a per-row loop.
    """
    missing = np.isnan(values)
    decay = np.where(reset_mask | np.roll(missing, 1), 0.0, 1 - alpha)
    smoothed = np.where(missing, 0.0, values) * (1 - decay)
    stride = 1
    while decay.any():
        smoothed[stride:] += decay[stride:] * smoothed[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return np.where(missing, np.nan, smoothed)


def clip_outliers(units: np.ndarray, owners: np.ndarray, deviations: int) -> np.ndarray:
    """Iteratively sigma-clip each group at `deviations` standard deviations from its mean.

    Returns the iteration that removed each value, or 0 if it was retained. `owners` holds sorted
    group IDs, and all groups are processed together. The integer-valued `units` are compared in
    floating point, with an exact integer fallback for borderline cases, so a value exactly on the
    threshold is retained.
    """
    removed_at = np.zeros(len(units), np.int32)
    active = np.arange(len(units))
    iteration = 0
    while len(active):
        iteration += 1
        starts = np.flatnonzero(np.diff(owners[active], prepend=-1))
        is_outlier = _flag_outliers(units[active], starts, deviations)
        removed_at[active[is_outlier]] = iteration
        active = active[
            ~is_outlier & np.isin(owners[active], owners[active[is_outlier]])
        ]
    return removed_at


def _flag_outliers(
    values: np.ndarray, starts: np.ndarray, deviations: int
) -> np.ndarray:
    sizes = np.diff(starts, append=len(values))
    group_ids = np.repeat(np.arange(len(starts)), sizes)
    with np.errstate(over="ignore", invalid="ignore"):
        shifted = values - values[starts][group_ids]
        squares = (shifted - (np.add.reduceat(shifted, starts) / sizes)[group_ids]) ** 2
        limit = deviations**2 * np.add.reduceat(squares, starts)[group_ids]
        excess = squares * (sizes - 1)[group_ids] - limit
        is_outlier = excess > 0
        is_reliable = np.isfinite(excess) & (np.abs(excess) >= 1e-9 * limit)
    for group_id in np.unique(group_ids[~is_reliable]):
        count = int(sizes[group_id])
        group_slice = slice(starts[group_id], starts[group_id] + count)
        exact_values = [int(value) for value in values[group_slice]]
        total = sum(exact_values)
        exact_squares = [(count * value - total) ** 2 for value in exact_values]
        exact_limit = deviations**2 * sum(exact_squares)
        is_outlier[group_slice] = [
            square * (count - 1) > exact_limit for square in exact_squares
        ]
    return is_outlier


def build_unit_vectors(
    day_indices: pd.Series, returns: pd.Series, width: int
) -> np.ndarray:
    """Convert sparse return vectors to a dense matrix with L2-normalized rows."""
    matrix = np.zeros((len(day_indices), width))
    row_indices = np.repeat(np.arange(len(day_indices)), day_indices.map(len))
    matrix[row_indices, np.concatenate(day_indices.tolist())] = np.concatenate(
        returns.tolist()
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_lsh_keys(
    vectors: np.ndarray, num_bands: int, num_bits: int, seed: int
) -> np.ndarray:
    """Compute a random-hyperplane LSH key of `num_bits` bits for each vector and band."""
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], num_bands * num_bits)
    )
    sign_bits = (vectors @ hyperplanes > 0).reshape(len(vectors), num_bands, num_bits)
    return sign_bits @ (1 << np.arange(num_bits))


def quantize_vectors(vectors: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Quantize unit vectors to int8 and return their bytes and angular quantization errors."""
    quantized = np.rint(vectors * 127 / np.abs(vectors).max(axis=1, keepdims=True))
    cosines = (quantized * vectors).sum(axis=1) / np.linalg.norm(quantized, axis=1)
    return [row.tobytes() for row in quantized.astype(np.int8)], np.arccos(
        cosines.clip(max=1)
    )


def flag_similarity_candidates(tile: pd.DataFrame, threshold: float) -> np.ndarray:
    """Flag the rows of a tile that are candidates for `similar_rows`, using quantized vectors.

    Angles obey the triangle inequality, so allowing for each vector's quantization error
    guarantees no false negatives.
    """
    vectors = np.frombuffer(b"".join(tile["coarse"]), np.int8).reshape(len(tile), -1)
    vectors = vectors[:, vectors.any(axis=0)].astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    max_angle = min(np.pi, np.arccos(threshold) + 2 * tile["error"].max())
    tolerance = vectors.shape[1] * np.finfo(np.float32).eps
    a, b, _ = _find_similar_pairs(tile, vectors, np.cos(max_angle) - tolerance)
    return np.bincount(np.r_[a, b], minlength=len(tile)) > 0


def similar_rows(
    tile: pd.DataFrame, width: int, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the row pairs in a tile with a cosine similarity of at least `threshold`.

    Returns the lower row indices, higher row indices and similarities. A tile with two different
    chunks only compares rows across the chunks, not within them.
    """
    vectors = build_unit_vectors(tile["days"], tile["returns"], width)
    return _find_similar_pairs(tile, vectors[:, vectors.any(axis=0)], threshold)


def _find_similar_pairs(
    tile: pd.DataFrame, vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    left = np.flatnonzero(tile["chunk"] == tile["low_chunk"])
    right = np.flatnonzero(tile["chunk"] == tile["high_chunk"])
    cosines = vectors[left] @ vectors[right].T
    is_similar = cosines >= threshold
    if np.array_equal(left, right):
        is_similar = np.triu(is_similar, 1)
    i, j = np.nonzero(is_similar)
    return (
        np.minimum(left[i], right[j]),
        np.maximum(left[i], right[j]),
        cosines[i, j].clip(max=1),
    )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root
