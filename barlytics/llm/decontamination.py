"""Detect and remove benchmark contamination in training text.

The benchmark's word n-grams are broadcast as a hash set. Tasks hash every n-gram of every document,
look it up, and verify hash matches against the actual words, so the result is exact and the corpus
is never shuffled.

Text is normalised by lower-casing A to Z. A word is a run of those letters, digits and non-ASCII
characters. An n-gram is `window` consecutive words of an item, or the whole item if it is shorter.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    RangeHasher,
    sizes_to_bounds,
    to_list_array,
    concat_ranges,
    get_byte_buffers,
    flag_run_starts,
    to_struct_array,
)
from barlytics.llm.frames import (
    unique_column_name,
    iter_slices,
    sanitize_text,
    with_struct_fields,
    replace_text,
)
from barlytics.llm.text import replace_spans, find_class_runs
from barlytics.session import materialize_as_parquet

WINDOW_WORDS = 10
# The index of this much benchmark text takes about 250 MB in each Python worker.
BYTES_PER_PASS = 32 << 20
HITS_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start: long, end: long>>"
)

# Digits, a to z, and all bytes of non-ASCII characters.
_IS_WORD_BYTE = np.isin(
    np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
)

# A byte buffer and the start and end offsets of each string in it.
_ByteSpans = tuple[bytes, np.ndarray]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans`, given a benchmark of `item_id` and `text`.

    A word is a hit if it is part of any matching n-gram. `spans` holds the runs of hit words as
    code point offsets, and `item_ids` the distinct ids of the matching items, sorted as strings.

    The benchmark's size is checked before it is broadcast. If it exceeds `bytes_per_pass`, it is
    sharded and the corpus is scanned once per shard, with the same result.

    A null text in either input has no words. An item with a null id produces hits but is not
    listed, and rows that share an id count as one item. Documents are scanned independently, and
    the four output columns overwrite existing columns of the same name.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + F.lit(32))).first()[0] or 1
    num_shards = -(-total_bytes // bytes_per_pass)
    shard_key = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    hits_col = unique_column_name(docs, "hits")
    df = docs.withColumn(hits_col, F.lit(None).cast(f"struct<{HITS_SCHEMA}>"))
    for shard_id in range(num_shards):
        if shard_id:
            df = materialize_as_parquet(df, "contamination")
        shard = items.filter(shard_key == shard_id).distinct().toArrow()
        df = df.withColumn(
            hits_col,
            _build_scanner(docs, shard, window)(sanitize_text("text"), hits_col),
        )
    return with_struct_fields(df, F.col(hits_col)).drop(hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, leaving the other rows unchanged."""
    scanned = find_contamination(_wrap_rows_in_struct(docs), benchmark, window)
    return scanned.filter(F.col("n_hit") == 0).select("doc.*")


def redact_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    marker: str = "[REMOVED]",
) -> DataFrame:
    """Return all rows of `docs` with every contaminated span replaced by `marker`.

    The marker prevents the words on either side of a redaction from forming a new n-gram. Clean
    and null texts are unchanged, and `n_chars` is updated if present.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        redacted = [
            text
            and replace_spans(
                text, [(span["start"], span["end"], marker) for span in hits]
            )
            for text, hits in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(redacted, pa.string())

    scanned = find_contamination(_wrap_rows_in_struct(docs), benchmark, window)
    redacted = redact(F.when(F.col("n_hit") > 0, sanitize_text("text")), "spans")
    tmp_col = unique_column_name(docs, "edited")
    return replace_text(
        scanned.select("doc.*", redacted.alias(tmp_col)), F.col(tmp_col)
    ).drop(tmp_col)


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a `doc` struct so its columns are not overwritten."""
    return docs.select("text", F.struct("*").alias("doc"))


class _WordStream:
    """The normalised words of a batch of texts, with the hash and bytes of any word range."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = get_byte_buffers(pc.ascii_lower(texts))
        self.words = find_class_runs(_IS_WORD_BYTE.take(self.data), self.text_bounds)
        self.rows = self.words.rows()
        self.hashes = RangeHasher(
            RangeHasher(self.data)(self.words.starts, self.words.ends)
        )
        self.words_left = self.words.bounds[self.rows + 1] - np.arange(len(self.rows))

    def spelled(self, starts: np.ndarray, ends: np.ndarray) -> _ByteSpans:
        """Return the bytes of the given word ranges, with one space after each word."""
        selected = _coverage_mask(starts, ends, len(self.rows))
        byte_starts = self.words.starts[selected]
        sizes = self.words.ends[selected] - byte_starts
        buffer = np.insert(
            self.data[concat_ranges(byte_starts, sizes)], np.cumsum(sizes), ord(" ")
        )
        offsets = sizes_to_bounds(
            np.where(selected, self.words.ends - self.words.starts + 1, 0)
        )
        return buffer.tobytes(), np.stack([offsets[starts], offsets[ends]], axis=1)


def _byte_spans_equal(left: _ByteSpans, right: _ByteSpans) -> np.ndarray:
    (l_buf, l_spans), (r_buf, r_spans) = left, right
    pairs = zip(l_spans.tolist(), r_spans.tolist())
    return np.fromiter(
        (l_buf[a:b] == r_buf[c:d] for (a, b), (c, d) in pairs), bool, len(l_spans)
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true at positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas)[:-1] > 0


@dataclass(frozen=True)
class _WindowSet:
    """An index of distinct n-grams sorted by hash, each with its bytes and the items containing it.

    `present` is a prefilter on a hash's low bits that rejects most misses before the binary search.
    """

    sizes: np.ndarray
    present: np.ndarray
    hashes: np.ndarray
    spelling: bytes
    spelling_spans: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_WindowSet":
        stream = _WordStream(items["text"].combine_chunks())
        sizes = np.minimum(np.diff(stream.words.bounds), window)[stream.rows]
        starts = np.flatnonzero(stream.words_left >= sizes)
        hashes = stream.hashes(starts, starts + sizes[starts])
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        buffer, spans = stream.spelled(starts, starts + sizes[starts])
        is_new = flag_run_starts(hashes)
        dup_idx = np.flatnonzero(~is_new)
        is_new[dup_idx] = ~_byte_spans_equal(
            (buffer, spans[dup_idx]), (buffer, spans[dup_idx - 1])
        )
        prefilter = np.zeros(1 << max(18, (4 * len(hashes)).bit_length()), bool)
        prefilter[hashes & np.uint64(len(prefilter) - 1)] = True
        return cls(
            np.unique(sizes),
            prefilter,
            hashes[is_new],
            buffer,
            spans[is_new].astype(np.uint32),
            np.r_[np.flatnonzero(is_new), len(is_new)].astype(np.int32),
            stream.rows[starts].astype(np.int32),
            items["item_id"].to_pylist(),
        )

    def occurrences(
        self, stream: _WordStream, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and n-gram index of each verified match of `size` words."""
        starts = np.flatnonzero(stream.words_left >= size)
        hashes = stream.hashes(starts, starts + size)
        candidates = self.present[hashes & np.uint64(len(self.present) - 1)]
        lo, hi = (
            np.searchsorted(self.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        starts = np.repeat(starts[candidates], hi - lo)
        ngram_ids = concat_ranges(lo, hi - lo)
        expected = self.spelling, self.spelling_spans[ngram_ids]
        verified = _byte_spans_equal(stream.spelled(starts, starts + size), expected)
        return starts[verified], ngram_ids[verified]

    def ids_of(self, ngram_ids: np.ndarray) -> set[str]:
        """Return the non-null ids of the items that contain any of the given n-grams."""
        ngram_ids = np.unique(ngram_ids)
        starts = self.item_bounds[ngram_ids]
        items = self.items[
            concat_ranges(starts, self.item_bounds[ngram_ids + 1] - starts)
        ]
        return {self.item_ids[item] for item in np.unique(items).tolist()} - {None}


def _build_scanner(
    docs: DataFrame, items: pa.Table, window: int
) -> Callable[..., Column]:
    """Build a UDF that scans a text for `items` and merges the result with its previous hits."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        vars(_WindowSet.of(items, window))
    )

    @F.arrow_udf(HITS_SCHEMA)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = _WindowSet(**broadcast_index.value)
        for texts, prev_hits in batches:
            for rows in iter_slices(texts):
                yield _scan_texts(texts[rows], prev_hits[rows], index)

    return scan.asNondeterministic()


def _scan_texts(
    texts: pa.Array, prev_hits: pa.StructArray, index: _WindowSet
) -> pa.StructArray:
    stream = _WordStream(texts)
    words, rows = stream.words, stream.rows
    continuation_offsets = np.flatnonzero((stream.data & 0xC0) == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_offsets = to_char_offsets(stream.text_bounds)
    item_ids = [
        set(ids or ()) for ids in pc.struct_field(prev_hits, "item_ids").to_pylist()
    ]
    is_hit = np.zeros(len(rows), bool)
    prev_spans = pc.struct_field(prev_hits, "spans")
    if len(flat_spans := prev_spans.flatten()):
        base_offsets = text_offsets[pc.list_parent_indices(prev_spans).to_numpy()]
        offsets = [
            flat_spans.field(name).to_numpy() + base_offsets
            for name in ("start", "end")
        ]
        is_hit |= _coverage_mask(
            *np.searchsorted(to_char_offsets(words.starts), offsets), len(rows)
        )

    for size in index.sizes.tolist():
        match_starts, ngram_ids = index.occurrences(stream, size)
        is_hit |= _coverage_mask(match_starts, match_starts + size, len(rows))
        bounds = np.searchsorted(match_starts, words.bounds)
        for row in np.flatnonzero(np.diff(bounds)):
            item_ids[row] |= index.ids_of(ngram_ids[bounds[row] : bounds[row + 1]])

    hit_runs = find_class_runs(is_hit, words.bounds)
    base_offsets = text_offsets[hit_runs.rows()]
    starts = to_char_offsets(words.starts[hit_runs.starts]) - base_offsets
    ends = to_char_offsets(words.ends[hit_runs.ends - 1]) - base_offsets
    return to_struct_array(
        n_words=np.diff(words.bounds),
        n_hit=np.bincount(rows[is_hit], minlength=len(texts)),
        item_ids=pa.array([sorted(ids) for ids in item_ids], pa.list_(pa.string())),
        spans=to_list_array(hit_runs.bounds, to_struct_array(start=starts, end=ends)),
    )
