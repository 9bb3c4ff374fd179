"""Find all 64-bit fingerprints within a Hamming radius of each other using permuted block tables.

See Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). Bits are split into blocks.
Fingerprints that differ in at most `radius` bits match in all but that many blocks, so there is one
table for each combination of the remaining blocks, keyed by those bits. Only fingerprints that
share a key are compared, and there are no false negatives.

Fingerprints are deduplicated first, and hot keys are split into tiles of bounded size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import sizes_to_bounds, flag_run_starts
from barlytics.llm.simhash import FINGERPRINT_BITS
from barlytics.operators.components import connected_components
from barlytics.operators.scaling import broadcast_if_small
from barlytics.session import checkpoint_to_shared_folder

ENTRIES_PER_STEP = 1 << 13


@dataclass(frozen=True)
class BlockTables:
    """Search configuration: the Hamming radius, blocks per table key, and tile side length.

    The defaults give ten tables with keys of 25 or 26 bits.
    """

    radius: int = 3
    key_blocks: int = 2
    tile_side: int = 2048

    def masks(self) -> np.ndarray:
        """Return each table's key bitmask. Masking is equivalent to permuting bits to the front."""
        if self.radius < 0 or not 0 < self.key_blocks <= FINGERPRINT_BITS - self.radius:
            raise ValueError("The radius and the key's blocks must fit into 64 bits.")
        blocks = np.array_split(
            np.arange(FINGERPRINT_BITS), self.radius + self.key_blocks
        )
        keys = (
            np.concatenate(key).tolist()
            for key in combinations(blocks, self.key_blocks)
        )
        return np.array([sum(1 << bit for bit in key) for key in keys], np.uint64)


def find_similar_pairs(
    fingerprints: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Return each pair of distinct `fingerprint` values within the radius exactly once.

    The columns are `low`, `high` and `distance`. Null fingerprints are ignored, and duplicates are
    not expanded: join on the fingerprint to get the documents.
    """

    def emit_pairs(
        values: np.ndarray, _: np.ndarray, pairs: np.ndarray
    ) -> pa.RecordBatch:
        low, high = np.sort(values[pairs], axis=0)
        return pa.record_batch({"low": low, "high": high})

    pairs = _search_tiles(fingerprints, tables, emit_pairs, "low long, high long")
    return pairs.withColumn(
        "distance", F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    )


def with_neighbours(
    fingerprints: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Add `n_links` and `class_id` to rows with a `fingerprint`, without building a pair table.

    `n_links` is the number of other rows within the radius, including duplicates. `class_id` is the
    smallest fingerprint in the row's connected component. Both are null for a null fingerprint and
    overwrite existing columns of the same name. The input is read more than once, so it should be
    persisted.
    """

    def count_links(
        values: np.ndarray, counts: np.ndarray, pairs: np.ndarray
    ) -> pa.RecordBatch:
        degree = np.bincount(
            pairs.ravel(), counts[pairs[::-1]].ravel(), len(values)
        ).astype(np.int64)
        linked = np.flatnonzero(degree)
        roots = values[_label_components(pairs, len(values))[linked]]
        return pa.record_batch(
            {"node": values[linked], "root": roots, "near": degree[linked]}
        )

    links = checkpoint_to_shared_folder(
        _search_tiles(
            fingerprints, tables, count_links, "node long, root long, near long"
        )
    )
    nodes = fingerprints.select(
        F.col("fingerprint").alias("node"), F.lit(1).alias("near")
    )
    roots = connected_components(links.drop("near"))
    combined = nodes.unionByName(links.drop("root")).unionByName(
        roots, allowMissingColumns=True
    )
    stats = combined.groupBy("node").agg(
        # Aggregating the join key forces a new shuffle, which lets Spark split skewed partitions.
        F.min("node").alias("fingerprint"),
        (F.sum("near") - 1).alias("n_links"),
        F.min(F.least("root", "node")).alias("class_id"),
    )
    return fingerprints.drop("n_links", "class_id").join(
        stats.drop("node"), "fingerprint", "left"
    )


def _search_tiles(
    fingerprints: DataFrame,
    tables: BlockTables,
    build_batch: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `build_batch` to the values, counts and matching pairs of each chunk of tiles."""
    masks = tables.masks()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                sizes_to_bounds(batch["members"].value_lengths().to_numpy())[:-1]
                // ENTRIES_PER_STEP
            )
            starts = np.flatnonzero(flag_run_starts(chunk_ids))
            for start, size in zip(starts, np.diff(starts, append=len(batch))):
                yield build_batch(
                    *_compare_tiles(batch.slice(start, size), masks, tables.radius)
                )

    return _build_tiles(fingerprints, masks, tables.tile_side).mapInArrow(
        compare, schema
    )


def _build_tiles(
    fingerprints: DataFrame, masks: np.ndarray, tile_side: int
) -> DataFrame:
    """Return one row per tile with at least two `members`. Only hot keys span multiple tiles."""
    counts = fingerprints.groupBy(F.col("fingerprint").alias("value")).count().dropna()
    keys = (F.col("value").bitwiseAND(mask) for mask in masks.view(np.int64).tolist())
    entries = checkpoint_to_shared_folder(counts).select(
        "*", F.posexplode(F.array(*keys)).alias("table", "key")
    )
    key_sizes = entries.groupBy("table", "key").agg(
        F.ceil(F.count("*") / tile_side).alias("parts")
    )
    hot_keys = broadcast_if_small(key_sizes.filter(F.col("parts") > 1))
    num_parts = F.coalesce("parts", F.lit(1))
    salted = entries.join(hot_keys, ["table", "key"], "left").select(
        *entries.columns,
        F.pmod(F.xxhash64("value"), num_parts).alias("part"),
        F.explode(F.sequence(F.lit(0), num_parts - 1)).alias("partner"),
    )
    # `side` is 0 in diagonal tiles. Off-diagonal tiles only compare members on opposite sides.
    member = F.struct(
        "value", "count", F.sign(F.col("part") - F.col("partner")).alias("side")
    )
    groups = salted.groupBy(
        "table", "key", F.least("part", "partner"), F.greatest("part", "partner")
    )
    tiles = groups.agg(F.collect_list(member).alias("members"))
    return tiles.filter(F.size("members") > 1).select("table", "members")


def _compare_tiles(
    tiles: pa.RecordBatch, masks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the members' values and counts, and the index pairs within the radius.

    To avoid duplicates, a pair is reported only by the first table in which its keys match.
    """
    values, counts, sides = (
        field.to_numpy() for field in tiles["members"].flatten().flatten()
    )
    sizes = tiles["members"].value_lengths().to_numpy()
    ends = np.repeat(np.cumsum(sizes), sizes)
    table = np.repeat(tiles["table"].to_numpy(), sizes)
    pairs = [np.empty((2, 0), np.int64)]
    left = np.arange(len(values))
    for offset in range(1, sizes.max()):
        left = left[left + offset < ends[left]]
        diff_bits = (values[left] ^ values[left + offset]).view(np.uint64)
        within_radius = np.bitwise_count(diff_bits) <= radius
        first_table = ((diff_bits[within_radius, None] & masks) == 0).argmax(axis=1)
        hits = left[within_radius]
        hits = hits[
            (first_table == table[hits]) & (sides[hits] == -sides[hits + offset])
        ]
        pairs.append(np.stack([hits, hits + offset]))
    return values, counts, np.concatenate(pairs, axis=1)


def _label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
