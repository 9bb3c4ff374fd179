"""Near-duplicate clustering with Order MinHash candidates verified by banded alignment.

No stage materialises candidate pairs, and no task holds more than a few blocks of texts.

1. Exact duplicates are collapsed, so even a text that makes up a third of the corpus is one row.
2. Texts that share a sketch form a bucket. Buckets with the same minimum id (the pivot) are merged
   into a neighbourhood, so a text is shuffled a few times instead of once per sketch. Tasks verify
   the candidates in a neighbourhood and emit only enough links to connect them.
3. An oversized neighbourhood is split into blocks, and each is compared with its parent in a binary
   tree. This connects a large cluster of near-duplicates at linear cost.
4. Texts still outside a neighbourhood's largest class are then compared with all of its blocks, so
   no candidate is skipped. An exact count first prunes texts with too few shared k-mers, which
   prevents common boilerplate from causing quadratic runtime.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import to_list_array
from barlytics.llm.frames import (
    get_columns,
    map_texts,
    iter_slices,
    sanitize_text,
    with_struct_fields,
)
from barlytics.llm.order_minhash import OrderMinHash
from barlytics.operators.components import connected_components
from barlytics.operators.scaling import broadcast_if_small
from barlytics.session import checkpoint_to_shared_folder, materialize_as_parquet

# Target block size in k-mers, or in number of texts when the texts are short.
BLOCK_KMERS = 1 << 19
BLOCK_TEXTS = 512


def near_duplicate_classes(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the minimum id in its near-duplicate component.

    Identical texts always share a class, and null text is treated as empty. Texts without words
    match only their exact duplicates. Rows with the same id are treated as one document with one
    class, and a null id gets a null class. Columns other than `doc_id` and `text` are ignored.
    """
    duplicates = _find_duplicates(docs, method, block_texts)
    ids = docs.select(F.col("doc_id").cast("long"))
    return ids.join(duplicates, "doc_id", "left").select(
        "doc_id", _class_id().alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the minimum id in each class of `near_duplicate_classes`, unchanged.

    If several rows share that id, keep one whose text sorts first. All null-id rows are kept.
    """
    duplicate_ids = _find_duplicates(docs, method, BLOCK_TEXTS).select("doc_id")
    deduplicated = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    id_counts = docs.groupBy("doc_id").count()
    repeated_ids = id_counts.filter(
        F.col("doc_id").isNotNull() & (F.col("count") > 1)
    ).select("doc_id")
    repeated_ids = broadcast_if_small(repeated_ids)
    if repeated_ids.isEmpty():
        return deduplicated.select(*get_columns(docs))
    rows_by_id = deduplicated.join(repeated_ids, "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    first_rows = rows_by_id.agg(
        F.min_by(F.struct("*"), sanitize_text("text")).alias("row")
    ).select("row.*")
    return (
        deduplicated.join(repeated_ids, "doc_id", "left_anti")
        .unionByName(first_rows)
        .select(*get_columns(docs))
    )


def _find_duplicates(
    docs: DataFrame, method: OrderMinHash, block_texts: int
) -> DataFrame:
    """Return `doc_id` and `root` for each document whose id is not the minimum of its class."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    digest = F.unhex(F.sha2(sanitize_text("text"), 256))
    sketches = materialize_as_parquet(
        _compute_sketches(texts.withColumn("digest", digest), method), "sketches"
    )
    by_text = sketches.groupBy("digest", "size", "keys")
    unique_texts = checkpoint_to_shared_folder(
        by_text.agg(F.min("doc_id").alias("root"), F.count("*").alias("rows"))
    )
    duplicate_digests = unique_texts.filter(F.col("rows") > 1).select("digest", "root")
    exact_links = sketches.join(duplicate_digests, "digest").select("doc_id", "root")

    members = _build_candidate_neighbourhoods(
        unique_texts.withColumnRenamed("root", "doc_id"), block_texts
    )
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    details = _compute_sketches(
        texts.join(candidate_ids, "doc_id", "left_semi"), method, with_words=True
    )
    details = materialize_as_parquet(details.distinct(), "candidates")

    block_id = _block("blocks")
    tile_assignments = members.select(
        "pivot",
        F.explode(F.array_distinct(F.array(block_id, F.shiftright(block_id, 1)))).alias(
            "tile"
        ),
        "doc_id",
        F.col("doc_id").alias("label"),
    )
    duplicates = _find_components(
        exact_links.union(_verify_candidate_links(tile_assignments, details, method))
    )
    remaining_assignments = _unsettled(
        members, duplicates, details, method, block_texts
    )
    if remaining_assignments is None:
        return duplicates
    links = checkpoint_to_shared_folder(
        _verify_candidate_links(remaining_assignments, details, method)
    )
    return duplicates if links.isEmpty() else _find_components(duplicates.union(links))


def _compute_sketches(
    texts: DataFrame, method: OrderMinHash, with_words: bool = False
) -> DataFrame:
    schema = "size long, keys array<long>" + (", words binary" if with_words else "")
    sketch = map_texts("text", lambda batch: method.sketch(batch, with_words), schema)
    return with_struct_fields(texts, sketch).drop("text")


def _build_candidate_neighbourhoods(sketches: DataFrame, block_texts: int) -> DataFrame:
    """Return one row per candidate text and `pivot`, with the neighbourhood's `blocks` count."""
    non_empty = sketches.filter(F.col("size") > 0)
    entries = non_empty.select(F.explode("keys").alias("key"), "doc_id", "size")
    buckets = entries.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n")
    )
    candidates = entries.join(
        broadcast_if_small(buckets.filter(F.col("n") > 1).drop("n")), "key"
    )
    members = checkpoint_to_shared_folder(
        candidates.select("pivot", "doc_id", "size").distinct()
    )
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum(_block_fraction(block_texts))).alias("blocks")
    )
    oversized = broadcast_if_small(block_counts.filter(F.col("blocks") > 2))
    return members.join(oversized, "pivot", "left").fillna({"blocks": 1})


def _unsettled(
    members: DataFrame,
    copies: DataFrame,
    details: DataFrame,
    method: OrderMinHash,
    block_texts: int,
) -> DataFrame | None:
    """Return second-pass tile assignments, or None if no comparisons remain.

    In an oversized neighbourhood, each text outside the largest class shares a tile with every
    other member that passes the shared k-mer filter.
    """
    oversized = members.filter(F.col("blocks") > 1)
    if oversized.isEmpty():
        return None
    oversized = oversized.join(copies, "doc_id", "left").withColumn(
        "label", _class_id()
    )
    oversized = checkpoint_to_shared_folder(
        oversized.select("pivot", "doc_id", "size", "label")
    )
    texts = details.join(oversized.select("doc_id", "label").distinct(), "doc_id")
    oversized = checkpoint_to_shared_folder(
        oversized.join(_filter_by_shared_kmers(texts, method), "doc_id", "left_semi")
    )

    class_sizes = oversized.groupBy("pivot", "label").agg(
        F.sum(_block_fraction(block_texts)).alias("load")
    )
    unresolved = class_sizes.groupBy("pivot").agg(
        F.max(F.struct("load", "label"))["label"].alias("main"),
        F.ceil(F.sum("load")).alias("blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    unresolved = broadcast_if_small(unresolved.filter(F.col("stray_blocks") > 0))
    if unresolved.isEmpty():
        return None
    column_indices = F.sequence(F.lit(0), F.col("blocks") - 1)
    row_indices = F.sequence(F.lit(0), F.col("stray_blocks") - 1)
    column_tiles = F.transform(
        row_indices, lambda row: row * F.col("blocks") + _block("blocks")
    )
    row_tiles = F.transform(
        column_indices, lambda column: _block("stray_blocks") * F.col("blocks") + column
    )
    tiles = F.when(F.col("label") == F.col("main"), column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )
    return oversized.join(unresolved, "pivot").select(
        "pivot", F.explode(tiles).alias("tile"), "doc_id", "label"
    )


def _filter_by_shared_kmers(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Keep texts that share enough k-mers with other labels to possibly reach the threshold."""

    @F.arrow_udf("array<long>")
    def extract_kmers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in batches:
            for rows in iter_slices(words):
                kmers, bounds = method.stored_kmers(words[rows])
                yield to_list_array(bounds, kmers.view(np.int64))

    kmer_arrays = texts.select(
        "doc_id", "label", "size", extract_kmers("words").alias("kmers")
    )
    kmers = (
        checkpoint_to_shared_folder(kmer_arrays)
        .withColumn("kmer", F.explode("kmers"))
        .drop("kmers")
    )
    kmer_flags = kmers.groupBy("kmer").agg(
        (F.min("label") < F.max("label")).alias("shared")
    )
    shared_kmers = broadcast_if_small(kmer_flags.filter("shared").select("kmer"))
    counts = (
        kmers.join(shared_kmers, "kmer", "left_semi").groupBy("doc_id", "size").count()
    )
    return counts.filter(F.col("count") >= F.floor(F.col("size") * method.threshold))


def _verify_candidate_links(
    tile_assignments: DataFrame, details: DataFrame, method: OrderMinHash
) -> DataFrame:
    tiles = tile_assignments.join(details, "doc_id").groupBy("pivot", "tile")
    return tiles.applyInArrow(lambda group: method.link(group), "node long, root long")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links).withColumnRenamed("node", "doc_id")


def _class_id() -> Column:
    return F.coalesce("root", "doc_id")


def _block_fraction(block_texts: int) -> Column:
    """Return the fraction of a block that a text occupies."""
    return F.greatest(
        F.least(F.col("size") / BLOCK_KMERS, F.lit(1)), F.lit(1 / block_texts)
    )


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id"), F.col(blocks))
