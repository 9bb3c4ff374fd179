"""64-bit SimHash fingerprints, which are close in Hamming distance for texts sharing most words.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). Each distinct word
adds its weight to the bits set in its hash and subtracts it from the others. The signs of the
totals form the fingerprint. Use `hamming` to find nearby fingerprints.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import distinct, mix, bounds_to_row_indices, sorted_unique
from barlytics.llm.frames import map_texts, iter_text_batches, sanitize_text
from barlytics.llm.text import hash_words

FINGERPRINT_BITS = 64
NUM_HASH_BUCKETS = 1 << 16
# Quantise weights to multiples of 1/256 so that totals do not depend on summation order.
WEIGHT_SCALE = 256


def compute_idf(docs: DataFrame, num_buckets: int = NUM_HASH_BUCKETS) -> np.ndarray:
    """Compute inverse document frequencies over `docs`, with words hashed into `num_buckets`.

    Counts are pre-aggregated per partition, and one value per bucket is collected to the driver.
    Reuse the same result for all fingerprints that will be compared with each other.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_buckets + 1, np.int64)
        for batch in iter_text_batches(batches):
            hashes, bounds = hash_words(batch["text"])
            doc_bucket_keys = sorted_unique(
                bounds_to_row_indices(bounds) * num_buckets
                + _hash_bucket(hashes, num_buckets)
            )
            totals += np.r_[
                np.bincount(doc_bucket_keys % num_buckets, minlength=num_buckets),
                len(batch),
            ]
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": nonempty_buckets, "docs": totals[nonempty_buckets]}
        )

    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = texts.mapInArrow(count_doc_frequencies, "slot long, docs long")
    table = partial_counts.groupBy("slot").agg(F.sum("docs").alias("docs")).toArrow()
    counts = np.zeros(num_buckets + 1)
    counts[table["slot"].to_numpy()] = table["docs"].to_numpy()
    return np.log1p((counts[-1] - counts[:-1] + 0.5) / (counts[:-1] + 0.5))


def fingerprint(text: Column | str, idf: np.ndarray | None = None) -> Column:
    """Return the SimHash fingerprint of the whole text as a long.

    Each lower-cased word has weight `1 + log(count)`, multiplied by its `idf` if provided.
    Identical texts get identical fingerprints, and a text that is null or has no words gets 0.
    """
    weights = np.ones(1) if idf is None else idf
    return map_texts(text, lambda texts: _compute_fingerprints(texts, weights), "long")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def _hash_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign buckets independently of any single hash bit, so that weights cannot bias that bit."""
    return (mix(hashes) % np.uint64(num_buckets)).astype(np.int64)


def _compute_fingerprints(texts: pa.Array, idf: np.ndarray) -> pa.Array:
    hashes, bounds = hash_words(texts)
    unique_indices, term_ids = distinct(hashes)
    doc_term_keys, counts = np.unique(
        bounds_to_row_indices(bounds) << 32 | term_ids, return_counts=True
    )
    rows = doc_term_keys >> 32
    term_hashes = hashes[unique_indices][doc_term_keys & 0xFFFFFFFF]
    weights = np.ceil(
        (1 + np.log(counts)) * idf[_hash_bucket(term_hashes, len(idf))] * WEIGHT_SCALE
    )

    # Accumulate one byte at a time: sum the weights per byte value, then per bit.
    signs = (np.arange(256)[:, None] >> np.arange(8) & 1) * 2.0 - 1
    result = np.empty((len(texts), FINGERPRINT_BITS // 8), np.uint8)
    for byte_index, byte_values in enumerate(
        term_hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ):
        byte_weights = np.bincount(
            rows * 256 + byte_values, weights, len(texts) * 256
        ).reshape(-1, 256)
        result[:, byte_index] = np.packbits(byte_weights @ signs > 0, bitorder="little")
    return pa.array(result.view("<i8").ravel())
