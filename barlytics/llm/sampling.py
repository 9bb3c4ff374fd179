"""Deterministic, size-limited corpus sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.frames import sanitize_text
from barlytics.session import materialize_as_parquet

_HASH_RANGE = 1 << 62


def sampling_hash() -> Column:
    """Return a 62-bit hash of `text` for use as a deterministic, pseudo-random sampling key."""
    return F.shiftrightunsigned(F.xxhash64(sanitize_text("text")), 2)


def sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    """Materialise and return up to `sample_size` distinct texts with the smallest hashes.

    An approximate distinct count sets a hash threshold, so only slightly more texts than needed
    are shuffled. A top-k would take `sample_size` texts from every partition.
    """
    approx_count = docs.agg(F.approx_count_distinct(sampling_hash())).first()[0]
    fraction = min(1, (1.25 * sample_size + 100) / max(approx_count, 1))
    texts = docs.filter(sampling_hash() <= int(fraction * _HASH_RANGE)).select(
        sanitize_text("text").alias("text")
    )
    candidates = materialize_as_parquet(texts.distinct(), "sample")
    smallest_hashes = (
        candidates.select(sampling_hash().alias("draw"))
        .orderBy("draw")
        .limit(sample_size)
    )
    return candidates.filter(
        sampling_hash() <= F.lit(smallest_hashes.agg(F.max("draw")).first()[0])
    )
