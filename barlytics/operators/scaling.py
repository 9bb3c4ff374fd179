"""Helpers for avoiding single-partition bottlenecks and data skew."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.session import checkpoint_to_shared_folder, shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
BYTES_PER_FIELD = 16

# A hash bucket is hot if it exceeds twice the average row count by enough to justify a shuffle.
MIN_HASH_BUCKETS = 64
SKEW_FACTOR = 2
SKEW_MARGIN_ROWS = 10_000

# About 20 MB of shuffled bars.
ROWS_PER_RANGE = 500_000


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a join side and add a broadcast hint if its estimated size is within the limit.

    Spark only knows an aggregate's size after it has also shuffled the other side. Above the limit
    this falls back to a shuffle join, where adaptive query execution (AQE) handles skew.
    """
    row_bytes = F.lit(BYTES_PER_FIELD * len(df.columns))
    for field in df.schema:
        if field.dataType == schemas.TEXT:
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    observation = Observation()
    checkpointed = checkpoint_to_shared_folder(
        df.observe(observation, F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes"))
    )
    return (
        F.broadcast(checkpointed)
        if observation.get["bytes"] <= limit_bytes
        else checkpointed
    )


def hot_key_filter(
    df: DataFrame, *key: Column | str, rows: str | None = None
) -> Column | None:
    """Return a predicate for rows that would skew a shuffle by `key`, or None if there is no skew.

    Keys are hashed into one bucket per shuffle partition and rows are counted per bucket. This
    reads only the key and collects one count per bucket, regardless of key cardinality. If `df` is
    pre-aggregated, `rows` names its row count column.
    """
    num_buckets = max(MIN_HASH_BUCKETS, shuffle_partitions(df.sparkSession))
    bucket = F.pmod(F.hash(*key), F.lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).agg(F.sum(rows or F.lit(1))).collect())
    threshold = (
        SKEW_FACTOR * sum(bucket_sizes.values()) / num_buckets + SKEW_MARGIN_ROWS
    )
    hot_buckets = sorted(
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    )
    return bucket.isin(hot_buckets) if hot_buckets else None


def repartition_by_bounded_range(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Range-partition by `key`, using the estimated row count `rows` to bound partition size.

    AQE coalesces range partitions but never splits them, so it picks the count only for small data.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(rows / ROWS_PER_RANGE)
    if num_partitions <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartitionByRange(key)
    return df.repartitionByRange(num_partitions, key)


def sort_report(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort a small result that is expensive to compute.

    A global sort runs its input's last stage twice, once to sample range boundaries. Rebalancing
    first reduces that stage to a shuffle read.
    """
    return df.hint("rebalance").orderBy(*sort_cols)


def add_exclusive_prefix_sum(
    df: DataFrame, name: str, amount: Column, order: Column
) -> DataFrame:
    """Add the sum of `amount` over all preceding rows of the table. `order` must have no ties.

    Each range partition computes its own running sum, offset by the totals of earlier partitions.
    Only those totals, one per shuffle partition, are collected to the driver.
    """
    partitioned = checkpoint_to_shared_folder(
        df.repartitionByRange(order).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    ordered_totals = [
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    ]
    offsets = F.lit(np.cumsum([0, *ordered_totals]))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = offsets[F.col("_range")] + F.sum(amount).over(running_window) - amount
    return partitioned.withColumn(name, prefix_sum).drop("_range")


def add_global_rank(df: DataFrame, column: str, descending: bool) -> DataFrame:
    """Add `place`, the global rank by `column`, treating null as the smallest value.

    Ties share a rank. They are aggregated first, so each distinct value is ranked as a single row.
    """
    checkpointed = checkpoint_to_shared_folder(df)
    counts = checkpointed.groupBy(F.col(column).alias("_value")).agg(
        F.count("*").alias("_ties")
    )
    order = F.desc("_value") if descending else F.asc("_value")
    rank_offsets = add_exclusive_prefix_sum(counts, "_ahead", F.col("_ties"), order)
    return checkpointed.join(
        rank_offsets, F.col(column).eqNullSafe(F.col("_value"))
    ).select((F.col("_ahead") + 1).alias("place"), *df.columns)
