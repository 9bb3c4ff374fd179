"""Similarity search over tickers' daily returns.

Tickers are compared by the cosine similarity of their return vectors over a period, with missing
days treated as 0. Both searches assign tickers to candidate groups, split each group into tiles of
bounded size, and search each tile with one matrix product. Tasks emit only matches, and groups of
any size are distributed across the cluster.

Each ticker is replicated to many tiles, so it is shuffled as a quantized vector of one byte per
day. Exact returns are joined back only for tiles where the ticker is still a candidate.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from barlytics.functions.dates import date_literal
from barlytics.functions.kernels import (
    quantize_vectors,
    compute_lsh_keys,
    label_components,
    flag_similarity_candidates,
    similar_rows,
    build_unit_vectors,
)
from barlytics.operators.components import connected_components
from barlytics.operators.scaling import broadcast_if_small
from barlytics.operators.series import MIN_RETURNS, get_valid_returns
from barlytics.session import materialize_as_parquet

# Tickers per chunk. At about this size, shuffling two chunks costs as much as comparing them.
CHUNK_SIZE = 2_000

# False negatives are correlated and don't average out in small results, where bands are cheap.
MIN_BANDS = 6

# A fixed seed keeps the hyperplanes identical across tasks and runs.
HYPERPLANE_SEED = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Inclusive date range and match criteria for a similarity search."""

    first_day: date
    last_day: date
    threshold: float = 0.8
    min_days: int = MIN_RETURNS

    @property
    def width(self) -> int:
        """The length of a return vector: one element per calendar day."""
        return (self.last_day - self.first_day).days + 1


def build_return_vectors(series: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build a sparse vector (`days`, `returns`) for each ticker with enough returns, not all 0."""
    day_index = F.datediff("date", date_literal(config.first_day))
    in_period = get_valid_returns(series).where(day_index.between(0, config.width - 1))
    per_ticker = in_period.groupBy("ticker").agg(
        F.collect_list(F.struct(day_index.alias("day"), "return_pct")).alias("entries"),
        F.bool_or(F.col("return_pct") != 0).alias("moves"),
    )
    return per_ticker.where(
        F.col("moves") & (F.size("entries") >= config.min_days)
    ).select(
        "ticker",
        F.col("entries.day").alias("days"),
        F.col("entries.return_pct").alias("returns"),
    )


def find_similar_ticker_pairs(
    series: DataFrame,
    config: SimilarityConfig,
    miss_rate: float = 0.02,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Find ticker pairs across all markets that meet the threshold, with their exact similarity.

    Random-hyperplane LSH (Charikar, 2002) assigns each ticker to one bucket per band. A pair
    exactly at the threshold shares no bucket with probability `miss_rate`; more similar pairs are
    missed less often. The bucket count grows with the ticker count, so the work is subquadratic.
    """
    vectors = materialize_as_parquet(
        build_return_vectors(series, config), "return-vectors"
    )
    width, threshold = config.width, config.threshold

    def find_tile_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("ticker")
        a, b, cosines = similar_rows(tile, width, threshold)
        # Emit each pair only from the first band in which it collides, to avoid duplicates.
        for keys in np.stack(tile["keys"].tolist()).T[: tile["band"].iloc[0]]:
            no_collision = keys[a] != keys[b]
            a = a[no_collision]
            b = b[no_collision]
            cosines = cosines[no_collision]
        tickers = tile["ticker"].to_numpy()
        return pd.DataFrame(
            {"ticker_a": tickers[a], "ticker_b": tickers[b], "similarity": cosines}
        )

    hashed = _add_lsh_keys(vectors, config, miss_rate, chunk_size)
    return _group_candidate_tiles(hashed, [], config, chunk_size).applyInPandas(
        find_tile_pairs, "ticker_a string, ticker_b string, similarity double"
    )


def find_comovement_groups(
    series: DataFrame,
    universe: DataFrame,
    config: SimilarityConfig,
    miss_rate: float = 0.0,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Assign each ticker to its connected component in the graph of similar peers.

    Peers share an exchange and a sector. Each tile emits at most one edge per ticker, which is
    enough to preserve connectivity.

    By default the search is exact, and its cost is quadratic in the peer group size. For millions
    of peers, set a nonzero `miss_rate` to use LSH as in `find_similar_ticker_pairs`.
    """
    vectors = materialize_as_parquet(
        build_return_vectors(series, config), "return-vectors"
    )
    width, threshold = config.width, config.threshold

    def build_spanning_edges(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("ticker")
        a, b, _ = similar_rows(tile, width, threshold)
        tickers = tile["ticker"].to_numpy()
        edges = pd.DataFrame(
            {"ticker": tickers, "peer": tickers[label_components(len(tile), a, b)]}
        )
        return edges[edges["ticker"] != edges["peer"]]

    peers = vectors.join(
        universe.select("ticker", "exchange", "sector").dropna(), "ticker"
    )
    if miss_rate:
        peers = _add_lsh_keys(peers, config, miss_rate, chunk_size)
    edges = _group_candidate_tiles(
        peers, ["exchange", "sector"], config, chunk_size
    ).applyInPandas(build_spanning_edges, "ticker string, peer string")
    components = connected_components(edges).toDF("ticker", "group_ticker")
    group_sizes = components.groupBy("group_ticker").agg(
        (F.count("*") + 1).alias("group_size")
    )
    memberships = vectors.join(components, "ticker", "left").select(
        "ticker", F.coalesce("group_ticker", "ticker").alias("group_ticker")
    )
    with_sizes = memberships.join(group_sizes, "group_ticker", "left").fillna(
        {"group_size": 1}
    )
    return with_sizes.select("ticker", "group_ticker", "group_size")


def choose_lsh_params(
    num_tickers: int, bucket_size: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Choose the band count and hyperplanes per band for a target bucket size and miss rate."""
    bits = max(1, math.ceil(math.log2(max(num_tickers, 1) / max(bucket_size, 1))))
    band_miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** bits
    bands = (
        math.ceil(math.log(miss_rate) / math.log(band_miss_prob))
        if band_miss_prob
        else 1
    )
    return max(bands, MIN_BANDS), bits


def _add_lsh_keys(
    vectors: DataFrame, config: SimilarityConfig, miss_rate: float, chunk_size: int
) -> DataFrame:
    """Add `keys`, an array of each vector's LSH bucket in every band."""
    width = config.width
    bands, bits = choose_lsh_params(
        vectors.count(), chunk_size // 2, config.threshold, miss_rate
    )

    @F.pandas_udf("array<bigint>")
    def hash_vectors(days: pd.Series, returns: pd.Series) -> pd.Series:
        keys = compute_lsh_keys(
            build_unit_vectors(days, returns, width), bands, bits, HYPERPLANE_SEED
        )
        return pd.Series(list(keys))

    return materialize_as_parquet(
        vectors.withColumn("keys", hash_vectors("days", "returns")), "buckets"
    )


def _group_candidate_tiles(
    vectors: DataFrame,
    peer_cols: Sequence[str],
    config: SimilarityConfig,
    chunk_size: int,
) -> GroupedData:
    """Group candidate vectors by tile within each peer group and, if hashed, each LSH bucket."""
    width, threshold = config.width, config.threshold

    @F.pandas_udf("coarse binary, error double")
    def quantize(days: pd.Series, returns: pd.Series) -> pd.DataFrame:
        quantized, errors = quantize_vectors(build_unit_vectors(days, returns, width))
        return pd.DataFrame({"coarse": quantized, "error": errors})

    def filter_candidates(tile: pd.DataFrame) -> pd.DataFrame:
        return tile.loc[flag_similarity_candidates(tile, threshold), output_cols]

    sketched = vectors.withColumn("sketch", quantize("days", "returns")).select(
        "*", "sketch.*"
    )
    members = materialize_as_parquet(
        sketched.drop("days", "returns", "sketch"), "coarse-vectors"
    )
    group_cols = list(peer_cols)
    if "keys" in members.columns:
        members = members.select(
            "*", F.posexplode("keys").alias("band", "bucket")
        ).drop("keys")
        group_cols += ["band", "bucket"]
    tile_cols = [*group_cols, "low_chunk", "high_chunk"]
    output_cols = [*tile_cols, "chunk", "ticker"]
    tiled = _assign_tiles(members, group_cols, chunk_size)
    candidates = tiled.groupBy(*tile_cols).applyInPandas(
        filter_candidates, tiled.select(*output_cols).schema
    )
    return (
        vectors.drop(*peer_cols)
        .join(broadcast_if_small(candidates), "ticker")
        .groupBy(*tile_cols)
    )


def _assign_tiles(
    members: DataFrame, group_cols: Sequence[str], chunk_size: int
) -> DataFrame:
    """Split each group into chunks and replicate rows so each chunk pair forms exactly one tile."""
    large_groups = (
        members.groupBy(*group_cols)
        .agg(F.ceil(F.count("*") / chunk_size).alias("chunks"))
        .where(F.col("chunks") > 1)
    )
    with_counts = members.join(
        broadcast_if_small(large_groups), list(group_cols), "left"
    ).fillna({"chunks": 1})
    replicated = with_counts.select(
        *members.columns,
        F.pmod(F.xxhash64("ticker"), "chunks").alias("chunk"),
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("partner"),
    )
    return replicated.withColumns(
        {
            "low_chunk": F.least("chunk", "partner"),
            "high_chunk": F.greatest("chunk", "partner"),
        }
    )
