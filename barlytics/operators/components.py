"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with component size, regardless of diameter. No step collects a
node's neighbours: only their minimum is needed, which allows a map-side combine before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.session import checkpoint_to_shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    `edges` must have two columns, holding the endpoints of each undirected edge.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    directed_edges = checkpoint_to_shared_folder(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint_to_shared_folder(
            _small_star(_large_star(directed_edges))
        )
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour as `least`.

    `node` is recomputed as an aggregate to force downstream joins to reshuffle this side. Spark's
    skew join optimization only splits a hot key, such as the centre of a large star, when both
    sides are shuffled for the join.
    """
    min_neighbours = edges.groupBy(F.col("node").alias("key")).agg(
        F.min("node"), F.min("root")
    )
    return min_neighbours.drop("key").toDF("node", "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.bool_or(F.col("side") == 0).alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("links") > 1)).isEmpty()
