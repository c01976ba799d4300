"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foregauge.operators.lookup import join_dimension
from foregauge.session import checkpoint_to_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``.

    The input is an undirected edge list with two comparable columns. The root is the smallest
    node in a component. Roots and isolated nodes have no output row of their own.
    """
    src, dst = input_edges.columns
    oriented_edges = input_edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = checkpoint_to_parquet(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    High-degree nodes can skew the join.
    """
    reversed_edges = edges.select("root", "node").toDF("node", "larger")
    joined_df = join_dimension(
        reversed_edges,
        checkpoint_to_parquet(_min_neighbours(edges)),
        ["node"],
        spread_by=["larger"],
    )
    return joined_df.select("larger", F.coalesce("lowest", "node")).toDF("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges.join(_min_neighbours(edges), "node")
    return joined_df.select(new_src, "lowest").toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    bidirectional_edges = edges.union(edges.select("root", "node"))
    node_stats = bidirectional_edges.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.max(F.col("root") < F.col("node")).alias("has_smaller"),
    )
    return node_stats.filter(F.col("has_smaller") & (F.col("degree") > 1)).isEmpty()
