"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from flagfall.llm.tables import materialize_and_cleanup


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` in a two-column edge list to ``root``, the minimum id in its component.

    The iteration count is logarithmic in component size, even for a chain. Each step computes a minimum with
    map-side partial aggregation and joins it back, so no task collects all neighbours of a high-degree node.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = materialize_and_cleanup(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize_and_cleanup(_large_star(_small_star(edges)).distinct())
    return edges.toDF("doc_id", "root")


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Computing the join key as an aggregate forces another shuffle, which lets AQE split skewed partitions.
    return (
        edges.groupBy("high")
        .agg(F.min("high").alias("node"), F.min("low"))
        .drop("high")
        .toDF(join_key, "smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges.join(_find_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(new_high.alias("high"), col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").count() == 0
