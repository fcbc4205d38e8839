"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Edges are directed from ``high`` to ``low``. Both steps need only each node's minimum neighbour,
which supports partial aggregation, so no task collects all neighbours of a high-degree node.
Neither step adds edges, and even a long chain converges to a star in O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, least, when

from swipesift.operators.lookup import Lookup, attach
from swipesift.sources.scratch import materialize


def _find_min_neighbours(edges: DataFrame) -> Lookup:
    min_df = edges.groupBy("high").agg(
        F.min("low").alias("least"), count("*").alias("n_lower")
    )
    return Lookup.compute(min_df, "high")


def _large_star(edges: DataFrame, min_neighbours: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return attach(edges, min_neighbours.renamed(high="low"), spread_by=["high"]).select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = attach(edges, _find_min_neighbours(edges), spread_by=["low"])
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the links ``(a, b)`` to its ``root``, the minimum node in its component.

    Roots themselves are excluded. Nodes may be of any orderable Spark type. Duplicate links,
    self-loops and links with a null endpoint are ignored.
    """
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    edges = materialize(links.filter("a != b").select(*endpoints).distinct())
    while True:
        min_neighbours = _find_min_neighbours(edges)
        large_star_df = _large_star(edges, min_neighbours)
        multi_parent_df = min_neighbours.table.filter("n_lower > 1").select("high")
        if multi_parent_df.union(
            large_star_df.filter("moved").select("high")
        ).isEmpty():
            return edges.toDF("node", "root")
        edges = materialize(_small_star(large_star_df))
