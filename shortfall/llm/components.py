"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.staging import staged


def _contracted(edges: DataFrame) -> DataFrame:
    """Link larger neighbours of each node, then smaller ones, to its smallest."""
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = (both.where("v > u").join(lowest, "u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    lowest = large.groupBy("u").agg(F.min("v").alias("m"))
    return (large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), "m")
            .where("u != m").select("u", F.col("m").alias("v")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` (long); direction, repeats and self
    links do not matter. Returns ``node`` and ``component`` for every node that
    is linked with another; an empty table gives an empty result. Rounds of
    contraction turn the graph into stars; their number grows with the logarithm
    of the graph's size. Only minima are gathered by node, never neighbour lists.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while True:
        edges = staged(_contracted(edges), "edges")
        centres = edges.select("v").distinct()
        tangled = edges.select("u").union(centres).groupBy("u").count().where("count > 1")
        if tangled.isEmpty():
            return edges.toDF("node", "component").union(centres.select("v", "v"))
