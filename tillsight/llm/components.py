"""Connected components of a graph given as links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import saved

# Links up to which one task does a round at once instead of shuffling; the steps are the same.
ONE_TASK_LINKS = 500_000


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Replace each (node, neighbour) by (neighbour, smallest of the node and its neighbours)."""
    smallest = pairs.groupBy(F.col("node").alias("at")).agg(F.least(F.min("neighbour"), F.first("node")).alias("smallest"))
    return pairs.join(smallest, F.col("node") == F.col("at")).select("node", "neighbour", "smallest")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every linked node.

    ``links`` has two columns of 64-bit nodes; returns (node, root). Alternates two star
    operations: every node hangs its larger neighbours under its smallest neighbour, then its
    smaller ones, until each component is a star around its smallest node. Hubs are combined
    before the shuffle. Every round is saved, so a lost executor costs one round.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("neighbour")).distinct())
    before = None
    while True:
        count, total = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))).first()
        if (count, total) == before:
            return edges.select("node", F.col("neighbour").alias("root")).union(
                edges.select("neighbour", "neighbour").distinct())
        before = (count, total)
        if count <= ONE_TASK_LINKS:
            edges = edges.coalesce(1)
        both = edges.union(edges.select("neighbour", "node"))
        large = (_to_smallest(both).where("neighbour > node and neighbour > smallest")
                 .select(F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour")).distinct())
        small = _to_smallest(large)
        edges = saved(small.select("node", F.col("smallest").alias("neighbour"))
                      .union(small.where("neighbour > smallest").select("neighbour", "smallest")).distinct())
