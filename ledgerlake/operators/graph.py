"""Connected components of large graphs by alternating star contractions.

Every node takes its neighbours to the smallest node it knows: first the larger neighbours
(large star), then the smaller ones (small star). The graph turns into stars round the smallest
node of each component in a number of rounds that grows with the logarithm of the graph, not with
the length of its chains. Each round's edges are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); component is its smallest connected node.

    Directions, repeated edges and loops make no difference; an edge with a NULL end only names
    its other node.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null").distinct().checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = links.where("a <> b")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # the smallest node of each component stays linked to its own neighbours
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select("a", F.col("low").alias("b")))
        links = small.distinct().checkpoint()
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def bipartite_components(edges: DataFrame, member: str, group: str) -> DataFrame:
    """(member, component) where component is the smallest member id connected through shared groups."""
    links = edges.select(member, group).distinct().checkpoint()
    first = links.where(F.col(group).isNotNull()).groupBy(group).agg(F.min(member).alias("first"))
    stars = links.join(first, group, "left").select(F.col(member).alias("a"), F.coalesce("first", member).alias("b"))
    return connected_components(stars).withColumnRenamed("node", member)
