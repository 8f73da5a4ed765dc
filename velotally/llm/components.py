"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); the component is its smallest node.

    Each round merges every node into the first of its neighbours and itself, in
    an order drawn anew each time, so chains shrink by a constant share a round
    whatever their ids. Only joins on nodes are used; a node with very many links
    is summed up before it is shuffled, and its joins can be split.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a != b").select("a", "b").distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node")).checkpoint()
    step = 0
    while not edges.isEmpty():
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(step), c).alias("h"), F.col(c).alias("id"))
        into = both.groupBy("a").agg(F.min(order("b")).alias("best")).select(F.col("a").alias("old"), F.least("best", order("a"))["id"].alias("new")).checkpoint()
        edges = (
            edges.join(into, edges["a"] == into["old"]).select(F.col("new").alias("a"), "b")
            .join(into, F.col("b") == into["old"]).select("a", F.col("new").alias("b"))
            .where("a != b").distinct().checkpoint()
        )
        nodes = nodes.join(into, nodes["at"] == into["old"], "left").select("node", F.coalesce("new", "at").alias("at")).checkpoint()
    smallest = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "at").select("node", "component")
