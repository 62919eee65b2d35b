"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component's name is its smallest node.

    Each round merges every node into the neighbour, or itself, with the lowest
    hash and keeps the links between what was merged.  Hashes make the rounds
    few whatever the shape of the graph, and nothing but counts reaches the
    driver.  Links of a node to itself and repeated links do no harm.
    """
    merged, left = None, stored(links.select("a", "b").where("a <> b").distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    while not left.isEmpty():
        around = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("node"))).alias("best")
        into = stored(around.groupBy("a").agg(best).select(F.col("a").alias("node"), F.when(
            F.xxhash64("a") < F.col("best.h"), F.col("a")).otherwise(F.col("best.node")).alias("into")))
        ends = left.join(into.toDF("a", "new_a"), "a").join(into.toDF("b", "new_b"), "b")
        left = stored(ends.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                      .where("a <> b").distinct())
        merged = into if merged is None else stored(
            merged.toDF("node", "via").join(into.toDF("via", "next"), "via", "left")
            .select("node", F.coalesce("next", "via").alias("into")))
    if merged is None:
        return nodes.select("node", F.col("node").alias("component"))
    names = merged.groupBy("into").agg(F.min("node").alias("component"))
    found = merged.join(names, "into").select("node", "component")
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
