"""Connected components of links held in a DataFrame, by repeated contraction.

Each step gives every node a fresh random priority and merges it into the best node of its
neighbourhood. Paths and stars alike shrink by a constant factor per step, whatever their ids
are. A node with very many links costs nothing special: minima are aggregated before the shuffle
and the joins have no other duty that would keep Spark from splitting a large key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `links(a, b)`; component is the smallest node.

    Links may repeat, in either direction; links with a null end or of a node with itself are
    ignored. An empty input gives an empty result.
    """
    links = links.select(F.col("a").alias("a"), F.col("b").alias("b")).where("a <> b")
    edges = stage(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    merges = []
    while not edges.isEmpty():
        # The first priorities are the plain hashes, by which `link_buckets` chooses whom it compares with all others.
        seed = [F.lit(len(merges))] if merges else []
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = F.min(F.struct(F.xxhash64("b", *seed).alias("rank"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", *seed).alias("rank"), F.col("a").alias("node"))
        into = stage(both.groupBy("a").agg(best.alias("best")).select(F.col("a").alias("node"), F.least("best", own)["node"].alias("into")))
        merges.append(into)
        moved = edges.join(into.toDF("a", "x"), "a").join(into.toDF("b", "y"), "b")
        edges = stage(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Later steps hold fewer nodes, so following them from the last to the first moves each node about once.
    merged = merges.pop()
    while merges:
        merged = merges.pop().join(merged.toDF("into", "next"), "into", "left").select("node", F.coalesce("next", "into").alias("into"))
    merged = stage(merged)
    # Stored, so that Spark can split the join's rows of a very large component over tasks.
    smallest = stage(merged.groupBy("into").agg(F.min("node").alias("component")))
    return stage(merged.join(smallest, "into").select("node", "component"))
