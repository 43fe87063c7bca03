"""Iterative graph operators on DataFrames: connected components and tree ancestry.

Both run as a loop of joins and aggregates, each round a handful of shuffles,
with the round's result checkpointed to ``spark.checkpoint.dir`` so the
lineage never grows with the number of rounds and a lost executor costs one
round at most.  Neither builds all pairs of a group: links go through shared
key values (a bipartite node-key graph), so a key held by a third of all nodes
is one partial ``min`` aggregate, not a quadratic pair list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpointed


def _cut(df: DataFrame) -> DataFrame:
    return checkpointed(df)


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Component label (least node) of every node.

    ``nodes`` has column ``node``; ``links`` has (``node``, ``key``): nodes sharing a key are connected.  Each
    key becomes a star around its least node.  Rounds then alternate between hanging every node's greater
    neighbours, and its lesser ones, onto the least of them, until only stars are left; their number grows
    with the logarithm of the component size, not with the longest chain of links.
    """
    stars = links.select("node", "key").distinct()
    centres = stars.groupBy("key").agg(F.min("node").alias("v"))
    edges = _cut(stars.join(centres, "key").select(F.col("node").alias("u"), "v").where("u != v").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        hung = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = _cut(hung)
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        below = hung.join(least, "u")
        after = _cut(below.select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .unionByName(below.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        if after.join(edges, ["u", "v"], "left_anti").isEmpty() and edges.join(after, ["u", "v"], "left_anti").isEmpty():
            break
        edges = after
    return (nodes.select("node").distinct().join(after.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("label")))


def ancestor_chains(items: DataFrame) -> DataFrame:
    """Every (item, ancestor, depth) on each item's chain of parent links, the item itself at depth 0.

    ``items`` has (``id``, ``parent_id``).  A parent id naming no item ends the
    chain; a link that would revisit an item already on the chain is ignored.
    Work per round is proportional to the items still climbing, and the output
    holds one row per item per level of its chain.
    """
    nodes = _cut(items.select("id", "parent_id").where(F.col("id").isNotNull()))
    parents = nodes.join(nodes.select(F.col("id").alias("parent_id")).distinct(), "parent_id", "left_semi") \
        .select(F.col("id").alias("cur"), F.col("parent_id").alias("next"))
    parents = _cut(parents)
    frontier = nodes.select(F.col("id").alias("item"), F.col("id").alias("cur"), F.lit(0).alias("depth"),
                            F.array(F.col("id")).alias("path"))
    frontier = _cut(frontier)
    levels = [frontier.select("item", F.col("cur").alias("ancestor"), "depth")]
    while True:
        step = (frontier.join(parents, "cur")
                .where(~F.array_contains(F.col("path"), F.col("next")))
                .select("item", F.col("next").alias("cur"), (F.col("depth") + 1).alias("depth"),
                        F.concat(F.col("path"), F.array(F.col("next"))).alias("path")))
        step = _cut(step)
        if step.isEmpty():
            break
        levels.append(step.select("item", F.col("cur").alias("ancestor"), "depth"))
        frontier = step
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out
