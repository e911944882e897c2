"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) per node of `links` (a, b); nodes share a root when linked.

    In each step every node moves to the node, at most two links away, that comes first in an
    order shuffled anew, and links are drawn between the places moved to.  A star becomes one
    node in one step, and a constant share of the nodes of a chain vanishes, so the number of
    steps grows with the logarithm of the longest chain.  Links of a node with itself or with
    a null are ignored.
    """
    links = cut_lineage(links.where("a <> b").select("a", "b").distinct(), "links")
    roots = None
    step = 0
    while not links.isEmpty():
        step += 1
        ways = links.select("a", "b").union(links.select("b", "a"))
        turn = F.struct(F.xxhash64("b", F.lit(step)).alias("turn"), F.col("b").alias("to"))
        own = F.struct(F.xxhash64("a", F.lit(step)).alias("turn"), F.col("a").alias("to"))
        near = ways.groupBy("a").agg(F.least(F.min(turn), F.min(own)).alias("first")).withColumnRenamed("a", "b")
        moves = ways.join(near, "b").groupBy(F.col("a").alias("node")).agg(F.min("first")["to"].alias("root"))
        moves = cut_lineage(moves, "moves")
        if roots is None:
            roots = moves
        else:
            onward = moves.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = cut_lineage(
                roots.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots"
            )
        links = cut_lineage(
            links.join(moves.toDF("a", "to_a"), "a")
            .join(moves.toDF("b", "to_b"), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(),
            "links",
        )
    if roots is None:
        roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
