"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: two nodes are connected when they have the
    same root.

    In each round every node moves to the neighbour, or itself, with the smallest random rank, and
    links between nodes that met disappear. A constant share of the nodes goes in every round, long
    chains included, so the rounds grow with the logarithm of the graph.
    """
    links = staged(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    placed, turn = None, 0
    while not links.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)), F.col(c).alias("node"))
        ends = links.select("a", "b").union(links.select("b", "a"))
        moves = staged(ends.groupBy("a").agg(F.min(rank("b")).alias("near"))
                       .select(F.col("a").alias("node"), F.least("near", rank("a"))["node"].alias("root")), "moves")
        if placed is None:
            placed = moves
        else:
            then = moves.select(F.col("node").alias("root"), F.col("root").alias("next"))
            placed = staged(placed.join(then, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "placed")
        to_a = moves.select(F.col("node").alias("a"), F.col("root").alias("to_a"))
        to_b = moves.select(F.col("node").alias("b"), F.col("root").alias("to_b"))
        links = staged(links.join(to_a, "a").join(to_b, "b").where("to_a != to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if placed is None else placed
