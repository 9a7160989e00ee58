"""Connected components of a graph given as a table of edges.

Each round every node joins the neighbour that comes first in a random order,
joined nodes become one, and the edges between what is left form the next
round's graph.  That leaves a fraction of the nodes each time, for long chains
as well as for hubs, so the number of rounds grows with the logarithm of
the longest chain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.sources.tables import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Name the component of every node that has an edge to another node.

    ``edges`` has two columns of the same type, in any direction; repeated
    edges, loops and nulls don't matter.  Returns ``id`` and ``component``, the smallest id in it.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    left = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    left = left.union(left.select("b", "a")).distinct().checkpoint()
    joined = []
    while not left.isEmpty():
        turn = len(joined)

        def order(node):
            return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("h"), F.col(node).alias("id"))

        first = left.groupBy("a").agg(F.min(order("b")).alias("n")).select("a", F.least("n", order("a"))["id"].alias("to"))
        # What a node joins has joined another node itself; following that too halves the rounds.
        first = first.join(first.select(F.col("a").alias("to"), F.col("to").alias("next")), "to").select("a", "next").checkpoint()
        joined.append(first)
        left = (
            left.join(first, "a").select("b", F.col("next").alias("x"))
            .join(first.select(F.col("a").alias("b"), F.col("next").alias("y")), "b")
            .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct().checkpoint()
        )
    if not joined:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        end = later.select(F.col("a").alias("next"), F.col("next").alias("end"))
        return earlier.join(end, "next", "left").select("a", F.coalesce("end", "next").alias("next"))

    root = reduce(follow, reversed(joined))
    names = root.groupBy("next").agg(F.min("a").alias("component"))
    return root.join(names, "next").select(F.col("a").alias("id"), "component")
