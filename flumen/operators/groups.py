"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flumen.session import staged


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``): root is the least node connected to it.

    Each round hangs every node's neighbours under the least of them (large
    star, then small star), which roughly halves the depth of the trees.  Both
    steps aggregate before they shuffle, so a node with very many links is no
    hot spot.  Rounds end when a round changes nothing.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(low).where("a <> b").distinct())
        after = staged(small, "links")
        if after.count() == edges.count() and after.join(edges, ["a", "b"], "left_anti").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                after.select("b", "b").distinct())
        edges = after
