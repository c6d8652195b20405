"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; the root is its group's smallest node.

    Each round hangs every node under its smallest neighbour and carries the links over to those.
    Nodes should be hashes: then their order is random, and the rounds grow with the logarithm of
    the longest chain. A chain numbered along its length would take a round for each link. A node with very many links costs
    no more than others: its smallest neighbour is a partial aggregate, and no list is built.
    """
    links = staged(links.where("a != b").select("a", "b").distinct(), "links")
    rounds = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        up = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                    .select("node", F.least("node", "low").alias("parent")), "parents")
        rounds.append(up)
        links = staged(
            links.join(up.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
            .join(up.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
            .where("pa != pb").select(F.least("pa", "pb").alias("a"),
                                      F.greatest("pa", "pb").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[0].select("node", F.col("parent").alias("root"))
    for up in rounds[1:]:
        found = found.join(up.select(F.col("node").alias("root"), "parent"), "root", "left") \
            .select("node", F.coalesce("parent", "root").alias("root"))
    return staged(found, "components")
