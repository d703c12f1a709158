"""Connected components of very large graphs of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import cut


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b), where the
    component is named by its smallest node.

    Each round hangs every node's larger neighbours, then the node and its smaller ones,
    on the smallest node it knows, so that chains halve and end as stars. A hub's rows are
    reduced to its smallest neighbour before they are joined back, and the rounds are kept
    in the shared checkpoint folder.
    """
    edges = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a != b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = cut(both.groupBy("a").agg(F.min("b").alias("least"))
                    .select("a", F.least("a", "least").alias("least")))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(edges.join(least, "a").where("a = least").select("a", "b")).where("a != b").distinct())
        large = cut(large)
        low = cut(large.groupBy("a").agg(F.min("b").alias("least")))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(low.select("a", "least")).where("a != b").distinct())
        small = cut(small)
        if _same(edges, small):
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                small.select("b", "b").distinct())
        edges = small


def _same(left: DataFrame, right: DataFrame) -> bool:
    """Whether two sets of edges are equal, by count and two sums over hashes."""
    sums = [df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                   F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first() for df in (left, right)]
    return sums[0] == sums[1]
