"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.words import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: rows (node, component).

    ``links`` has two integer columns, ``a`` and ``b``; order, repeats and
    self-links do not matter.  Each round points every node's larger
    neighbours at its smallest neighbour, then does the same for the smaller
    ones, until nothing changes.  The number of links never grows, and the
    number of rounds grows with the logarithm of the longest chain.  A node
    with very many links is only ever aggregated or joined, so Spark can
    split it.  A table without links gives no rows.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges)
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .union(low.where("low < a").select("a", F.col("low").alias("b")))).where("a <> b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .union(low.select("a", F.col("low").alias("b")))).where("a <> b")
        smaller = smaller.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        edges = stored(smaller)
        seen = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                         F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.union(roots)
