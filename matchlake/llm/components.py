"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns a, b) reaches: columns node, root.

    Every round first links each node's larger neighbours to the smallest node around it,
    then its smaller ones.  Rounds go on until the edges are stars and no longer change, so
    long chains are followed to their end.  Each round is stored.  Loops and repeated edges
    are harmless; nodes without an edge are not listed.
    """
    links = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        # Larger neighbours move to the smallest node; the node itself follows in the second half.
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        down = store(down.distinct(), "links")
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = store(small.union(least).where("a <> b").distinct(), "links")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = after
