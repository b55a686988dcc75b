"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scanflow.llm.storage import WorkTables


def connected_components(links: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its least node.

    Alternates two steps until nothing changes: every node connects its larger
    neighbours to its least neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest chain. Minimums are combined
    before the shuffle, so a node with very many links is no hot spot; each
    round is written, which keeps plans short.
    """
    edges = work.store(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{name}-0")
    mark, turn = None, 0
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        mark, turn = found, turn + 1
        # Larger neighbours of each node go to its least neighbour (or itself).
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        # Smaller neighbours of each node, and the node, go to the least of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", "m")).where("u <> v").distinct())
        previous, edges = edges, work.store(small, f"{name}-{turn}")
        work.drop(f"{name}-{turn - 1}")
