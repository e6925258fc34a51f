"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlane.llm.staging import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node that it knows.
    Each step keeps at most as many edges as before, and components of any
    shape become stars in a number of rounds that grows with the logarithm of
    their size. Nodes without links appear only if ``edges`` has them as (a, a).
    """
    nodes = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        loops = nodes.where("a = b")
        links = nodes.where("a > b")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        large = links.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(known, "a").select(F.col("larger").alias("a"), F.col("least").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        nodes = materialize(small.select("e.a", "e.b").where("a > b").unionByName(loops).distinct(), "links")
        now = nodes.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = nodes.where("a > b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(nodes.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()).groupBy("node").agg(F.min("root").alias("root"))
