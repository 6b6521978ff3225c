"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns a and b.  Returns node and root, a row for each node
    that has a link to another one and isn't itself the root.

    Alternates two steps until the links form stars around the smallest nodes:
    each node links its larger neighbours to the smallest node it knows, then
    its smaller ones.  A chain of n nodes takes about log n rounds.  Only a
    count and a checksum reach the driver.
    """
    star = scratch.store(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while True:
        now = star.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return star
        before = now
        both = star.unionByName(star.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select(
            F.col("node").alias("root"), F.least("node", "low").alias("low"))
        larger = star.join(least, "root").select("node", F.col("low").alias("root"))
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(low, "node").select(
            F.explode(F.array(F.struct(F.col("node").alias("node"), F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("x"))
        later = scratch.store(smaller.select("x.*").where("node != root").distinct(), "links")
        scratch.drop(star)
        star = later
