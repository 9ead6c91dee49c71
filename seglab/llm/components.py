"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: each node hands its smallest neighbour to
    its larger neighbours, then to all that are not larger. Each step shortens paths, so
    long chains take few rounds. Links of any comparable type work; null ends are ignored.
    """
    links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .where("a < b").distinct(), "component-links")
    before = None
    while True:
        # larger neighbours of every node point to its smallest neighbour
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("low").alias("a"), "b").where("a < b").distinct())
        # a node's smaller neighbours, and the node itself, point to the smallest of them
        large = saved(large, "component-links")
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        joined = large.join(low, "b")
        links = saved(joined.select(F.col("low").alias("a"), "b")
                      .union(joined.select(F.col("low").alias("a"), F.col("a").alias("b")))
                      .where("a < b").distinct(), "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return (links.select(F.col("b").alias("node"), F.col("a").alias("component"))
                    .union(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()))
        before = now
