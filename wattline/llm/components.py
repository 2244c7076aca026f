"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach.

    Alternates two kinds of rewiring, large star and small star: each node
    hands its larger, then its smaller neighbours to its smallest neighbour,
    until every component is one star around its smallest node. Only link
    tables move, in a number of steps that grows with the logarithm of the
    number of nodes; each step is cut off by a checkpoint in the shared
    folder. Returns ``node, component``; null ends and self links are ignored.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars = stars.checkpoint()
    before = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        stars = (small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
                 .union(least).distinct().checkpoint())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b")).distinct()
