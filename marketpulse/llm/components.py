"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """The smallest node each node can reach, for every node of ``links``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats, loops and nulls do not matter.  Returns ``node``, ``root``.

    Each round hangs all neighbours of a node below the smallest of them, first
    the larger neighbours and then the smaller ones, until only stars remain.
    The number of rounds grows with the logarithm of the longest chain.  Every
    step is a minimum per node, combined before the shuffle, and an equi-join
    that adaptive execution can split at a hot node.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        hung = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        hung = hung.distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        links = staged(hung.join(least, "a")
                       .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
                       .select("l.*").where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
