"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each node's lowest neighbour. Aggregated before the shuffle, so hubs stay cheap."""
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every higher neighbour of a node to the lowest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = _lowest(both).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its lower neighbours to the lowest of them."""
    lowest = _lowest(links)
    moved = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.withColumnRenamed("low", "b"))


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (two id columns) with the smallest id they can reach.

    Returns ``node, component`` with one row per linked node; nodes without a
    link, self-links and links with a null end do not appear. Alternates two
    star operations until nothing changes, which takes a number of rounds that
    grows with the logarithm of the component size. Each round's links are
    checkpointed, so a lost executor repeats one round at most.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    now = (links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
           .distinct().checkpoint())
    state = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        now = _small_star(_large_star(now).distinct()).distinct().checkpoint()
    roots = now.select(F.col("b").alias("node")).distinct()
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
