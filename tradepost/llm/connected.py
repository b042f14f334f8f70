"""Connected components of a graph held as a table of links.

Large-star and small-star steps take turns: the first links every node's larger
neighbours to its smallest one, the second does so with the smaller ones.  The
links turn into stars around each component's smallest node in a number of
steps that grows with the logarithm of the graph, and no step makes more links
than it was given.  Minima are combined before the shuffle and joined back, so
a node that holds a third of all links is no task's burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepost.session import checkpoint_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (u, v) become (v, smallest node among u and its v's)."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return links.join(least, "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` all lead from a larger to a smaller node."""
    joined = _to_smallest(links)
    others = joined.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(joined.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) of every node
    that is linked to another and is not itself the smallest.

    Links may repeat, stand in either order or join a node to itself; links
    with a null end are ignored.  No links give an empty table."""
    checkpoint_dir(links.sparkSession)
    now = (
        links.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v")).distinct().checkpoint()
    )
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        now = _small_star(_large_star(now)).checkpoint()
