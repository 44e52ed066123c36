"""Connected components of links between 64-bit ids.

On the cluster, links are rewritten by the large-star and small-star steps
until each id points at the smallest id it can reach.  Both steps are a
grouped minimum and an equality join, so an id with very many links is
pre-aggregated and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.storage import saved


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (both.join(lowest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    rest = (links.join(lowest, "a").where("b != low")
            .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return rest.union(lowest).toDF("a", "b").distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every id in the columns ``a`` and ``b`` of ``links``.

    ``component`` is the smallest id of the connected set.  Self-links, nulls
    and repeats change nothing; ids without any link to another are absent.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    before, now = None, _digest(links)
    while now != before:
        links = saved(_small_star(_large_star(links)))
        before, now = now, _digest(links)
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = nodes.select("component").distinct()
    return nodes.union(roots.select("component", "component"))
