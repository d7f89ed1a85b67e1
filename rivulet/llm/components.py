"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links(a, b)``, where the component
    is the smallest id that can be reached.

    Links are rewired towards smaller ids until every id points at the
    smallest of its component. A round first hangs each id's larger neighbours
    on its smallest neighbour, then the smaller ones; the number of rounds
    grows with the logarithm of the longest path. Everything stays in tables:
    each round is checkpointed, so a lost executor costs one round at most.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.where("a <> b").distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        down = hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = down.union(lowest).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    pointed = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return pointed.union(links.select("b", "b").distinct())
