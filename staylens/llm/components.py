"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources.scratch import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.join(low, "u").where("v > u").select(F.col("low").alias("a"), F.col("v").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("b").agg(F.min("a").alias("low"))
    tied = edges.join(low, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return tied.union(low.select("low", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``links`` has columns a and b. Returns every linked ``id`` with its ``component``,
    the smallest id it is connected to. Rounds end when a round changes nothing; their
    number grows with the logarithm of the size, and no node gathers its neighbours."""
    edges = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    print_of = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (now := edges.agg(print_of.alias("print")).first()["print"]) != before:
        before = now
        edges = written(_small_star(_large_star(edges)), "links")
    stars = edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
