"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to its smallest one: the larger neighbours, or the smaller ones and the node."""
    if larger:
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    if larger:
        out = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    else:
        out = both.join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b")).union(least.select("a", "_least"))
    return out.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (a, b) but the smallest.

    Alternates two steps that hang neighbours under the smallest node they
    know until every component is one star.  Each step is two aggregations
    and a join on a table no larger than the links, and the number of steps
    grows with the logarithm of the longest chain.  Links with a NULL end are
    ignored.
    """
    links = stored(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    seen = None
    while True:
        links = stored(_stars(_stars(links, larger=True), larger=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
