"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail.llm.staging import cut, discard


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every node in ``links`` (a, b): the smallest id that it can reach.

    Alternates two rewrites of the links until nothing changes: each node hands
    its larger neighbours, then its smaller ones, to the smallest neighbour.
    The rounds grow with the logarithm of the longest path, and links never
    grow in number. The smallest neighbour is an aggregate joined back, so a
    node with very many links is no single task's work.
    """
    links = cut(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        before, links = links, cut(small.filter("a != b").distinct())
        discard(before)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        links.select("b", "b").distinct())
