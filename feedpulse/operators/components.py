"""Connected components of a graph that is given by its links, by contracting stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named after
    its smallest node.

    Each step hangs the larger neighbours of every node, then its smaller ones, on the smallest
    node it knows. The number of steps grows with the logarithm of the longest path, and a node
    with very many neighbours is an aggregation that Spark combines before the shuffle.
    """
    links = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = least.select("a", F.col("m").alias("b")).unionByName(smaller.where("a != b")).distinct()
        links = materialize(stars)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("a")).distinct().select("a", F.col("a").alias("b"))
    return links.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
