"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.frames import kept_table


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    near = _both_ways(links)
    least = near.groupBy("a").agg(F.min("b").alias("m"))
    return (
        near.where("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (
        down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(least.select("a", F.col("m").alias("b")))
    )


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node it is connected with), for every linked node.

    Alternates the large-star and small-star steps until every node points at
    its root; the number of passes grows with the logarithm of the longest
    chain.  A node with very many links costs one partial minimum per task and
    a join that adaptive execution can split, never a list in one place.
    Self-links and repeats are harmless; no links give an empty table.
    """
    now = kept_table(
        links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b").distinct(), "links")
    mark = None
    while True:
        now = kept_table(_small_star(_large_star(now)).where("a <> b").distinct(), "links")
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = tuple(seen)
