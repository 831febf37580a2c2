"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.llm.common import land


def large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node beside it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them (links lead from larger to smaller)."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (columns a, b): root is the smallest node it can reach.

    Large and small stars alternate until nothing changes; then every node links to its root. Each
    round is written to the shared folder, and hubs are reduced before they are joined.
    """
    now = land(spark, links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        now = land(spark, small_star(large_star(now)), "links")
        before, mark = mark, now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b")).distinct()
