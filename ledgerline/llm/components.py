"""Connected components of a graph given as links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node near it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.where("b > a").join(near, "a").select(F.col("low").alias("a"), "b").distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them. Links have a < b."""
    near = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(near, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.union(near.select(F.col("low").alias("a"), "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: rows (node, component), component its least node.

    ``links`` has whole numbers a < b. Each pass brings every node nearer to the least node it
    can reach, so few passes are needed even for long chains. A node with very many links is
    reduced to its minimum in each task before anything is shuffled. Each pass is written to
    the shared folder, so that a lost executor only repeats the current one.
    """
    before, current = None, materialize(links.select("a", "b").distinct(), "links")
    while True:
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return current.select(F.col("b").alias("node"), F.col("a").alias("component")).union(current.select("a", "a").distinct())
        before, current = state, materialize(small_star(large_star(current)), "links")
