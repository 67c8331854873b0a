"""Connected groups of a graph given by its links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_neighbours(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``m``, the smallest of a and its neighbours b. Grouped and joined, so that a node with very
    many neighbours is summed up before it moves and its rows can be split."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (a, b; any order, loops and repeats allowed); the root is the
    smallest node of the group. Each round joins stars to the smallest node they touch and is checkpointed."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = least_neighbours(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = least_neighbours(large)
        links = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b"))).where("a != b").distinct().checkpoint()
        last, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
