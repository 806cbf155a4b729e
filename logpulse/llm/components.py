"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.session import release, stage_table


def _settled(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has one only, which has none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return nodes.where("below > 1 OR below = 1 AND above = 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node, root.

    ``links`` has long columns a and b in any order. Alternates two steps until
    each component is a star around its smallest node: every node's larger
    neighbours link to its smallest one, then every node's smaller neighbours do.
    Each step is a grouping and a join, so no component or node's neighbours ever
    meet in one place.
    """
    edges = stage_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = stage_table(small.union(least.select("a", "m")).distinct(), "links")
        release(edges)
        edges = after
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
