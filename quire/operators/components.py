"""Connected components of an edge table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round hangs every node's neighbours on the smallest of them, first the larger neighbours, then the
    smaller ones, until each node hangs on the top of its component alone.  Rounds grow with the logarithm of the
    longest path; edges that arrive as such stars take none.
    """
    pairs = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not all_stars(pairs):
        both = pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.inline(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        pairs = cut_lineage(small.where("a != b").distinct())
    tops = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)


def all_stars(pairs: DataFrame) -> bool:
    """Whether every node of ``pairs`` either hangs on one other node or has nodes hanging on it, never both."""
    ends = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))))
    roles = ends.groupBy("node").agg((F.sum("hangs") + F.max("holds")).alias("roles"))
    return (roles.agg(F.max("roles")).first()[0] or 0) <= 1
