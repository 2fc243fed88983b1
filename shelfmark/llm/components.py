"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every linked node.

    ``links`` has columns ``a`` and ``b`` of one type; direction and repeats don't matter.  Each
    round ties the larger neighbours of every node to its smallest one, then the smaller ones,
    until each component is a star around its smallest node.  The number of rounds grows with
    the logarithm of the longest path.
    """
    edges = saved(_ordered(links), "links")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        edges = _ordered(_tied(both, larger=True))
        edges = saved(_ordered(_tied(edges.select(F.col("b").alias("a"), F.col("a").alias("b")), larger=False)), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from its smaller node to its larger one."""
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _tied(edges: DataFrame, larger: bool) -> DataFrame:
    """Replace each edge ``a``-``b`` by one from ``b`` to the smallest of ``a`` and its neighbours."""
    lowest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("lowest"))
    tied = edges.join(lowest, "a")
    if larger:
        return tied.where("b > a").select("lowest", "b").toDF("a", "b")
    return tied.select("lowest", "b").union(lowest.select("lowest", "a")).toDF("a", "b")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
