"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm import tables


#: A node's edges are dealt to so many tasks by their other end, since one node may have most of them.
SHARES = 64


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with ``least``, the smallest neighbour of each ``a``. Only one row for each share of
    a node's edges is ever gathered by node."""
    edges = edges.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)))
    shares = edges.groupBy("a", "share").agg(F.min("b").alias("least"))
    nodes = shares.groupBy("a").agg(F.min("least").alias("least"))
    return edges.join(shares.select("a", "share").join(nodes, "a"), ["a", "share"]).drop("share")


def connected(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) as (node, root): every node with the smallest node of its component.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest of them. The number of rounds grows with the logarithm of the
    graph's size; no component is ever gathered in one place.
    """
    stars = tables.saved(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b")).distinct()
        before = state
        both = stars.union(stars.select("b", "a"))
        larger = _with_least(both).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smaller = _with_least(larger)
        stars = tables.saved(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").union(
            smaller.select("a", "least")).distinct())
