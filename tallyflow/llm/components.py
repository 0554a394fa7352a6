"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    """The lowest neighbour of every node ``a``, combined before the shuffle."""
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("lowest"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``a``, ``b``: longs); root is the smallest reachable node.

    Alternates two steps until every tree is a star: each node hands its larger neighbours to its
    lowest one, then its smaller neighbours. The number of edges never grows, the rounds grow with
    the logarithm of the longest path, and a node with very many neighbours is split like any
    skewed join. Each round is checkpointed. Loops and repeated edges do no harm.
    """
    down = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = _lowest(both).select("node", F.least("node", "lowest").alias("lowest"))
        larger = (both.filter("b > a").join(centre, F.col("a") == F.col("node"))
                  .select(F.col("b").alias("a"), F.col("lowest").alias("b"))).unionByName(
            _lowest(both).filter("lowest < node").select(F.col("node").alias("a"), F.col("lowest").alias("b"))).distinct()
        centre = _lowest(larger)
        down = (larger.join(centre, F.col("a") == F.col("node"))
                .select(F.explode(F.array(F.struct("a", F.col("lowest").alias("b")), F.struct(F.col("b").alias("a"), F.col("lowest").alias("b")))).alias("e"))
                .select("e.*").filter("a != b").distinct().checkpoint())
        now = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return down.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
