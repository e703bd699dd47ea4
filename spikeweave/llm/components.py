"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every node of ``edges`` (a, b).

    Alternates two steps until no edge changes: every node hangs its larger
    neighbours on its smallest neighbour, then its smaller ones and itself.
    Each step is a partial minimum and a join with one row per node, so the
    neighbours of a node stream through and are never held together; adaptive
    execution splits them where they are very many.  Nulls and loops are ignored;
    no edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    pairs = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        pairs = (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b")))
                 .where("a != b").distinct().checkpoint())
