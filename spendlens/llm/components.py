"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node it reaches, from edges ``a``, ``b``.

    Each round first links every larger neighbour of a node, then every smaller
    one, to the smallest node around it, until each component is a star.  Nodes
    without an edge do not appear.  Edges never leave the executors.
    """
    stars, seen = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = cut_lineage(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(),
                            "larger-neighbours")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        stars = cut_lineage(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                            .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "smaller-neighbours")
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
