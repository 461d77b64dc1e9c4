"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casement.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(u, v)`` with the smallest node it is connected to.

    Returns ``node, root``, one row per node that has an edge.  Each pass links a
    node's neighbours to its smallest neighbour, first the larger ones and then
    the smaller ones, until every node hangs on its root; the number of passes
    grows with the logarithm of the component size.  Every pass is a grouping
    with partial sums and a join, and its result is stored.  Edges with a null
    end are ignored; an empty table gives an empty result.
    """
    larger, smaller = F.greatest("u", "v"), F.least("u", "v")
    stars = saved(edges.where("u <> v").select(larger.alias("u"), smaller.alias("v")).distinct(), "edges")
    before = None
    while before != (now := _fingerprint(stars)):
        before = now
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        stars = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        down = stars.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = saved(down.union(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
    roots = stars.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    digest = F.sum(F.shiftright(F.xxhash64("u", "v"), 24))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())
