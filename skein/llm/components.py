"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.common import materialize


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                 .first())


def _hang_on_least(pairs: DataFrame) -> DataFrame:
    """(v, u) neighbour rows -> each neighbour and the node itself tied to the least of them."""
    least = pairs.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("m", "v").alias("m"))
    tied = pairs.join(least, "v").select(F.col("u").alias("a"), F.col("m").alias("b"))
    own = least.select(F.col("v").alias("a"), F.col("m").alias("b"))
    return tied.union(own).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id that occurs in ``edges`` (a, b); the component is its
    smallest id.

    Alternates two steps until nothing changes: ties each node's larger neighbours to its
    least neighbour, then its smaller ones.  Each pass is written to the shared checkpoint
    folder, and the number of passes grows with the logarithm of the component's width.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    seen = None
    while (now := _digest(links)) != seen:
        seen = now
        both = links.select(F.col("a").alias("v"), F.col("b").alias("u")).union(
            links.select(F.col("b").alias("v"), F.col("a").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select(
            "v", F.least("m", "v").alias("m"))
        large = (both.join(least, "v").where("u > v")
                 .select(F.col("u").alias("a"), F.col("m").alias("b")).where("a != b").distinct())
        links = materialize(_hang_on_least(large.select(F.col("a").alias("v"),
                                                        F.col("b").alias("u"))))
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
