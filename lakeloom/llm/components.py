"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.tables import stored


def _stars(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Tie the neighbours of every node to the least of them.

    Either only those after the node, or only those before it and the node.
    """
    a, b = F.col("a"), F.col("b")
    if smaller_only:
        around = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    else:
        around = edges.select("a", "b").union(edges.select(b, a))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = around.join(least, "a")
    if smaller_only:
        out = tied.select(b, "m").union(least.select("a", "m"))
    else:
        out = tied.where(b > a).select(b, "m")
    return out.toDF("a", "b").where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node with an edge.

    ``edges`` has the long columns ``a`` and ``b``.  Every round ties neighbours
    to smaller nodes, until each component is a star; no node's neighbours are
    ever gathered in one place.
    """
    edges, before = stored(edges.where("a <> b").select("a", "b").distinct(), "edges"), None
    while True:
        edges = stored(_stars(_stars(edges, False), True), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
