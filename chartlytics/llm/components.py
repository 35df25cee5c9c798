"""Connected components of a large graph by alternating star contractions.

Each round links every node's neighbours to the least of them, first those
above the node, then those below. Long paths shrink by about half a round, and
no node's neighbours are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlytics.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(least, "high")
    below = joined.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return below.union(least.toDF("high", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected graph; a component is named by its least node.

    `edges` has two columns of long ids; loops, repeats and null ends are
    ignored, and nodes without another end don't appear.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before, now = None, current.select(mark).first()[0]
    while now != before and now[0]:
        current = stored(_small_star(_large_star(current)), "links")
        before, now = now, current.select(mark).first()[0]
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        current.select("low", "low").distinct()
    )
