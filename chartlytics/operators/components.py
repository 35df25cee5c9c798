"""Groups of linked names in a graph of any size.

Each round moves every link towards the least name in reach: first the
neighbours above a name are linked to its least neighbour, then those below.
Long chains shrink by about half a round, and no name's neighbours are ever
gathered in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlytics.session import checkpoint_root


def _link_those_above(links: DataFrame) -> DataFrame:
    both = links.select(F.col("low").alias("name"), F.col("high").alias("other")).union(links.select("high", "low"))
    least = both.groupBy("name").agg(F.min("other").alias("least"))
    least = least.select("name", F.least("name", "least").alias("low"))
    return both.where("other > name").join(least, "name").select("low", F.col("other").alias("high"))


def _link_those_below(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("least").alias("low"), F.col("low").alias("high"))
    return moved.union(least.select(F.col("least").alias("low"), "high")).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(name, group_name) for every name that is linked to another; a group is called by its least name.

    `links` has two columns of the same orderable type. Direction, repeats,
    nulls and links of a name to itself don't matter. Every round is
    checkpointed, so a lost executor costs at most one.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    now = links.where(a != b).select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct().checkpoint()
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)")))
    before, after = None, now.select(state).first()[0]
    while after != before and after[0]:
        now = _link_those_below(_link_those_above(now)).checkpoint()
        before, after = after, now.select(state).first()[0]
    heads = now.select("low", "low").distinct()
    return now.select("high", "low").union(heads).toDF("name", "group_name")
