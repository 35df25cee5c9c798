"""Gap-free 1..N ids in a global order, without a single-partition window.

The rows are range-partitioned and sorted on the order key; within each
partition monotonically_increasing_id() counts rows in order (the partition
index sits in its upper bits). Per-partition row counts, one row per
partition, give each partition its offset. The only data shuffle is the range
sort; the offsets table is bounded by the number of partitions, so it is
broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.session import checkpoint_root

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def sequence_ids(df: DataFrame, order: list[Column | str], id_col: str = "id") -> DataFrame:
    """Number the rows 1..N in the given order, adding `id_col` (bigint) first.

    The order must be total (no ties) for ids to be reproducible. The sorted,
    tagged rows are checkpointed to the session's checkpoint folder so that
    the counting job and the numbering job see the same partitioning, and
    lineage is cut before the join.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint")
    )
    cols = [c for c in df.columns if c != id_col]
    return numbered.select(id_col, *cols)
