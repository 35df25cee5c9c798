"""Small helpers for jobs of several steps: free column names, stored steps, groups and numbers in them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.session import work_path


def free_name(name: str, *frames: DataFrame) -> str:
    """`name`, with underscores added until no column of these frames has it."""
    taken = {c.lower() for frame in frames for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new folder under the shared checkpoint folder and read them back.

    Later steps then start from files that outlive a lost executor instead of
    repeating the work before them.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_in_groups(df: DataFrame, group: list[str], order: list[str], number_col: str, part_rows: int = 200_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however many rows one group holds.

    Groups are cut into parts by a hash of `order`; each part is numbered in
    one task and starts where the parts before it end. Rows that agree in
    `order` are interchangeable. The group columns must not be null. `df` is
    read twice.
    """
    part, start = free_name("_part", df), free_name("_start", df)
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias(start))
    largest = sizes.agg(F.max(start)).first()[0] or 0
    parts = 1 + int(largest) // part_rows
    cut = df.withColumn(part, F.pmod(F.xxhash64(F.lit(11), *order), F.lit(parts)))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*group, part)
        .agg(F.count(F.lit(1)).alias(start))
        .withColumn(start, F.coalesce(F.sum(start).over(before), F.lit(0)))
    )
    place: Column = F.row_number().over(Window.partitionBy(*group, part).orderBy(*order))
    return (
        cut.join(starts, [*group, part])
        .withColumn(number_col, (F.col(start) + place - 1).cast("bigint"))
        .select(*df.columns, number_col)
    )


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows sorted by the keys, one table for each group."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = [np.asarray(batch.column(k)) for k in keys]
        new = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        for begin, end in zip([0, *new], [*new, len(batch)]):
            if begin == end:
                continue
            key = tuple(c[begin] for c in columns)
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(begin, end - begin))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)
