"""Documents in shards of nearly equal bytes, by a histogram sort.

Every row has a key of two hashes: of its text, so that equal texts lie side
by side, and of its id, so that a text shared by very many rows can still be
cut. Bytes below candidate keys are counted exactly across all partitions; the
candidates around each shard border are refined until the border is within the
tolerance. Only then are the rows exchanged, once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.llm.tables import free_name, stored

_KEY_BITS = 63
_DIGIT_BITS = 10


@dataclass(frozen=True)
class _Range:
    """Keys still searched for a border: those whose text hash (or, once `text_key` is set, whose id hash
    under that text hash) begins with `prefix` when `shift` bits are cut off. `below`: bytes of all smaller keys."""

    prefix: int
    shift: int
    below: int
    text_key: int | None = None

    def holds(self, text_key: Column, id_key: Column) -> Column:
        if self.text_key is None:
            return F.shiftright(text_key, self.shift) == self.prefix
        return (text_key == self.text_key) & (F.shiftright(id_key, self.shift) == self.prefix)

    def border(self, key: int) -> tuple[int, int]:
        """The composite key at which `key` of the searched hash begins."""
        return (key, 0) if self.text_key is None else (self.text_key, key)


def _histogram(keys: DataFrame, ranges: list[_Range]) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each range, its sub-ranges that hold rows: (digit, bytes, least key, greatest key), in order."""
    text_key, id_key = F.col("text_key"), F.col("id_key")
    which, searched, digit = F.lit(None).cast("int"), F.lit(None).cast("bigint"), F.lit(None).cast("bigint")
    for i, r in enumerate(ranges):
        key = text_key if r.text_key is None else id_key
        cut = max(0, r.shift - _DIGIT_BITS)
        inside = r.holds(text_key, id_key)
        which = F.when(inside, F.lit(i)).otherwise(which)
        searched = F.when(inside, key).otherwise(searched)
        digit = F.when(inside, F.shiftright(key, cut)).otherwise(digit)
    counts = (
        keys.select(which.alias("range"), searched.alias("key"), digit.alias("digit"), "size")
        .where("range is not null")
        .groupBy("range", "digit")
        .agg(F.sum("size"), F.min("key"), F.max("key"))
    )
    found: dict[int, list[tuple[int, int, int, int]]] = {i: [] for i in range(len(ranges))}
    for i, d, size, least, greatest in counts.collect():  # at most shards * 2**_DIGIT_BITS rows
        found[i].append((d, size, least, greatest))
    return {i: sorted(rows) for i, rows in found.items()}


def find_borders(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The key at which each shard but the first begins.

    `keys` has text_key, id_key (63-bit) and size. A border is off its ideal
    place by at most `tolerance` of a shard's bytes, or by half a row where one
    row is larger than that.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    borders: dict[int, tuple[int, int]] = {}
    open_ = {k: _Range(0, _KEY_BITS, 0) for k in range(1, shards)} if total else {}
    while open_:
        ranges = list(dict.fromkeys(open_.values()))
        counted = _histogram(keys, ranges)
        for k, searched in list(open_.items()):
            goal, below = total * k / shards, searched.below
            for digit, size, least, greatest in counted[ranges.index(searched)]:
                if below + size >= goal:
                    break
                below += size
            low, high = goal - below, below + size - goal
            single = least == greatest
            if min(low, high) <= slack or (single and searched.text_key is not None):
                borders[k] = searched.border(least if low <= high else greatest + 1)
                del open_[k]
            elif single:
                open_[k] = _Range(0, _KEY_BITS, below, least)
            else:
                open_[k] = _Range(digit, max(0, searched.shift - _DIGIT_BITS), below, searched.text_key)
    return [borders.get(k, (0, 0)) for k in range(1, shards)]


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 16,
    tolerance: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_bytes: int = 64_000_000,
) -> DataFrame:
    """Add `size`, `shard` (from 0) and `slot` (gapless from 0 in each shard) to every document.

    A document's size is its text's UTF-8 bytes plus 1; a null text counts as
    none. Shards hold nearly equal sums of sizes. Equal texts share a shard
    unless a border falls among them. Rows arrive partitioned by parts of a
    shard of about `part_bytes`, so that each part can be written by one task.
    Null ids and repeated rows are placed like any others. Columns named like
    an added one are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    text_key, id_key, part, start = (free_name(n, docs) for n in ("_text_key", "_id_key", "_part", "_start"))
    keyed = (
        docs.withColumn("size", (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("bigint"))
        .withColumn(text_key, F.shiftrightunsigned(F.xxhash64(F.col(text_col)), 1))
        .withColumn(id_key, F.shiftrightunsigned(F.xxhash64(F.lit(7), F.col(id_col)), 1))
    )
    keys = stored(keyed.select(F.col(text_key).alias("text_key"), F.col(id_key).alias("id_key"), "size"), "shard-keys")
    borders = find_borders(keys, shards, tolerance)
    parts = 1 + int((keys.agg(F.sum("size")).first()[0] or 0) / shards // part_bytes)

    def placed(df: DataFrame, text_key: str, id_key: str) -> DataFrame:
        above = [
            ((F.col(text_key) > t) | ((F.col(text_key) == t) & (F.col(id_key) >= i))).cast("int") for t, i in borders
        ]
        return df.withColumn("shard", reduce(add, above, F.lit(0))).withColumn(
            part, F.pmod(F.xxhash64(text_key, id_key), F.lit(parts)).cast("int")
        )

    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed(keys, "text_key", "id_key")
        .groupBy("shard", part)
        .agg(F.count(F.lit(1)).alias(start))
        .withColumn(start, F.coalesce(F.sum(start).over(before), F.lit(0)))
    )
    in_part = Window.partitionBy("shard", part).orderBy(text_key, id_key)
    return (
        placed(keyed, text_key, id_key)
        .join(starts, ["shard", part])
        .withColumn("slot", (F.col(start) + F.row_number().over(in_part) - 1).cast("bigint"))
        .select(*docs.columns, "size", "shard", "slot")
    )
