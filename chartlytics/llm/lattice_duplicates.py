"""Near-duplicate embeddings by lattice hashing.

Several random projections take each vector to eight dimensions, where the
nearest point of the E8 lattice names its cell. A vector is kept in its own
cell of each projection and also looked up in the nearest neighbouring cells.
Vectors that meet are compared by cosine. Equal vectors are compared once, a
crowded cell is worked on in blocks, and only link counts and one edge per
vector and block leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlytics.llm.components import connected_components
from chartlytics.llm.tables import free_name, sorted_groups, stored

#: The 240 shortest vectors of the lattice: two entries of 1 or -1, or eight of 1/2 with an even number of minus signs.
_NEIGHBOURS = np.array(
    [
        [dict(((i, a), (j, b))).get(k, 0.0) for k in range(8)]
        for i, j in combinations(range(8), 2)
        for a, b in product((1.0, -1.0), repeat=2)
    ]
    + [v for v in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
)
_KEYS = np.random.default_rng(8_240).integers(1, 2**62, 8, dtype=np.int64) | 1


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2 != 0)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row of eight numbers."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(units: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """Keys of each unit vector's cells: by table, its own cell and then the nearest `probes` neighbours."""
    directions = np.random.default_rng(units.shape[1]).standard_normal((tables, units.shape[1], 8)) * scale
    keys = np.empty((len(units), tables, 1 + probes), np.int64)
    for table in range(tables):
        x = units @ directions[table]
        home = nearest_lattice_points(x)
        nearest = np.argsort(-((x - home) @ _NEIGHBOURS.T), axis=1)[:, :probes]
        points = np.concatenate((home[:, None], home[:, None] + _NEIGHBOURS[nearest]), axis=1)
        keys[:, table] = ((2 * points).astype(np.int64) * _KEYS).sum(axis=2) * (2 * table + 1) + table
    return keys


def unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per dimension, the places of usable vectors and these vectors in double precision with length 1.

    Null, empty and zero vectors and those with null or non-finite parts are left out.
    """
    sizes = np.asarray(vectors.value_lengths().fill_null(0), np.int64)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    begin = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        rows = flat[begin[at][:, None] + np.arange(size)]
        largest = np.abs(rows).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        rows = rows[good] / largest[good][:, None]
        yield at[good], rows / np.linalg.norm(rows, axis=1)[:, None]


def _hashed(vectors: DataFrame, tables: int, probes: int, scale: float) -> DataFrame:
    """Usable vectors with the list of their cells."""

    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, len(batch), 1000)):
                for at, units in unit_vectors(part.column("vector")):
                    keys = cells(units, tables, probes, scale).reshape(len(at), tables * (1 + probes))
                    offsets = (np.arange(len(at) + 1) * keys.shape[1]).astype(np.int32)
                    rows = part.take(pa.array(at))
                    lists = pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1)))
                    yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*rows.schema.names, "cells"])

    kind = dict(vectors.dtypes)["vector"]
    return vectors.select("id", "copies", "vector").mapInArrow(hash_, f"id long, copies long, vector {kind}, cells array<long>")


def _met_before(one: np.ndarray, two: np.ndarray, cell: int) -> np.ndarray:
    """Whether pairs of vectors, given by their cells in all tables, also meet in a cell that comes before this one."""
    home_one, home_two = one[:, :, 0], two[:, :, 0]
    in_one = (home_one[:, :, None] == two).any(axis=2)  # they meet in the first vector's own cell
    in_two = (home_two[:, :, None] == one).any(axis=2)
    here = (in_one & (home_one == cell)) | (in_two & (home_two == cell))
    table = here.argmax(axis=1)
    earlier = np.arange(one.shape[1]) < table[:, None]
    rows = np.arange(len(one))
    lower = (in_one & (home_one < cell))[rows, table] | (in_two & (home_two < cell))[rows, table]
    return ((in_one | in_two) & earlier).any(axis=1) | lower


def _linked(rows: DataFrame, threshold: float, tables: int) -> DataFrame:
    """(id, links, other) from the vectors that meet in each block of a cell.

    `links` counts partners that no earlier cell has counted; `other` is the
    least id that the links found in this block reach.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["cell", "low", "high"]):
            group = group.combine_chunks()
            if len(group) < 2:
                continue
            for at, units in unit_vectors(group.column("vector").chunk(0)):
                ids, copies, home, part = (np.asarray(group.column(c))[at] for c in ("id", "copies", "home", "part"))
                near = (units @ units.T >= threshold) & (home[:, None] | home) & (ids[:, None] != ids)
                if group.column("low")[0] != group.column("high")[0]:
                    near &= part[:, None] != part
                one, two = np.nonzero(np.triu(near))
                if not len(one):
                    continue
                keys = np.asarray(group.column("cells").chunk(0).flatten()).reshape(len(group), tables, -1)[at]
                new = np.ones(len(one), dtype=bool)
                for k in range(0, len(one), 100_000):
                    some = slice(k, k + 100_000)
                    new[some] = ~_met_before(keys[one[some]], keys[two[some]], group.column("cell")[0].as_py())
                links = np.bincount(one[new], copies[two[new]], len(at)) + np.bincount(two[new], copies[one[new]], len(at))
                least = ids.copy()
                while True:
                    before = least.copy()
                    np.minimum.at(least, one, least[two])
                    np.minimum.at(least, two, least[one])
                    if (before == least).all():
                        break
                found = np.unique(np.concatenate((one, two)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[found]), pa.array(links[found].astype(np.int64)), pa.array(least[found])],
                    names=["id", "links", "other"],
                )

    return rows.mapInArrow(link, "id long, links long, other long")


def group_similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    tables: int = 16,
    probes: int = 2,
    scale: float = 1.0,
    block_rows: int = 1_000,
) -> DataFrame:
    """Add n_links, component_id and kept to every vector.

    Vectors are linked at a cosine of at least `threshold` in double precision.
    n_links counts a vector's direct partners, component_id is the least id
    that links reach, and kept marks the vector of that id. Every link reported
    is right; with the given tables over 999 of 1,000 links at a cosine of
    0.95 are found, and more of the closer ones. Null, empty
    and zero vectors, those with null or non-finite parts and those of another
    dimension link with nothing. Ids are whole numbers; rows without one link
    with nothing, have no component and are kept. Columns named like an added
    one are replaced.
    """
    vectors = vectors.drop("n_links", "component_id", "kept")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    distinct = stored(
        rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies")),
        "distinct-vectors",
    )
    hashed = stored(_hashed(distinct, tables, probes, scale), "vector-cells")
    listed = hashed.select("id", F.posexplode("cells").alias("place", "cell"))
    listed = listed.select("id", "cell", (F.col("place") % (1 + probes) == 0).alias("home"))
    crowds = listed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.max("home").alias("any_home"))
    crowds = crowds.where("rows > 1 and any_home").select("cell", F.ceil(F.col("rows") / block_rows).cast("int").alias("parts"))
    blocks = (
        listed.join(crowds, "cell")
        .join(hashed, "id")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "with"))
        .withColumn("high", F.greatest("part", "with"))
        .drop("parts", "with")
        .repartition("cell", "low", "high")
        .sortWithinPartitions("cell", "low", "high")
    )
    found = stored(_linked(blocks, threshold, tables), "vector-links")

    usable = distinct.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    copies = rows.join(usable.select("vector", F.col("id").alias("first"), "copies"), "vector").select("id", "first", "copies").distinct()
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "other").union(copies.select("id", "first")))
    key, node = free_name("_id", vectors), free_name("_node", vectors)
    counted = (
        copies.join(links, "first", "left")
        .groupBy(F.col("id").alias(node))
        .agg(F.sum(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
        .join(groups.withColumnRenamed("node", node), node, "left")
    )
    return (
        vectors.withColumn(key, F.col(id_col).cast("long"))
        .join(counted, F.col(key) == F.col(node), "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("bigint"))
        .withColumn("component_id", F.coalesce("component", key))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
        .select(*vectors.columns, "n_links", "component_id", "kept")
    )
