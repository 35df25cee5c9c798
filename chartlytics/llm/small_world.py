"""Nearest vectors by inner product, from a navigable small-world graph for each shard.

Distinct vectors are dealt out to shards of bounded size. Each shard becomes
one row of flat arrays: its vectors and, level by level, every vector's
neighbours. Queries travel in blocks to all shards, walk the graph from the
sparse top level down, and the best of all shards are merged.

Every vector gets one more coordinate that makes all of them equally long. The
largest inner product with a query is then the smallest angle to it, so graphs
for angles serve vectors of any length.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.llm.tables import stored

_NONE = -np.inf


class SmallWorldGraph:
    """A layered graph over unit vectors.

    Level l holds the first `sizes[l]` vectors, so `neighbours[l]` is an array
    with a row for each of them. A vector without enough neighbours lists
    itself in the places left.
    """

    def __init__(self, vectors: np.ndarray, neighbours: list[np.ndarray]):
        self.vectors = vectors
        self.neighbours = neighbours

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 16, width: int = 64, batch: int = 512) -> SmallWorldGraph:
        """Link vectors that stand in random order; `width` candidates are weighed for each."""
        sizes = [len(vectors)]
        while sizes[-1] > 2 * degree:
            sizes.append(ceil(sizes[-1] / degree))
        graph = cls(vectors, [np.repeat(np.arange(n, dtype=np.int32)[:, None], 2 * degree, 1) for n in sizes])
        for level in range(len(sizes) - 1, -1, -1):
            done = 1
            if level + 1 < len(sizes):
                done = sizes[level + 1]
                graph.neighbours[level][:done] = graph.neighbours[level + 1]
            while done < sizes[level]:
                end = min(sizes[level], 2 * done, done + batch)
                graph._insert(level, done, end, degree, width)
                done = end
        return graph

    def _insert(self, level: int, begin: int, end: int, degree: int, width: int) -> None:
        new = self.vectors[begin:end]
        ids, sims = self._walk(level, new, self._entries(new, level), width)
        among = new @ new.T
        np.fill_diagonal(among, _NONE)
        near = np.argsort(-among, axis=1)[:, :width]
        ids = np.concatenate((ids, near + begin), 1)
        sims = np.concatenate((sims, np.take_along_axis(among, near, 1)), 1)
        own = np.arange(begin, end, dtype=np.int32)
        chosen, sims = self._spread(own, ids, sims, degree)
        self.neighbours[level][begin:end, :degree] = chosen
        linked = np.isfinite(sims)
        self._link_back(level, chosen[linked], np.repeat(own, linked.sum(1)), sims[linked])

    def _link_back(self, level: int, to: np.ndarray, source: np.ndarray, sims: np.ndarray) -> None:
        """Add each source to the neighbours of the vector that it links to; the best stay."""
        graph = self.neighbours[level]
        order = np.lexsort((-sims, to))
        to, source, sims = to[order], source[order], sims[order]
        targets, first, row = np.unique(to, return_index=True, return_inverse=True)
        place = np.arange(len(to)) - first[row]
        fits = place < graph.shape[1]
        now = graph[targets]
        old = np.einsum("tnd,td->tn", self.vectors[now], self.vectors[targets])
        old[now == targets[:, None]] = _NONE
        ids = np.repeat(targets[:, None], place[fits].max() + 1, 1)
        new = np.full(ids.shape, _NONE, old.dtype)
        ids[row[fits], place[fits]] = source[fits]
        new[row[fits], place[fits]] = sims[fits]
        graph[targets] = self._spread(targets, np.concatenate((now, ids), 1), np.concatenate((old, new), 1), graph.shape[1])[0]

    def _spread(self, own: np.ndarray, ids: np.ndarray, sims: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """At most `most` candidates of each vector, first those that are nearer to it than to any other chosen one."""
        order = np.argsort(-sims, axis=1, kind="stable")[:, : 3 * most]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        vectors = self.vectors[ids]
        hidden = (vectors @ vectors.transpose(0, 2, 1)) > sims[:, :, None]
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            chosen[:, k] = ~(hidden[:, k, :k] & chosen[:, :k]).any(1)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        return np.where(np.isfinite(sims), ids, own[:, None]).astype(np.int32), sims

    def _entries(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Where to enter a level: the nearest vector found on the levels above."""
        entry = np.zeros(len(queries), np.int64)
        for above in range(len(self.neighbours) - 1, level, -1):
            entry = self._walk(above, queries, entry, 4)[0][:, 0]
        return entry

    def _walk(self, level: int, queries: np.ndarray, entry: np.ndarray, width: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The `width` nearest vectors found for each query, nearest first; places left have no similarity.

        Each round looks at the neighbours of the `step` nearest vectors that
        were not looked at yet, for all queries at once.
        """
        graph = self.neighbours[level]
        ids = np.repeat(entry[:, None], width, 1)
        sims = np.full(ids.shape, _NONE, self.vectors.dtype)
        sims[:, 0] = np.einsum("qd,qd->q", self.vectors[entry], queries)
        waiting = np.zeros(ids.shape, bool)
        waiting[:, 0] = True
        met = np.full((len(queries), len(graph)), -1, np.int16)
        met[np.arange(len(queries)), entry] = 0
        left = np.arange(len(queries))
        while len(left):
            pick = np.argsort(np.where(waiting[left], -sims[left], np.inf), axis=1)[:, :step]
            waiting[left[:, None], pick] = False
            found = graph[ids[left[:, None], pick]].reshape(len(left), -1)
            rows, columns = np.nonzero(met[left[:, None], found] < 0)
            node = found[rows, columns]
            met[left[rows], node] = columns
            once = met[left[rows], node] == columns
            rows, columns, node = rows[once], columns[once], node[once]
            new = np.full(found.shape, _NONE, sims.dtype)
            new[rows, columns] = np.einsum("nd,nd->n", self.vectors[node], queries[left[rows]])
            both = np.concatenate((sims[left], new), 1)
            order = np.argsort(-both, axis=1, kind="stable")[:, :width]
            sims[left] = np.take_along_axis(both, order, 1)
            ids[left] = np.take_along_axis(np.concatenate((ids[left], found), 1), order, 1)
            waiting[left] = np.take_along_axis(np.concatenate((waiting[left], np.isfinite(new)), 1), order, 1)
            left = left[waiting[left].any(1)]
        return ids, sims

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of the `width` nearest vectors found for each query."""
        return self._walk(0, queries, self._entries(queries, 0), width)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(column.value_lengths())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = np.asarray(column.flatten(), np.float64)
    return rows


def _equally_long(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with one more coordinate; `longest` is the greatest length of all."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("nd,nd->n", scaled, scaled)))
    return np.concatenate((scaled, rest[:, None]), 1).astype(np.float32)


def usable(vector: str) -> Column:
    """True for vectors that are not null or zero and have only finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~odd, F.lit(False))


def _numbered(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col)
    return df.where(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b"), vector.alias("vector")
    )


def _first_holders(rows: DataFrame, most: int) -> DataFrame:
    """Each distinct vector once, with the `most` smallest ids that hold it."""
    place = F.row_number().over(Window.partitionBy("a", "b").orderBy("id"))
    few = rows.withColumn("place", place).where(F.col("place") <= most)
    return few.groupBy("a", "b").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector"))


def build_index(points: DataFrame, shards: int, width: int, longest: float, degree: int, candidates: int) -> DataFrame:
    """One row per shard: its vectors, the ids that hold each, and the neighbours on each level, as flat arrays."""

    def build(rows: pa.Table) -> pa.Table:
        vectors = _matrix(rows.column("vector"), width)
        order = np.random.default_rng(7).permutation(len(vectors))
        graph = SmallWorldGraph.build(_equally_long(vectors[order], longest), degree, candidates)
        levels = pa.array([[level.tobytes() for level in graph.neighbours]], pa.list_(pa.binary()))
        holders = rows.column("ids").combine_chunks().take(pa.array(order))
        ids = pa.ListArray.from_arrays(pa.array([0, len(holders)], pa.int32()), holders)
        columns = [rows.column("shard")[:1], pa.array([vectors[order].tobytes()], pa.binary()), ids, levels]
        return pa.table(columns, names=["shard", "vectors", "ids", "levels"])

    dealt = points.withColumn("shard", F.pmod(F.xxhash64("b", "a"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInArrow(build, "shard int, vectors binary, ids array<array<long>>, levels array<binary>")


def _search_shard(index: pa.Table, block: pa.Table, width: int, longest: float, degree: int, found: int, most: int) -> pa.Table:
    """For each query of a block, the `most` nearest ids that a shard's graph finds."""
    vectors = np.frombuffer(index.column("vectors")[0].as_py()).reshape(-1, width)
    levels = [np.frombuffer(level, np.int32).reshape(-1, 2 * degree) for level in index.column("levels")[0].as_py()]
    graph = SmallWorldGraph(_equally_long(vectors, longest), levels)
    holders = index.column("ids").combine_chunks().flatten()
    first, sizes = np.asarray(holders.offsets), np.asarray(holders.value_lengths())
    ids = np.asarray(holders.values)
    queries = block.column("queries").combine_chunks().flatten()
    a, b, rows = (queries.field(n) for n in ("a", "b", "vector"))
    out = []
    for k in range(0, len(queries), 500):
        wanted = _matrix(rows.slice(k, 500), width)
        unit = np.concatenate((wanted / np.linalg.norm(wanted, axis=1)[:, None], np.zeros((len(wanted), 1))), 1)
        near, sims = graph.search(unit.astype(np.float32), found)
        query, place = np.nonzero(np.isfinite(sims))
        near = near[query, place]
        score = np.einsum("nd,nd->n", vectors[near], wanted[query])
        copies = sizes[near]
        at = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        holder = ids[np.repeat(first[near], copies) + at]
        query, score = np.repeat(query, copies), np.repeat(score, copies)
        order = np.lexsort((holder, -score, query))
        query, score, holder = query[order], score[order], holder[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < most
        out.append((query[keep] + k, holder[keep], score[keep]))
    query, holder, score = (np.concatenate(x) for x in zip(*out))
    return pa.table({"a": a.take(pa.array(query)), "b": b.take(pa.array(query)), "id": holder, "score": score})


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 10_000,
    block_rows: int = 2_000,
    degree: int = 16,
    candidates: int = 64,
    found: int = 100,
) -> DataFrame:
    """The `k` vectors with the largest inner product with each query, other than the one with the query's id.

    Returns query_id, rank (from 1), the id column and score, the inner product
    in double precision; ties go to the smaller id. With fewer than `k` others
    all are returned. Rows without an id take no part, nor do vectors that are
    null or zero or hold a null or non-finite component; a shorter vector counts
    as if zeros followed. Rows that repeat an id are candidates of their own.

    The search is approximate: `found` vectors are kept in sight in each shard,
    `candidates` while its graph is built; more find more. Equal vectors are
    searched once, however many rows hold them.
    """
    most = k + 1  # the query's own row may be among them
    points = stored(_first_holders(_numbered(vectors, id_col, vector_col), most), "distinct-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    n, width, longest = points.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(length)).first()
    asked = _numbered(queries, id_col, vector_col)
    distinct = asked.groupBy("a", "b").agg(F.first("vector").alias("vector"))
    width = max(width or 0, asked.agg(F.max(F.size("vector"))).first()[0] or 0)
    shards, blocks = ceil(n / shard_rows) or 1, ceil(distinct.count() / block_rows) or 1

    index = stored(build_index(points, shards, width, longest, degree, candidates), "vector-graphs")
    block = F.pmod(F.xxhash64("a", "b"), F.lit(blocks)).cast("int").alias("block")
    packed = distinct.groupBy(block).agg(F.collect_list(F.struct("a", "b", "vector")).alias("queries"))
    to_shards = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    to_blocks = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(index: pa.Table, block: pa.Table) -> pa.Table:
        if not len(index) or not len(block):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _search_shard(index, block, width, longest, degree, found, most)

    near = (
        to_blocks.groupBy("shard", "block")
        .cogroup(to_shards.groupBy("shard", "block"))
        .applyInArrow(search, "a long, b long, id long, score double")
    )
    best = Window.partitionBy("a", "b").orderBy(F.desc("score"), "id")
    merged = (
        near.withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= most)
        .groupBy("a", "b")
        .agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (
        asked.select(F.col("id").alias("query_id"), "a", "b")
        .join(merged, ["a", "b"])
        .select("query_id", F.posexplode(others))
        .select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias(id_col), "col.score")
    )
