"""How conversations share their beginnings: a trie of turns, counted by shards of conversations.

Every turn is known by a digest of itself and all turns before it, so equal
beginnings have equal digests. A node belongs to the smallest conversation that
starts with it. Sums over a node's subtree are built from parts. Conversations
are dealt out to tasks; each task gives every distinct digest it meets a slot by
a minimal perfect hash, scatters the numbers of the nodes that its
conversations own into flat arrays, and adds them up through an array of parent
slots, the deepest turns first. The parts of each node are then added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlytics.llm.tables import stored
from chartlytics.llm.words import mix

_ROOT = b"\0" * 16
_KEY = np.dtype([("high", np.uint64), ("low", np.uint64)])
_PATH = {"conv": pa.int64(), "depth": pa.int64(), "node": pa.binary(), "parent": pa.binary(), "bytes": pa.int64(), "ends": pa.bool_()}

#: Ids joined before they are sent on to be hashed.
_IDS_PER_PIECE = 10_000


class SlotTable:
    """A minimal perfect hash: each of n distinct digests has a slot of its own from 0 to n - 1.

    On each level the digests left are hashed into twice as many places. Those
    alone in their place stay there; the others go on to the next level. A slot
    is the number of places taken before it. The digests are kept in their
    slots, so that a look-up can tell a stranger.
    """

    def __init__(self, digests: np.ndarray):
        self._levels: list[tuple[np.ndarray, int]] = []
        left, before = digests, 0
        while len(left):
            places = 2 * len(left) + 1
            at = self._place(left, len(self._levels), places)
            alone = np.bincount(at, minlength=places) == 1
            self._levels.append((np.concatenate(([0], np.cumsum(alone))), before))
            before += int(alone.sum())
            left = left[~alone[at]]
        self.digests = np.zeros(len(digests), _KEY)
        self.digests[self._slots(digests)] = digests

    @staticmethod
    def _place(digests: np.ndarray, level: int, places: int) -> np.ndarray:
        return (mix(digests["high"] ^ mix(digests["low"] + np.uint64(level))) % np.uint64(places)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(digests), -1, np.int64), np.arange(len(digests))
        for level, (taken, before) in enumerate(self._levels):
            at = self._place(digests[left], level, len(taken) - 1)
            here = taken[at + 1] > taken[at]
            slots[left[here]] = before + taken[at[here]]
            left = left[~here]
        return slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for digests that have none."""
        slots = self._slots(digests)
        known = slots >= 0
        known[known] = self.digests[slots[known]] == digests[known]
        return np.where(known, slots, -1)


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def _paths(turns: DataFrame) -> DataFrame:
    """The nodes that each conversation passes, the root first, from turns in order; `ends` marks its last one."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None
        for batch in batches:
            rows = []
            for conv, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv", "digest", "bytes"))):
                if last is None or last[0] != conv:
                    if last:
                        rows.append((*last, True))
                    last = (conv, 0, _ROOT, None, 0)
                if turn is not None:
                    rows.append((*last, False))
                    last = (conv, last[1] + 1, hashlib.blake2b(last[2] + turn, digest_size=16).digest(), last[2], size)
            yield _batch(rows, _PATH)
        if last:
            yield _batch([(*last, True)], _PATH)

    return turns.mapInArrow(follow, "conv long, depth long, node binary, parent binary, bytes long, ends boolean")


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    """Digests of 16 bytes as pairs of numbers; null is the root, which is nobody's child."""
    return np.frombuffer(b"".join(x or _ROOT for x in column.to_pylist()), _KEY)


def subtree_sums(depth: np.ndarray, nodes: np.ndarray, parents: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct nodes, the sums of `values` over their subtrees, and which of them lack their parent here."""
    order = np.lexsort((nodes["low"], nodes["high"]))
    first = order[np.concatenate(([True], nodes[order][1:] != nodes[order][:-1]))]
    table = SlotTable(nodes[first])
    slots = table.find(nodes[first])
    parent, level = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
    parent[slots], level[slots] = table.find(parents[first]), depth[first]
    sums = np.zeros((len(first), values.shape[1]), np.int64)
    np.add.at(sums, table.find(nodes), values)
    for same in np.split(by_level := np.argsort(-level, kind="stable"), np.flatnonzero(np.diff(level[by_level])) + 1):
        inner = same[(parent[same] >= 0) & (level[same] > 0)]
        np.add.at(sums, parent[inner], sums[inner])
    return table.digests, sums, (parent < 0) & (level > 0)


def _subtree_parts(rows: DataFrame, block_turns: int) -> DataFrame:
    """Parts of the sums over each node's subtree, from rows sorted by conversation, the deepest turn first.

    Where a block ends inside a conversation, the sums so far go on to the
    turn above, which comes first in the next block.
    """

    def count(block: pa.Table, carried: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        values = np.stack([np.asarray(block[c], np.int64) for c in ("leaves", "saved")], 1)
        values[0] += carried
        digests, sums, cut = subtree_sums(np.asarray(block["depth"]), _keys(block["node"]), _keys(block["parent"]), values)
        some = sums.any(1)
        data = digests[some].tobytes()
        found = pa.Array.from_buffers(pa.binary(), some.sum(), [None, pa.py_buffer(np.arange(0, len(data) + 1, 16, dtype=np.int32)), pa.py_buffer(data)])
        parts = pa.RecordBatch.from_arrays([found, *(pa.array(c) for c in sums[some].T)], names=["node", "leaves", "saved"])
        return parts, sums[cut].sum(0)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, carried = [], 0, np.zeros(2, np.int64)
        for batch in batches:
            while len(batch):
                part = batch.slice(0, block_turns - held)
                batch = batch.slice(len(part))
                block.append(part)
                held += len(part)
                if held == block_turns:
                    found, carried = count(pa.Table.from_batches(block), carried)
                    yield found
                    block, held = [], 0
        if block:
            yield count(pa.Table.from_batches(block), carried)[0]

    return rows.mapInArrow(add_up, "node binary, leaves long, saved long")


def _end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 digest of the ids that end at each node, ascending and joined by commas.

    Ranges of ids are joined in parallel, also those of one node; what is left
    to one task for a node is to hash the joined texts in order.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"node": pa.binary(), "first": pa.int64(), "ids": pa.string()}
        for batch in batches:
            rows, node, ids = [], None, []
            for key, conv in zip(batch.column("node").to_pylist(), batch.column("conv").to_pylist()):
                if ids and (key != node or len(ids) == _IDS_PER_PIECE):
                    rows.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
                node = key
                ids.append(conv)
            if ids:
                rows.append((node, ids[0], ",".join(map(str, ids))))
            yield _batch(rows, kinds)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"node": pa.binary(), "ends_sha256": pa.string()}
        node, state = None, hashlib.sha256()
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        rows.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield _batch(rows, kinds)
        if node is not None:
            yield _batch([(node, state.hexdigest())], kinds)

    joined = ends.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv").mapInArrow(join_ids, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_turns: int = 500_000,
) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    A node is a sequence of first turns, each a role and a text; its members are
    the conversations that begin with it. Named by its smallest member (the id
    column) and its depth, it has the id that names its parent (null for the
    root), n_convs members, n_children, n_leaves (nodes without children in its
    subtree, itself included), saved_tokens (summed over the subtree: the UTF-8
    bytes of a node's last text, for each member but one) and ends_sha256 (of the
    comma-joined ascending ids of members that end there).

    Turns are ordered by number, null first; equal numbers in an order of their
    content that is the same everywhere. A null role or text counts as empty, and
    rows without an id take no part. `conversations` may name further ids, so
    that those without turns count as members of the root. Without any
    conversation there are no nodes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    conv = F.col(id_col).cast("long").alias("conv")
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(conv, F.col(turn_col).alias("turn"), content.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        no_turn = (F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "digest", "bytes"))
        rows = rows.unionByName(conversations.select(conv, *no_turn))
    in_order = rows.where("conv is not null").repartition("conv").sortWithinPartitions("conv", "turn", "digest")
    paths = stored(_paths(in_order), "conversation-paths")

    nodes = paths.groupBy("node").agg(
        F.min("conv").alias("conv"), *(F.first(c).alias(c) for c in ("depth", "parent", "bytes")), F.count(F.lit(1)).alias("n_convs")
    )
    nodes = stored(nodes, "conversation-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "conversation-nodes")

    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("bytes")
    none = F.lit(0).cast("long")
    path = ["conv", "depth", "node", "parent"]
    weighed = nodes.select(*path, leaf.alias("leaves"), saved.alias("saved")).union(paths.select(*path, none, none))
    weighed = weighed.repartition("conv").groupBy(*path).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    parts = _subtree_parts(weighed.sortWithinPartitions("conv", F.desc("depth")), block_turns)
    sums = parts.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = _end_digests(paths.where("ends").select("node", "conv"))

    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_id"))
    parent_name = "parent_" + id_col
    return (
        nodes.join(sums, "node")
        .join(ends, "node", "left")
        .join(above, "parent", "left")
        .select(
            F.col("conv").alias(id_col),
            "depth",
            F.col("parent_id").alias(parent_name),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
