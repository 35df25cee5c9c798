"""The trie of conversations compared with one built node by node."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from chartlytics.llm.conversation_trie import SlotTable, conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def nodes_of(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = {}
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = [other[:-1] for other in members if other]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(other) == len(node) + 1 for other in below),
            sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return rows


@pytest.mark.parametrize("block_turns", [500_000, 7, 1])
def test_nodes_equal_those_built_one_by_one(spark, block_turns):
    # Turns made up for this test; many conversations are copies or begin alike.
    draw = random.Random(block_turns)
    conversations = {-3: [], 5000: [], 7: [("", ""), ("", "")], 8: [("a", "bc")], 9: [("ab", "c")]}
    for i in range(20, 140):
        conversations[i] = [("user", "hello é") if i % 3 else ("system", "")]
        conversations[i] += [(draw.choice(["user", "bot"]), draw.choice(["x", "yy", "é"])) for _ in range(draw.randint(0, 5))]
    conversations[150] = [("user", str(k % 3)) for k in range(60)]
    rows = [(c, None if d == 0 and c % 2 else d, r or None, t or None, "x") for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, node string")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(turns, everyone, block_turns=block_turns)
    assert found.columns == COLUMNS
    found = found.collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == nodes_of(conversations)
    assert len(found) == len(nodes_of(conversations))


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_every_digest_has_a_slot_of_its_own():
    draw = np.random.default_rng(1)
    digests = np.zeros(20_000, [("high", np.uint64), ("low", np.uint64)])
    digests["high"], digests["low"] = draw.integers(0, 50, 20_000), np.arange(20_000)
    table = SlotTable(digests[:15_000])
    assert sorted(table.find(digests[:15_000])) == list(range(15_000))
    assert (table.find(digests[15_000:]) == -1).all()
