"""Nearest vectors by inner product compared with all products."""

import numpy as np

from chartlytics.llm.queries import periodic_runs
from chartlytics.llm.small_world import SmallWorldGraph, nearest_vectors


def test_a_graph_finds_nearly_all_of_many_vectors():
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((4000, 32)).astype(np.float32)
    vectors[:1500] = vectors[0] + 0.05 * vectors[:1500]  # a crowd of near copies
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors = vectors[draw.permutation(len(vectors))]
    found, _ = SmallWorldGraph.build(vectors).search(vectors[:300], 100)
    best = np.argsort(-(vectors[:300] @ vectors.T), axis=1)[:, :20]
    assert np.mean([len(np.intersect1d(a, b)) / 20 for a, b in zip(found, best)]) > 0.95


def test_nearest_vectors_with_copies_and_odd_rows(spark):
    draw = np.random.default_rng(4)
    rows = {i: (draw.integers(-3, 4, 4) * (1 + i % 5)).astype(float).tolist() for i in range(300)}
    rows |= {i: [2.0, 0.0, 1.0, 1.0] for i in range(300, 400)}  # many copies of one vector
    rows |= {400: [9.0], 401: [1.0, 1.0]}  # shorter ones count as if zeros followed
    odd = [(500, None), (501, [0.0] * 4), (502, [float("nan"), 1.0, 1.0, 1.0]), (503, [None, 1.0, 1.0, 1.0]), (504, []), (505, [float("-inf")] * 4), (None, [1.0] * 4)]
    usable = {i: np.array(v + [0.0] * (4 - len(v))) for i, v in rows.items() if any(v)}
    df = spark.createDataFrame([(i, v, "x") for i, v in [*rows.items(), *odd]], "vec_id long, embedding array<double>, shard string")
    for shard_rows in (10_000, 60):
        found = nearest_vectors(df, df.where("vec_id % 5 = 0"), k=7, shard_rows=shard_rows, block_rows=20).collect()
        got = {}
        for r in sorted(found, key=lambda r: r["rank"]):
            got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        want = {}
        for q in usable:
            if q % 5 == 0:
                others = sorted((-float(v @ usable[q]), i) for i, v in usable.items() if i != q)
                want[q] = [(i, -score) for score, i in others[:7]]
        assert got == want
    few = df.where("vec_id < 4")
    assert nearest_vectors(few, few, k=7).count() == 12 and nearest_vectors(df.limit(0), df, k=7).count() == 0
    assert nearest_vectors(df, df.limit(0)).collect() == []


def test_the_most_repeated_run_is_named(spark):
    texts = ["x " * 30 + "a b " * 40 + "c " + "d e " * 40, None, "p q r " * 8]
    found = periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(found[0])[1:6] == (3, 30, 80, 2, 40_000)
    assert tuple(found[1])[1:6] == (0, None, None, None, None) and found[1]["runs_sha256"] == found[1]["collapsed_sha256"]
    assert tuple(found[2])[1:6] == (1, 0, 24, 3, 8000)
