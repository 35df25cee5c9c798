"""Links between embeddings whose cosine is hardly above the threshold."""

import numpy as np

from chartlytics.llm import lattice_duplicates


def test_links_near_the_threshold_are_found(spark):
    draw = np.random.default_rng(7)
    one, two = draw.standard_normal((2, 3000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    two -= (one * two).sum(axis=1)[:, None] * one
    two /= np.linalg.norm(two, axis=1)[:, None]
    cosine = draw.uniform(0.9501, 0.96, 3000)[:, None]
    two = cosine * one + np.sqrt(1 - cosine**2) * two
    rows = [(i, v) for i, v in enumerate(np.concatenate((one, two)).tolist())]
    found = lattice_duplicates.group_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert all(r["n_links"] <= 1 and r["component_id"] == r["vec_id"] % 3000 for r in found if r["n_links"])
    assert sum(r["n_links"] for r in found) >= 0.998 * 6000
