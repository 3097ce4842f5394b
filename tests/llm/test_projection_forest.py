"""Nearest neighbours against comparing all vectors."""

import numpy as np
import pyspark.sql.functions as F
import pytest

from carestrata.llm import projection_forest
from carestrata.llm.projection_forest import Forest, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def true_neighbours(vectors, ids, query, k):
    away = np.sqrt(((vectors.astype(np.float64) - vectors[query].astype(np.float64)) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, away)) if i != query][:k]
    return [(int(ids[i]), float(away[i])) for i in order]


def test_most_true_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(projection_forest, "LEAF_ROWS", 100)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(40, 12))[rng.integers(0, 40, 3000)] * 3 + rng.normal(size=(3000, 12))).astype(np.float32)
    ids = np.arange(3000)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], SCHEMA)
    got = nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    found = {q: [(r.vec_id, r.score) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] for q in range(0, 3000, 50)}
    true = {q: true_neighbours(vectors, ids, q, 10) for q in found}
    assert all(len(f) == 10 and f == sorted(f, key=lambda x: x[::-1]) for f in found.values())
    hits = [len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in found]
    assert np.mean(hits) >= 9
    known = {q: dict(t) for q, t in true.items()}
    assert all(s == pytest.approx(known[q][i], rel=1e-12) for q in found for i, s in found[q] if i in known[q])


def test_all_leaves_of_a_tree_hold_all_vectors():
    vectors = np.random.default_rng(4).normal(size=(500, 6))
    forest = Forest.fit(vectors, 3, 4)
    reached = forest.search(vectors[7], 3 << 4)
    assert len(set(reached)) == 3 << 4 and {(t, leaf) for v in forest.leaves(vectors) for t, leaf in enumerate(v.tolist())} <= set(reached)
    assert reached[:3] == list(enumerate(forest.leaves(vectors[7:8])[0].tolist()))


def test_copies_and_odd_vectors(spark):
    # Forty equal vectors, two others, and rows that take no part.
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(40, [0.0, 1.0]), (40, [0.0, 1.0]), (41, [2.0, 0.0]), (42, None), (43, [0.0, 0.0]),
                                                   (44, [None, 1.0]), (45, [float("nan"), 1.0]), (46, [1.0]), (None, [1.0, 1.0]), (47, [float("inf"), 0.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest_neighbours(table, F.col("vec_id") >= 5, k=3).orderBy("query_id", "rank").collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 6)))
    assert set(found) == set(range(5, 42))
    assert found[20] == found[39] == [(0, 0.0), (1, 0.0), (2, 0.0)]
    assert found[41] == [(0, 1.0), (1, 1.0), (2, 1.0)] and found[40] == [(0, 1.414214), (1, 1.414214), (2, 1.414214)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table.where("vec_id = 40"), F.lit(True)).count() == 0
