"""Vector search and linking against comparing all pairs."""

import numpy as np

from logpulse.llm.common import table
from logpulse.llm.nearest import embedding_neighbours, nearest
from logpulse.llm.near_vectors import near_vectors
from tests.conftest import data_dir

ODD_VECTORS = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, [0.0, -1.0]), (8, [0.0, -1.0]), (None, [1.0, 0.0]), (9, [1.0, 0.0, 0.0]), (10, [])]


def unit(spark, folder):
    rows = sorted(table(spark, folder, "embeddings").select("vec_id", "embedding").collect())
    v = np.array([r.embedding for r in rows], float)
    return np.array([r.vec_id for r in rows]), v / np.linalg.norm(v, axis=1, keepdims=True)


def test_recall_of_nearest(spark):
    folder = data_dir("sf0.1")
    ids, v = unit(spark, folder)
    found = {}
    for r in sorted(embedding_neighbours(spark, folder).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == [i for i in ids.tolist() if i % 50 == 0]
    hits = 0
    for q, rows in found.items():
        scores = v @ v[ids == q][0]
        scores[ids == q] = -2
        assert [s for _, s in rows] == sorted((s for _, s in rows), reverse=True)
        assert all(abs(s - scores[ids == i][0]) < 1e-9 for i, s in rows)
        hits += len({i for i, _ in rows} & set(ids[np.argsort(-scores)[:5]].tolist()))
    assert hits / (5 * len(found)) > 0.95


def test_nearest_of_odd_vectors(spark):
    vectors = spark.createDataFrame(ODD_VECTORS, "vec_id long, embedding array<double>")
    rows = [(r.query_id, r.rank, r.vec_id) for r in nearest(vectors, vectors, 2).collect()]
    assert sorted(rows) == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1), (8, 1, 0), (8, 2, 1)]
    assert nearest(vectors.where("vec_id > 99"), vectors, 2).count() == 0


def test_links_of_planted_copies(spark):
    # Made-up vectors: random ones, pairs, and a group far larger than a neighbour list.
    rng = np.random.default_rng(2)
    v = rng.standard_normal((1500, 32))
    v[1:300] = v[0] + 0.15 * rng.standard_normal((299, 32))
    v[400:500] = v[500:600] + 0.2 * rng.standard_normal((100, 32))
    ids = rng.permutation(1500)
    unit_rows = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit_rows @ unit_rows.T >= 0.9
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame([(int(i), x.tolist()) for i, x in zip(ids, v, strict=True)], "vec_id long, embedding array<double>")).collect()}
    assert len(got) == 1500
    assert [got[i].n_links for i in ids] == near.sum(axis=1).tolist()
    assert all(got[ids[a]].component_id == got[ids[b]].component_id for a, b in np.argwhere(near))
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_links_between_groups_of_close_copies(spark):
    # Made-up vectors: 40 pairs of groups of ten, each vector closer to its own group than to the linked one.
    rng = np.random.default_rng(5)
    v = rng.standard_normal((4000, 64))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    for pair in range(40):
        a, b = v[pair * 20].copy(), v[pair * 20 + 1] - v[pair * 20 + 1] @ v[pair * 20] * v[pair * 20]
        other = 0.94 * a + np.sqrt(1 - 0.94**2) * b / np.linalg.norm(b)
        v[pair * 20 : pair * 20 + 20] = np.repeat([a, other], 10, axis=0) + 0.012 * rng.standard_normal((20, 64))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = v @ v.T >= 0.9
    np.fill_diagonal(near, False)
    assert near[:10, 10:20].all()
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(len(v))] == near.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(800)] == [i // 20 * 20 for i in range(800)]


def test_links_of_odd_vectors(spark):
    vectors = spark.createDataFrame(ODD_VECTORS, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(vectors).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), None: (0, None), **{i: (0, i) for i in range(3, 11)}}
    assert near_vectors(vectors.where("vec_id > 99")).count() == 0
