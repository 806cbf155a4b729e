"""Vector codes against assigning every part to every entry in every round."""

import numpy as np

from logpulse.llm.common import table
from logpulse.llm.vector_codes import ENTRIES, PARTS, ROUNDS, vector_codes
from tests.conftest import data_dir


def plain_codes(vectors: np.ndarray):
    """``vectors`` in the order of their keys: codes, errors and codebooks by full comparison."""
    x = np.floor(vectors * 1024).astype(np.int64).reshape(len(vectors), PARTS, -1)
    books = x[:ENTRIES].copy()
    for step in range(ROUNDS + 1):
        distances = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=1)
        for part, entry in np.ndindex(PARTS, len(books)) if step < ROUNDS else ():
            mine = x[codes[:, part] == entry, part]
            if len(mine):
                books[entry, part] = mine.sum(axis=0) // len(mine)
    return codes.tolist(), distances.min(axis=1).sum(axis=1).tolist(), books.transpose(1, 0, 2).tolist()


def check(frame, ids, vectors):
    coded, books = vector_codes(frame)
    rows = sorted(coded.select("vec_id", "codes", "error").collect())
    codes, errors, entries = plain_codes(vectors)
    assert [r.vec_id for r in rows] == ids and [r.codes for r in rows] == codes and [r.error for r in rows] == errors
    assert books.tolist() == entries


def test_codes_of_the_embeddings(spark):
    frame = table(spark, data_dir("sf0.1"), "embeddings")
    rows = sorted(frame.select("vec_id", "embedding").collect())
    check(frame, [r.vec_id for r in rows], np.array([r.embedding for r in rows], float))


def test_codes_of_ties_and_of_few_vectors(spark):
    # Made-up vectors on a coarse grid, so that many parts are equally near to several entries.
    rng = np.random.default_rng(3)
    for count in (900, 7, 1):
        vectors = rng.integers(-2, 3, (count, 8)) / 512
        frame = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
        check(frame, list(range(count)), vectors)


def test_codes_of_odd_vectors(spark):
    rows = [(3, [1.0, 0.0, 0.0, -1.0], "x"), (3, [1.0, 0.0, 0.0, -1.0], "x"), (4, None, "a"), (5, [float("nan")] * 4, "a"), (6, [None, 1.0, 1.0, 1.0], "a")]
    rows += [(7, [float("inf")] * 4, None), (8, [1e30, 0.0, 0.0, 0.0], None), (9, [1.0] * 8, None), (10, [], None), (11, [1.0] * 3, None), (None, [0.0] * 4, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").selectExpr("*", "1 as id", "2 as x", "3 as codes")
    coded, books = vector_codes(frame)
    assert sorted((r.vec_id or 0, r.label, r.error) for r in coded.collect()) == [(0, None, 0), (3, "x", 0), (3, "x", 0), (8, None, 0)]
    assert books.shape == (PARTS, 4, 1)
    coded, books = vector_codes(frame.where("vec_id = 4"))
    assert coded.count() == 0 and books.size == 0
