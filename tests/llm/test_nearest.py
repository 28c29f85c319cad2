"""The threshold algorithm finds what scoring every vector finds."""

import numpy as np
import pytest

from aerolens.llm import nearest, queries

SCHEMA = "id long, vector array<long>, score string"


def brute_force(vectors, queries, k):
    out = []
    for q, x in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in vectors.items() if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def search(spark, vectors, queries, k):
    frames = [spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA) for rows in (vectors, queries)]
    return sorted(tuple(r) for r in nearest.largest_products(*frames, k).collect())


@pytest.mark.parametrize("block", [7, 16384])
def test_random_vectors_with_ties(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", block)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-3, 4, 5).tolist() for i in range(300)}
    vectors[17] = [0] * 5
    queries = {i: v for i, v in vectors.items() if i % 17 == 0} | {-4: [2, -9, 0, 1, 1]}
    assert search(spark, vectors.items(), queries.items(), 6) == brute_force(vectors, queries, 6)


def test_the_search_stops_early():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-5, 6, (5000, 3))
    vectors[99] = [1000, 1000, 0]
    lists = nearest.SortedLists(np.arange(5000), vectors)
    scored = []
    lists.vectors = type("Counted", (np.ndarray,), {"__getitem__": lambda self, at: (scored.append(len(at)), np.asarray(self)[at])[1]})(
        vectors.shape, vectors.dtype, vectors.copy())
    ids, scores = lists.best(-1, np.array([1, 1, 0]), 1)
    assert ids.tolist() == [99] and scores.tolist() == [2000] and sum(scored) < 100


def test_odd_vectors(spark):
    vectors = [(1, [1, 2]), (1, [1, 2]), (2, None), (3, [None, 1]), (None, [5, 5]), (4, [7]), (5, []), (6, [1, 2]), (6, [0, 9])]
    usable = {1: [1, 2], 4: [7, 0], 5: [0, 0], 6: [0, 9]}
    assert search(spark, vectors, vectors, 9) == brute_force(usable, usable, 9)
    assert search(spark, [], vectors, 2) == search(spark, vectors, [], 2) == search(spark, [(1, [3])], [(1, [3])], 2) == []


def test_query_over_stored_vectors(spark, scratch):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).astype("float32").tolist()) for i in range(120)]
    rows[50] = (50, [float("nan")] * 8)
    rows[51], rows[52], rows[53] = (51, [float("inf")] * 8), (52, None), (53, [None] * 8)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    usable = {i: np.floor(256 * np.array(x, "float64")).astype(int).tolist() for i, x in rows if not 50 <= i < 54}
    got = sorted(tuple(r) for r in queries.nearest_vectors(spark, scratch).collect())
    assert got == brute_force(usable, {i: usable[i] for i in (0, 100)}, 5)
