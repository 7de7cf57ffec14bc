import numpy as np
import pytest

from trellis.llm.neighbours import PrefixForest, nearest_neighbours, search

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute_force(rows, asked, k):
    out = {}
    for q, v in asked:
        near = sorted((float(np.sqrt(((np.float64(w) - np.float64(v)) ** 2).sum())), i) for i, w in rows if i != q and len(w) == len(v))
        out[q] = [(i, pytest.approx(d)) for d, i in near[:k]]
    return out


def test_small_tables_are_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).astype("f4").tolist()) for i in range(300)] + [(1000 + i, [1.0] * 8) for i in range(40)] + [(2000, [1.0, 2.0]), (2001, [1.0, 3.0])]
    odd = [(3000, None), (3001, [0.0] * 8), (3002, [float("nan")] * 8), (3003, [float("inf")] + [1.0] * 7), (3004, [None] + [1.0] * 7), (3005, [])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows + odd + rows[:3]], SCHEMA)
    got = {}
    for r in nearest_neighbours(vectors, vectors, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == brute_force(rows, rows, 5)
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_recall_on_unstructured_vectors():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(4096, 64))
    ids, asked = np.arange(4096), np.arange(0, 4096, 40)
    found = {(q, i) for q, i, _ in search(ids, vectors, asked, vectors[asked], 10)}
    true = {(q, i) for q in asked for i in np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11]}
    assert len(found & true) >= 0.9 * len(true)


def test_longest_prefixes_come_first():
    vectors = np.random.default_rng(5).normal(size=(500, 16))
    forest = PrefixForest(vectors)
    for k, near in enumerate(forest.candidates(vectors[:20], 1)):
        assert k in near and len(near) < 500
    assert all(len(near) == 500 for near in forest.candidates(vectors[:3], 500))


def test_queries_travel_once_per_task_and_meet_all_shards(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(40_000, 4)).astype("f4")
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], SCHEMA)
    found = nearest_neighbours(frame, frame.where("vec_id % 1000 = 0"), 10)
    # Copies of the queries for every shard would be collected and broadcast by the driver.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.query_id, r.vec_id) for r in found.collect()}
    asked = range(0, 40_000, 1000)
    true = {(q, int(i)) for q in asked for i in np.argsort(((vectors.astype(float) - vectors[q]) ** 2).sum(axis=1))[1:11]}
    assert len(got) == 400 and len(got & true) >= 0.9 * len(true)
