"""Matrix products, k-means and PageRank against exact or brute-force answers."""

import numpy as np
import pytest

from tests.conftest import rows
from trellis.operators.pagerank import pagerank
from trellis.sources import storage
from trellis.sources.stages import Latest


def coo(spark, dense, name):
    entries = [(name, i, j, float(v)) for i, row in enumerate(dense) for j, v in enumerate(row) if v is not None]
    return spark.createDataFrame(entries, "matrix STRING, i BIGINT, j BIGINT, v DOUBLE")


def test_pagerank_matches_power_iteration(spark):
    pairs = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 1), (4, 6)]
    e = spark.createDataFrame(pairs + [(None, 1), (2, None)], "src BIGINT, dst BIGINT")
    ids = sorted({x for p in pairs for x in p})
    index = {v: k for k, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for s, d in pairs:
        w[index[s], index[d]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(20):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (share @ w + dangling / n)
    got = {row["id"]: row["rank"] for row in pagerank(e, 20).collect()}
    assert set(got) == set(ids)
    for v in ids:
        assert got[v] == pytest.approx(r[index[v]], rel=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_only_the_newest_state_of_a_job_stays_stored(spark):
    state = Latest("test-latest")
    first = state.keep(spark.range(3))
    second = state.keep(first.selectExpr("id + 1 AS id"))
    assert sorted(r.id for r in second.collect()) == [1, 2, 3]
    gone, kept = (frame.inputFiles() for frame in (first, second))
    assert not any(storage.exists(spark, path) for path in gone) and all(storage.exists(spark, path) for path in kept)
