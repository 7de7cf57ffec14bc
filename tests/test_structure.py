"""Triangles, strong components, suggestions, silhouettes and exported partitions on small graphs built here."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from trellis.operators import strong, suggestions
from trellis.operators.propagation import edge_cut
from trellis.operators.adjacency import adjacency_to_edges
from trellis.operators.strong import strong_components
from trellis.operators.suggestions import neighbour_suggestions
from trellis.plans import partitions

PAIRS = "src BIGINT, dst BIGINT"


@pytest.mark.parametrize("turned", [False, True])
def test_strong_components_of_rings_and_chains(spark, turned):
    ring = [(k, (k + 1) % 300) for k in range(300)]
    chain = [(k, k + 1) for k in range(1000, 1300)]
    # Two rings joined in one direction only stay apart; two that share a vertex are one.
    apart = [(1, 2000), (2000, 2001), (2001, 2000)]
    joined = [(3001, 3002), (3002, 3003), (3003, 3001), (3003, 3004), (3004, 3003)]
    pairs = [*ring, *chain, *apart, *joined, (5, 5), (None, 9), (9, None), (4000, 4000), *ring[:3]]
    frame = spark.createDataFrame([(b, a) for a, b in pairs] if turned else pairs, PAIRS)
    expected = {k: 0 for k in range(300)} | {2000: 2000, 2001: 2000} | {k: 3001 for k in range(3001, 3005)}
    assert {r.id: r.component for r in strong_components(frame).collect()} == expected
    assert strong_components(frame.limit(0)).count() == 0


def test_strong_components_fold_chains_before_any_round(spark, monkeypatch):
    # A ring with a short cut and a dead end consists of chains only, so no vertex needs to ask others.
    monkeypatch.setattr(strong, "_least_reaching", lambda arcs: pytest.fail("chains were not folded"))
    pairs = [*((k, (k + 1) % 200) for k in range(200)), (0, 100), (50, 5000), (5000, 5001)]
    got = {r.id: r.component for r in strong_components(spark.createDataFrame(pairs, PAIRS)).collect()}
    assert got == dict.fromkeys(range(200), 0)


def test_suggestions_lose_no_candidate_of_a_hub(spark):
    rng = random.Random(6)
    pairs = {(0, k) for k in range(1, 200)} | {(k, 0) for k in range(1, 200, 2)} | {tuple(rng.sample(range(200), 2)) for _ in range(500)}
    out = {k: {b for a, b in pairs if a == k} for k in range(200)}
    expected = []
    for u, own in out.items():
        shared = {v: sum(v in out[w] for w in own) for v in range(200) if v != u and v not in own}
        best = sorted((-n, v) for v, n in shared.items() if n)[:10]
        expected += [(u, rank, v, -n) for rank, (n, v) in enumerate(best, 1)]
    frame = spark.createDataFrame([*pairs, *list(pairs)[:30], (None, 1), (1, None)], PAIRS)
    assert rows(neighbour_suggestions(frame)) == sorted(expected, key=repr)


def test_suggestions_share_their_paths_among_enough_tasks(spark, monkeypatch):
    # 30 vertices point to one that points to 40 others: 1,200 paths of two hops.
    used = []
    monkeypatch.setattr(suggestions, "PATHS", 100)
    monkeypatch.setattr(suggestions, "partial_products", lambda m, n, tasks, make=suggestions.partial_products: used.append(tasks) or make(m, n, tasks))
    partitions_before = spark.conf.get("spark.sql.shuffle.partitions")
    pairs = [*((k, 0) for k in range(1, 31)), *((0, k) for k in range(100, 140))]
    got = neighbour_suggestions(spark.createDataFrame(pairs, PAIRS))
    assert rows(got) == sorted([(u, r, 99 + r, 1) for u in range(1, 31) for r in range(1, 11)], key=repr)
    assert used == [max(12, int(partitions_before))]
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions_before


def test_every_partition_is_written_on_its_own(spark, scratch):
    lines = [(1, [2, 3, None, 2]), (2, [4, 900]), (3, []), (50, [4, 4]), (60, [1])]
    adj = spark.createDataFrame([(i, n, "f", k) for k, (i, n) in enumerate(lines)], "id BIGINT, adjacent ARRAY<BIGINT>, file STRING, line_no BIGINT")
    state = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 1, 1), (4, 50, 1), (50, 50, 0), (60, None, None), (5, 5, 0)], "id BIGINT, label BIGINT, depth INT")
    got = partitions.export_partitions(adj, state, scratch, rows_per_file=2)
    assert rows(got) == sorted([(1, 1, 2, 1), (1, 1, 2, 1), (1, 1, 3, 1), (1, 2, 4, 50), (1, 2, 900, None), (50, 50, 4, 50), (50, 50, 4, 50)], key=repr)
    assert rows(spark.read.parquet(f"{scratch}/vertices/label=5")) == [(5, 0)]
    assert rows(spark.read.parquet(f"{scratch}/vertices/label=1"), "id") == [(1,), (2,), (3,)]
    assert spark.read.parquet(f"{scratch}/edges/label=1").select(F.input_file_name()).distinct().count() > 1
    cut = got.where("dst_label is not null").groupBy("label", "dst_label").count()
    assert rows(cut) == rows(edge_cut(adjacency_to_edges(adj), state))
