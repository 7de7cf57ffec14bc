"""Degrees, adjacency operators and the three partitioners on small graphs built here."""

from pyspark.sql import DataFrameWriter
import pytest

from tests.conftest import rows
from trellis.operators import adjacency as A
from trellis.operators import degrees as D
from trellis.operators import propagation as G
from trellis.plans import partitions as P

EDGE_SCHEMA = "src BIGINT, dst BIGINT"


def edges(spark, pairs):
    return spark.createDataFrame(pairs, EDGE_SCHEMA)


def adjacency(spark, text_lines, file="g.txt"):
    data = []
    for n, line in enumerate(text_lines, 1):
        ids = [int(x) for x in line.split(",")]
        data.append((ids[0], ids[1:], file, n))
    return spark.createDataFrame(data, "id BIGINT, adjacent ARRAY<BIGINT>, file STRING, line_no BIGINT")


def test_histogram_of_31_edges(spark):
    # Eight sources with out-degrees 2, 2, 3, 3, 4, 5, 5, 7.
    pairs = [(s, 100 + k) for s, d in zip(range(1, 9), [2, 2, 3, 3, 4, 5, 5, 7]) for k in range(d)]
    assert len(pairs) == 31
    hist = D.degree_histogram(D.edge_counts(edges(spark, pairs)))
    assert rows(hist) == [(2, 2), (3, 2), (4, 1), (5, 2), (7, 1)]


def test_null_edge_rules(spark):
    e = edges(spark, [(1, 2), (1, None), (2, None), (None, 3), (None, 4)])
    lenient = D.degree_histogram(D.source_degrees(e), count_null_id=True)
    assert rows(lenient) == [(0, 1), (1, 1), (2, 1)]
    catalog_style = D.degree_histogram(D.source_degrees(e), count_null_id=False)
    assert rows(catalog_style) == [(0, 1), (1, 1), (2, 0)]
    assert rows(D.out_degree(e)) == [(1, 2, 1), (2, 1, 0)]


def test_summary_and_top(spark):
    e = spark.createDataFrame(
        [(1, 2, 0), (1, 2, 0), (1, 2, 5), (2, 2, 0), (None, 3, 0), (4, None, 0)],
        "src BIGINT, dst BIGINT, t INT",
    ).selectExpr("src", "dst", "timestamp_seconds(t) AS added_at")
    s = D.graph_summary(e).collect()[0].asDict()
    assert s == dict(rows=6, null_src=1, null_dst=1, edges=4, distinct_edges=2, self_loops=1, repeated_rows=1,
                     sources=3, vertices=4, max_out_degree=3)
    assert rows(D.top_out_degree(e, 2)) == [(1, 1, 3), (2, 2, 1)]


def test_quantiles_and_heavy_hitters(spark):
    pairs = [(1, k) for k in range(50)] + [(s, 0) for s in range(2, 52)]
    e = edges(spark, pairs)
    q = dict(rows(D.degree_quantiles(e)))
    assert q[0.5] == 1 and q[0.999] == 50
    assert rows(D.heavy_sources(e, 0.1)) == [(1, 50)]
    assert D.distinct_vertices_approx(e).collect()[0]["vertices"] == 52


def test_adjacency_operators(spark):
    adj = spark.createDataFrame(
        [(1, [2, None, 2], "a", 1), (2, [], "a", 2), (1, [3], "a", 3), (1, [], "b", 1), (4, [None], "b", 2)],
        "id BIGINT, adjacent ARRAY<BIGINT>, file STRING, line_no BIGINT",
    )
    assert rows(A.adjacency_to_edges(adj)) == [(1, 2), (1, 2), (1, 3)]
    merged = {r["id"]: (list(r["adjacent"]), r["lines"]) for r in A.merge_repeated(adj).collect()}
    assert merged == {1: ([2, 2, 3], 3), 2: ([], 1), 4: ([], 1)}
    last = {r["id"]: (list(r["adjacent"]), r["file"], r["line_no"]) for r in A.last_nonempty_line(adj).collect()}
    assert last == {1: ([3], "a", 3), 2: ([], "a", 2), 4: ([], "b", 2)}
    assert rows(A.undeclared_targets(adj)) == [(3, 1)]
    report = A.quality_report(adj).orderBy("file").collect()
    assert [tuple(r) for r in report] == [("a", 3, 1, 3, 1, 0, 1, 2), ("b", 2, 2, 0, 1, 0, 0, 1)]


def test_last_line_wins_in_any_two_batches(spark):
    adj = spark.createDataFrame(
        [(1, [2], "a", 1), (1, [], "a", 2), (1, [5], "a", 3), (2, [], "a", 4), (1, [None], "a", 5)],
        "id BIGINT, adjacent ARRAY<BIGINT>, file STRING, line_no BIGINT",
    )
    whole = rows(A.upsert_lines(None, adj))
    for cut in range(1, 5):
        first = A.upsert_lines(None, adj.where(f"line_no <= {cut}"))
        assert rows(A.upsert_lines(first, adj.where(f"line_no > {cut}"))) == whole


def test_edges_to_adjacency(spark):
    got = {r["id"]: list(r["adjacent"]) for r in A.edges_to_adjacency(edges(spark, [(1, 3), (1, 2), (1, 3), (2, None)])).collect()}
    assert got == {1: [2, 3, 3], 2: []}


DISCRIMINATING = ["1,3,4", "2,3", "3,4,5", "4,1", "5,9", "6,1", "7", "8"]


def test_partitioners_tell_apart(spark):
    adj = adjacency(spark, DISCRIMINATING)
    seeds = spark.createDataFrame([(1,), (2,), (7,)], "id BIGINT")
    labelled = G.spread_labels(seeds, G.graph_edges(adj), 8)
    bfs = G.assignments(adj.select("id"), labelled)
    assert rows(G.partition_sizes(bfs, None)) == [(1, 2), (2, 4), (7, 1)]
    labelled = G.spread_labels(seeds, G.graph_edges(adj), 6, sender_filter=G.block_label(0))
    e7 = G.assignments(adj.select("id"), labelled, keep_unlisted=False)
    assert rows(G.partition_sizes(e7)) == [(-1, 2), (1, 2), (2, 3), (7, 1)]
    e8 = P.edge_end_state(G.graph_edges(adj), seeds, 6)
    assert rows(G.partition_sizes(e8)) == [(-1, 1), (1, 2), (2, 4)]


def test_seed_zero(spark):
    adj = adjacency(spark, ["0,1", "1"])
    seeds = spark.createDataFrame([(0,)], "id BIGINT")
    e7 = G.assignments(adj.select("id"), G.spread_labels(seeds, G.graph_edges(adj), 6, sender_filter=G.block_label(0)), False)
    assert rows(G.partition_sizes(e7)) == [(-1, 1), (0, 1)]
    e8 = P.edge_end_state(G.graph_edges(adj), seeds, 6)
    assert rows(G.partition_sizes(e8)) == [(0, 2)]
    # Id 0 is never a breadth-first seed: of the first lines' ids {0, 1} only 1 seeds.
    bfs = P.bfs_state(adj, 8, 10)
    assert rows(G.partition_sizes(bfs, None)) == [(1, 1)]
    assert rows(bfs) == [(0, None, None), (1, 1, 0)]


def test_round_limit_on_chain(spark):
    adj = adjacency(spark, [f"{i},{i + 1}" for i in range(1, 12)] + ["12"])
    seeds = spark.createDataFrame([(1,)], "id BIGINT")
    bfs = G.assignments(adj.select("id"), G.spread_labels(seeds, G.graph_edges(adj), 8))
    assert rows(G.partition_sizes(bfs, None)) == [(1, 9)]
    e7 = G.assignments(adj.select("id"), G.spread_labels(seeds, G.graph_edges(adj), 6), False)
    assert rows(G.partition_sizes(e7)) == [(-1, 5), (1, 7)]
    full = G.assignments(adj.select("id"), G.spread_labels(seeds, G.graph_edges(adj), None))
    assert rows(G.partition_sizes(full, None)) == [(1, 12)]


def test_negative_ids_rejected(spark):
    adj = spark.createDataFrame([(1, [-2], "g", 1)], "id BIGINT, adjacent ARRAY<BIGINT>, file STRING, line_no BIGINT")
    with pytest.raises(Exception, match="negative"):
        P.label_state(adj).collect()


def test_resume_from_saved_round(spark, scratch):
    adj = adjacency(spark, [f"{i},{i + 1},{i + 2}" for i in range(1, 30)])
    stage = f"{scratch}/stage"
    P.bfs_state(adj, rounds=3, seeds=1, stage_dir=stage)
    assert G.completed_rounds(spark, stage) == 3
    resumed = rows(P.bfs_state(adj, rounds=8, seeds=1, stage_dir=stage))
    assert resumed == rows(P.bfs_state(adj, rounds=8, seeds=1))
    assert resumed == rows(P.bfs_state(adj, rounds=8, seeds=1, stage_dir=stage))
    # A stage that holds more rounds than asked for gives the shorter run's state.
    assert rows(P.bfs_state(adj, rounds=2, seeds=1, stage_dir=stage)) == rows(P.bfs_state(adj, rounds=2, seeds=1))


def test_hub_salting_matches_plain_join(spark):
    # A hub source with most of the edges forces the salted layout.
    pairs = [(1, k) for k in range(2, 400)] + [(k, k + 1) for k in range(2, 60)]
    e = edges(spark, pairs)
    from trellis.operators.skew import salt_edges

    salted = salt_edges(e)
    try:
        ((key, parts),) = salted.splits.collect()
        assert key == 1 and parts > 1
        frontier = spark.createDataFrame([(1, 7), (5, 9)], "id BIGINT, label BIGINT")
        got = rows(salted.join(frontier).select("dst", "label"))
    finally:
        salted.release()
    assert got == rows(frontier.withColumnRenamed("id", "src").join(e, "src").select("dst", "label"))


def test_edge_cut(spark):
    e = edges(spark, [(1, 2), (1, 2), (2, 3), (3, 4)])
    state = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 3, 0), (4, None, None)], "id BIGINT, label BIGINT, depth INT")
    assert rows(G.edge_cut(e, state)) == [(1, 1, 2), (1, 3, 1)]


def shuffles(plan) -> int:
    """Shuffles in a physical plan, without those that filled its persisted frames."""
    children = plan.children()
    own = plan.getClass().getSimpleName() == "ShuffleExchangeExec"
    return own + sum(shuffles(children.apply(i)) for i in range(children.size()))


def test_rounds_leave_labelled_vertices_in_place(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    held = G.LabelledVertices(spark.range(100).selectExpr("id", "id AS label"))
    for r in range(1, 12):
        assert held.add(spark.range(100 * r, 100 * r + 100).selectExpr("id", "id AS label")) == 100
    assert len(held.frames) <= G.HELD_APART
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        offers = spark.range(2000).selectExpr("id % 1300 AS dst", "id AS label")
        best = held.best_offers(offers)
        assert rows(best) == [(i, i + 1300 if i < 700 else i) for i in range(1200, 1300)]
        # The offers are the only rows that move.
        assert shuffles(best._jdf.queryExecution().executedPlan()) == 1
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
        held.release()


def test_long_chains_are_skipped(spark, monkeypatch):
    # Seeds 1 and 2; a chain of 100 with a short cut back into the graph, a tie, a circle that nothing reaches, and one behind a seed.
    pairs = [(1, 10), (2, 10), (2, 11), (11, 12), *((k, k + 1) for k in range(100, 200)), (10, 100), (150, 12), (200, 300), (12, 300), (400, 401), (401, 400), (401, 402), (300, 1)]
    depth, label, front = {1: 0, 2: 0}, {1: 1, 2: 2}, {1, 2}
    while front:
        offers = {}
        for a, b in pairs:
            if a in front and b not in depth:
                offers[b] = max(offers.get(b, 0), label[a])
        depth |= {b: depth[next(iter(front))] + 1 for b in offers}
        label |= offers
        front = set(offers)
    writes, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: (writes.append(path), write(self, path, *a, **k))[1])
    edges = spark.createDataFrame([*pairs, *pairs[:5], (5, 5), (None, 7), (7, None)], "src BIGINT, dst BIGINT")
    got = {r.id: (r.label, r.depth) for r in G.spread_labels(spark.createDataFrame([(1,), (2,)], "id BIGINT"), edges, None).collect()}
    assert got == {v: (label[v], depth[v]) for v in depth}
    assert len(writes) < 40
