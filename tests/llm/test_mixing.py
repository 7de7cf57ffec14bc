from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trellis.llm.mixing import mix, plan_mix

SCHEMA = "doc_id long, text string, source string, size string"


def wanted(sizes, weights, most):
    """Targets by filling sources one at a time."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > most * sizes[s]}
        target |= {s: most * sizes[s] for s in full} if full else {s: weight[s] * share for s in free}
        left -= sum(most * sizes[s] for s in full)
        free = free - full if full else set()
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "word " * (1 + i * i % 37), "abcdefg"[i % 7] if i % 3 else "big", "x") for i in range(3000)]
    rows += [(9000, None, "a", "x"), (9001, "", None, "x"), (9002, "two words", None, "x"), (9003, "", "empty", "x"), (9004, "w " * 100_000, "z", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def test_targets_and_words_taken(docs):
    rows = plan_mix(docs, (5, 2, 1)).collect()
    sizes, taken, target, longest = Counter(), Counter(), {}, defaultdict(int)
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        longest[s] = max(longest[s], r.size)
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
    assert len(rows) == 3005
    assert target == pytest.approx(wanted(sizes, (5, 2, 1), 3.0))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 2 * longest[s] + 0.01 * target[s]


def test_reruns_agree_and_rows_repeat_as_planned(docs):
    plan = {r.doc_id: r.copies for r in plan_mix(docs, (5, 2, 1), seed=3).collect()}
    assert plan == {r.doc_id: r.copies for r in plan_mix(docs.repartition(3), (5, 2, 1), seed=3).collect()}
    mixed = mix(docs, (5, 2, 1), seed=3)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {i: n for i, n in plan.items() if n}


def test_repeated_rows_and_empty_table(spark, docs):
    assert plan_mix(docs.limit(0), (5, 2, 1)).count() == 0
    same = spark.createDataFrame([(1, "a b", "s", "x")] * 4, SCHEMA)
    assert plan_mix(same, (1,)).agg(F.sum("taken")).first()[0] == 8
