import math
import random
import re
from collections import Counter

from trellis.llm import ranking

DOCS = "doc_id long, text string, score string"


def plain_ranking(docs, items, k):
    """Scores of all documents by the formula, without lists or bounds."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(i, Counter(split(t))) for i, t in docs if split(t)]
    n_docs, words = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, own in held:
            m = 100 - 75 + (75 * sum(own.values()) * n_docs) // words
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            scores.append((-sum(weight(t) * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m)) for t in split(text) if t in own), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


def test_equals_the_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(ranking, "FIRST_READ", 4)
    rng = random.Random(3)
    words = [f"w{k}" for k in range(40)] + ["Été", "naïve", "A1", "日本"]
    pick = lambda n: " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=n))
    docs = [(i, pick(rng.choice([1, 5, 30, 200]))) for i in range(600)]
    # Ties, other separators, missing and very long texts.
    docs += [(1000 + i, "w3 w5-w5_W7") for i in range(15)] + [(2000, None), (2001, ""), (2002, "!?"), (2003, "w1 " * 60_000)]
    items = [(i, pick(8)) for i in range(12)] + [(20, "w5 W5 w7 w3"), (21, None), (22, ""), (23, "unknown"), (24, "É, été; w39")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS).repartition(3)
    wanted = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    expected = plain_ranking(docs, items, 10)
    assert sorted(tuple(r) for r in ranking.rank_documents(frame, wanted).collect()) == expected
    monkeypatch.setattr(ranking, "QUERIES", 5)
    assert sorted(tuple(r) for r in ranking.rank_documents(frame, wanted).collect()) == expected


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs, items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
