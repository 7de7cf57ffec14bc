import random
import re

import numpy as np
from pyspark.sql import functions as F

from trellis.llm.near_duplicates import drop_near_duplicates, least_difference, near_duplicates
from trellis.llm.shingles import parity_sketch

SCHEMA = "doc_id long, text string, component string"


def brute_force(texts, width, percent):
    """Components by comparing every two shingle sets."""
    sets = {}
    for i, text in texts.items():
        ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(ws[k : k + width]) for k in range(len(ws) - width + 1)} or ({tuple(ws)} if ws else set())
    label = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in texts}


def made_texts():
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)]
    texts, n = {}, 0
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 40, 120]))
        for _ in range(rng.choice([1, 2, 25])):
            copy = [w if rng.random() > 0.06 else rng.choice(vocabulary) for w in base]
            texts[n] = " ".join(copy)
            n += 1
    texts |= {n: None, n + 1: "", n + 2: " \n\t", n + 3: "alone", n + 4: "ALONE", n + 5: "a b", n + 6: "A b", n + 7: "x " * 30_000, n + 8: texts[5]}
    return texts


def test_equals_brute_force(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    for width in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width).collect()}
        assert got == brute_force(texts, width, 80)


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for size in (1, 7, 150, 5000):
        one = np.unique(rng.integers(0, 2**64, size, np.uint64))
        for kept in (1.0, 0.95, 0.6, 0.0):
            other = np.unique(np.concatenate([one[: int(kept * size)], rng.integers(0, 2**64, size // 9 + 1, np.uint64)]))
            apart = len(np.setxor1d(one, other))
            least = least_difference(parity_sketch(one), parity_sketch(other))
            assert least <= apart
            assert size < 100 or kept < 0.9 or least >= 0.8 * apart


def test_one_of_each_group_stays_with_all_columns(spark):
    text = " ".join(f"t{k}" for k in range(50))
    docs = spark.createDataFrame([(3, text, "a"), (1, text + " end", "b"), (2, None, "c"), (1, text + " end", "b")], SCHEMA)
    got = sorted(tuple(r) for r in drop_near_duplicates(docs).collect())
    assert got == [(1, text + " end", "b"), (1, text + " end", "b"), (2, None, "c")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).count() == 0
    assert near_duplicates(docs).select(F.col("kept")).dtypes == [("kept", "boolean")]
