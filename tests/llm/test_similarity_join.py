import random

import numpy as np
import pytest

from tests.llm.test_near_duplicates import SCHEMA, brute_force, made_texts
from trellis.llm import similarity_join as join
from trellis.llm.shingles import parity_sketch


@pytest.mark.parametrize("width,percent", [(3, 90), (2, 80), (5, 80)])
def test_equals_brute_force(spark, width, percent):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join.similarity_join(docs, width, percent).collect()}
    assert got == brute_force(texts, width, percent)


def test_chains_of_copies_are_joined_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(join, "BLOCK", 300)
    rng = random.Random(8)
    words, texts = [f"w{k}" for k in range(60)], {}
    # Each text differs from the one before in its last place or a new one, so the ends of the chain are unlike.
    for n in range(90):
        words = list(words)
        words[(n * 7) % 60] = f"new{n}"
        texts[n] = " ".join(words)
    texts |= {100 + n: " ".join(rng.choices(words, k=rng.choice([9, 10, 11, 12]))) for n in range(60)}
    texts |= {200 + n: texts[100 + n % 60] + " more" * (n % 3) for n in range(60)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join.similarity_join(docs, 1, 90).collect()}
    assert got == brute_force(texts, 1, 90)
    assert len({got[n][1] for n in range(90)}) == 1


def test_similar_sets_share_a_key_and_pass_the_bitmaps():
    rng = np.random.default_rng(2)
    for percent in (80, 90, 95):
        bands = join.SizeBands(percent)
        for size in (bands.starts[0], 12, 19, 20, 33, 100, 700, 5000):
            one = np.unique(rng.integers(0, 2**64, size, np.uint64))
            for _ in range(20):
                # As different as the threshold allows, by leaving out some and adding others.
                gone = int(rng.integers(0, 1 + size * (100 - percent) // 100))
                new = max(0, 100 * (size - gone) // percent - size)
                other = np.unique(np.concatenate([rng.permutation(one)[gone:], rng.integers(0, 2**64, new, np.uint64)]))
                common = len(np.intersect1d(one, other))
                if common * 100 < (len(one) + len(other) - common) * percent or common == len(one) == len(other):
                    continue
                assert len(np.intersect1d(bands.keys(one), bands.keys(other)))
                left, right = join.bitmaps([parity_sketch(one, 64), parity_sketch(other, 64)])
                assert join.may_link(left, right[None], len(one), np.array([len(other)]), percent)[0]


def test_empty_table(spark):
    got = join.similarity_join(spark.createDataFrame([], SCHEMA))
    assert got.count() == 0 and got.columns == ["doc_id", "n_shingles", "component_id"]
