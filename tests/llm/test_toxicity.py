import random

import numpy as np
import pytest

from trellis.llm.toxicity import BITS, PIECE, StringModel, _kernel, fit, score_toxicity, strings, subsequences

# Invented insults: two stems of a made-up language with many endings.
STEMS = ["grobnak", "zwurfel"]


def made(rng, toxic, words=80):
    ends = ["", "o", "ish", "ta", "ern", "ulu", "ing", "as"]
    text = ["".join(rng.choices(["ba", "le", "mi", "no", "ra", "tu", "se", "ko"], k=rng.randint(1, 5))) for _ in range(words)]
    for _ in range(3 * toxic):
        text[rng.randrange(words)] = rng.choice(STEMS) + rng.choice(ends)
    return " ".join(text)


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(5)
    rows = [(i, made(rng, i % 5 == 0), i % 5 == 0) for i in range(1500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(x), "x") for i, _, x in rows if i < 900] + [(3, None, "x")], "doc_id long, toxic int, text string")
    return fit(docs, labels), docs, {i: x for i, _, x in rows if i >= 900}


def test_held_out_documents(trained):
    model, docs, truth = trained
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.7) == x for i, x in truth.items()]
    assert np.mean(right) >= 0.98
    assert all(0 <= s <= 1 for s in scores.values())


def test_characters_put_in_between(trained):
    model = trained[0]
    plain = model.decide(["balemi", "noratu", "sekoba"]).max()
    assert model.decide(["grob-nak", "gr.obnak", "zwu*rfel", "grobbnak"]).min() > plain
    assert strings("so G R O B n a k, a") == {"so", "grobna", "k,"}


def test_texts_written_letter_by_letter(trained):
    model = trained[0]
    clean = "baleminoratusekoba" * 5
    spelled = strings(" ".join(clean + "grobnak" + clean))
    assert any("grobnak" in s for s in spelled) and max(map(len, spelled)) <= PIECE
    assert model.decide(sorted(spelled)).max() > model.decide(sorted(strings(" ".join(clean * 2)))).max()


def test_kernel_is_a_scaled_product_of_shared_subsequences():
    texts = ["abcde", "abxcde", "zzzzz", "a"]
    k = _kernel(texts, texts)
    assert k[0, 1] > 0.1 and k[0, 2] == 0 and not k[3].any()
    row, key, weight = subsequences(texts)
    dense = np.zeros((4, 1 << BITS))
    np.add.at(dense, (row, key), weight)
    assert np.allclose(k, dense @ dense.T, atol=1e-5)


def test_odd_rows(spark, trained):
    model, docs, _ = trained
    rows = [(1, None, "x"), (2, "", "x"), (3, "x" * 100_000, "x"), (3, "x" * 100_000, "x"), (4, "grobnak " * 30_000, "x")]
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, docs.schema), model).collect()}
    assert got[1] == got[2] < 0.5 and got[3] < 0.7 and len(got) == 4
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert fit(docs, spark.createDataFrame([], "doc_id long, toxic int")) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}
    assert isinstance(model, StringModel)
