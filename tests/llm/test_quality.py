import random
import re
from collections import Counter

import numpy as np

from trellis.llm.quality import COUNTS, IsolationForest, fit, judge_quality, rule_counts, threshold


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    n = Counter(runs)
    repeated = {j for i, r in enumerate(runs) if n[r] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_count():
    rng = random.Random(2)
    texts = ["", " \n ", "ä ß\n#*$ é\nä ß\n\n \n", "a b c d e f g h " * 5, "  x y z", "w " * 50_000]
    texts += ["".join(rng.choices(["a ", "b ", "cd ", "\n", "é "], k=rng.randrange(200))) for _ in range(200)]
    for text in texts:
        assert rule_counts(text.encode()) == by_hand(text)


def test_forest_sets_outliers_apart():
    rng = np.random.default_rng(1)
    rows = np.vstack([rng.normal(size=(2000, 3)), [[9, 9, 9]] * 5])
    scores = IsolationForest(rows).score(rows)
    assert scores[-5:].min() > np.quantile(scores[:-5], 0.995)


def test_threshold_pays_or_is_infinite():
    assert threshold(np.array([0.9, 0.8, 0.2, 0.1]), np.array([False, False, True, True]), 20) == 0.8
    assert threshold(np.array([0.9, 0.8, 0.2]), np.array([True, False, True]), 20) == float("inf")
    assert threshold(np.array([0.9, 0.8]), np.array([True, True]), 20) == float("inf")


def test_junk_goes_and_clean_texts_stay(spark):
    rng = random.Random(3)
    plain = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 200)))
    rows = [(i, plain(), "x") for i in range(400)] + [(1000 + i, " ".join(w + "%%%" for w in plain().split()), "x") for i in range(40)]
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, "too short", "x"), (2003, "again and again it goes on here " * 30, "x"), (5, rows[5][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, int(i < 1000), "x") for i in [*range(0, 400, 2), *range(1000, 1040, 2)]] + [(7, None, "x")], "doc_id long, quality int, text string")
    got = judge_quality(docs, labels).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id for r in got if r.kept}
    assert len(kept & set(range(400))) >= 395 and not kept & {2000, 2001, 2002, 2003}
    assert len(kept & set(range(1000, 1040))) <= 4
    assert all(r.kept != r.base_failed for r in judge_quality(docs, labels.limit(0)).collect())
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_every_labelled_row_counts(spark):
    # 30,000 plain rows and a few odd ones, all made up for the test.
    plain = spark.range(30_000).selectExpr("100L n_words", "500L + id % 50 word_chars", "id % 7 n_symbols", "0L n_dup_lines", "0L n_repeat_words", "1 quality")
    odd = spark.range(3).selectExpr("100L n_words", "500L word_chars", "400L n_symbols", "0L n_dup_lines", "0L n_repeat_words", "0 quality")
    forest, limit = fit(plain.unionByName(odd), 100.0)
    assert forest.norm > 0 and limit <= forest.score(np.array([[5, 0.8, 0, 0]]))[0]
    assert fit(plain, 100.0)[1] == float("inf") and fit(odd, 100.0)[0] is None
    rows = plain.union(odd).where("quality = 1").select(*COUNTS).toPandas().to_numpy()
    assert len(rows) == 30_000 and (forest.score(np.array([[5.2, 0.005, 0, 0]])) < limit).all()
